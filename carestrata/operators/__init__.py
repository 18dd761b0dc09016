"""General-purpose DataFrame operators designed to avoid bottlenecks on skewed keys."""
