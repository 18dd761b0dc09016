"""Table storage: the warehouse for results, and shared scratch space for intermediate data."""
