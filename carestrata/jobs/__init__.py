"""Batch jobs. Each writes to a `Warehouse`, returns its main stored tables, and is safe to rerun if interrupted."""
