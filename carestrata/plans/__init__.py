"""Transformations that define the silver and gold tables.

Silver plans take `Sources` and gold plans take DataFrames. Plans are independent of storage and are shared by the
batch and streaming jobs. Silver rows carry an `arrival` column for ordering and lineage.
"""
