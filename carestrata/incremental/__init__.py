"""Incremental maintenance of the measures.

Results match a full recompute, at a cost proportional to a batch's changes rather than the size of the history.

Each step takes a delta (signed rows), uses the regular batch plans to compute the next table's delta, and propagates
it downstream. Events and results are partitioned by month. A patient's cross-month state is stored in narrow count
tables, where the number of months and codes bounds the rows per patient, even for placeholder patient IDs.

Lookup tables and the patient map are assumed to be static. After changing one, rebuild in an empty folder.
"""
