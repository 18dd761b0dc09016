"""Data quality reports that also write the flagged rows to audit tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from carestrata.operators.shape import union_all
from carestrata.plans import quality
from carestrata.storage.warehouse import Warehouse


def audit_keys(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], warehouse: Warehouse
) -> DataFrame:
    """Compare row counts with distinct key counts. `tables` maps each name to its stored DataFrame and key columns.

    Duplicate keys and their row counts are written to `dq_duplicates_<name>`.
    """
    duplicates = warehouse.overwrite_all(
        {
            f"dq_duplicates_{name}": quality.find_duplicate_keys(df, keys)
            for name, (df, keys) in tables.items()
        }
    )
    return union_all(
        *(
            quality.summarize_uniqueness(name, df, duplicates[f"dq_duplicates_{name}"])
            for name, (df, _) in tables.items()
        )
    )


def audit_coverage(coverage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Summarize the stored coverage table, and write out rows that exceed their denominator or have a small one."""
    warehouse.overwrite_all(
        {
            "dq_coverage_over_denominator": coverage.filter(
                quality.exceeds_denominator()
            ),
            "dq_coverage_small_denominator": coverage.filter(
                quality.has_small_denominator()
            ),
        }
    )
    return quality.check_coverage(coverage)
