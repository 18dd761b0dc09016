"""Merge operators that return a table's updated contents. Pass None as `existing` if the table does not exist yet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from carestrata.functions.text import UNKNOWN
from carestrata.functions.times import timestamp_ntz_literal
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project

CREATED_AT = "created_at"
UPDATED_AT = "updated_at"


def with_audit_timestamps(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((CREATED_AT, UPDATED_AT), timestamp_ntz_literal(run_time))
    )


def replace_by_key(
    existing: DataFrame | None, incoming: DataFrame, replaced_keys: DataFrame
) -> DataFrame:
    """Delete existing rows whose key is in `replaced_keys`, then append `incoming`.

    The keys are passed separately so that keys with no incoming rows are also deleted.
    """
    if existing is None:
        return incoming
    return lookup_join(
        existing, replaced_keys, replaced_keys.columns, "left_anti", nulls_match=True
    ).unionByName(incoming)


def upsert(
    existing: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    keep_known: bool = False,
) -> DataFrame:
    """Update matched rows, insert new ones and keep the rest. Keys must be unique and non-null on both sides.

    An existing `created_at` is never overwritten. With `keep_known`, existing values are also preserved when the
    incoming value is null, blank or 'Unknown'.
    """
    if existing is None:
        return incoming
    value_fields = [field for field in incoming.schema if field.name not in keys]
    value_cols = [field.name for field in value_fields]
    joined = project(existing, *keys, old=F.struct(*value_cols)).join(
        project(incoming, *keys, new=F.struct(*value_cols)), list(keys), "full_outer"
    )

    def merge_field(field: StructField) -> Column:
        old = f"old.{field.name}"
        new = f"new.{field.name}"
        if field.name == CREATED_AT:
            return F.coalesce(old, new)
        if not keep_known:
            return F.nvl2("new", new, old)
        if isinstance(field.dataType, StringType):
            return F.coalesce(
                F.when(~F.trim(new).isin("", UNKNOWN), F.col(new)), old, new
            )
        return F.coalesce(new, old)

    return joined.withColumns(
        {field.name: merge_field(field) for field in value_fields}
    ).select(*incoming.columns)
