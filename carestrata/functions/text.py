"""Text clean-up. The feeds spell "missing" as null, as '' and as 'Unknown'; these helpers convert between them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

UNKNOWN = "Unknown"
WHITESPACE = " \t\r\n"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def stripped(text: ColumnOrName) -> Column:
    """Without outer spaces, tabs and line ends; `trim` removes spaces only."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    return empty_to_null(F.trim(text))


def or_default(value: ColumnOrName, default: str | int | float | bool) -> Column:
    return F.coalesce(value, F.lit(default))


def or_empty(text: ColumnOrName) -> Column:
    return or_default(text, "")


def fill_unknown(text: ColumnOrName) -> Column:
    """Trimmed, with blank and null as 'Unknown'."""
    return or_default(trim_to_null(text), UNKNOWN)


def first_non_empty(*texts: ColumnOrName) -> Column:
    """The first value that is neither null nor empty, else null."""
    return F.coalesce(*map(empty_to_null, texts))


def is_identified(patient_id: ColumnOrName) -> Column:
    """Whether an id names somebody. Null, blank and 'Unknown' ids pool strangers and must not be matched."""
    return (F.trim(patient_id) != "") & (as_column(patient_id) != UNKNOWN)


def patient_key(patient_id: ColumnOrName) -> Column:
    """The MD5 of an id that names somebody, else null."""
    return F.when(is_identified(patient_id), F.md5(patient_id))


def matches(text: ColumnOrName, pattern: str, whole: bool = True) -> Column:
    """Whether the whole text fits a regular expression or, with `whole=False`, any part of it."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z" if whole else pattern))


def classify(
    rules: Iterable[tuple[Column, str]], default: Column | str | None = None
) -> Column:
    """The label of the first condition that holds, else `default` (a string is taken as a label)."""
    (condition, label), *others = rules
    result = F.when(condition, label)
    for condition, label in others:
        result = result.when(condition, label)
    return result.otherwise(default)


def hash_key(*parts: ColumnOrName, separator: str = "") -> Column:
    """A repeatable surrogate key: the MD5 of the joined parts, nulls counting as ''."""
    return F.md5(F.concat_ws(separator, *map(or_empty, parts)))
