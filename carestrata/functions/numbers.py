"""Safe numeric parsing and rate calculations that guard against division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.text import ColumnOrName, as_column, matches


def _decimal_text(text: ColumnOrName) -> Column:
    return F.when(matches(text, r"[+-]?\d+(?:\.\d+)?"), as_column(text))


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a plain decimal string, rounding half up. Return null for other formats or on overflow."""
    return _decimal_text(text).try_cast(f"decimal({precision},{scale})")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a plain decimal string to the nearest double. Return null for other formats or on overflow."""
    value = _decimal_text(text).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def parse_fraction(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse like `parse_decimal`, but treat values above 1 as percentages.

    Percentages are scaled by appending an exponent before the cast, so the value is rounded only once.
    """
    exponent = F.when(parse_decimal(text, 38, 24) > 1, "E-2").otherwise("")
    return F.concat(_decimal_text(text), exponent).try_cast(
        f"decimal({precision},{scale})"
    )


def rate(numerator: ColumnOrName, denominator: ColumnOrName, per: int) -> Column:
    """Return an unrounded rate, or null if the denominator is null or 0."""
    return F.try_divide(as_column(numerator) * float(per), denominator)


def rounded_rate(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    per: int,
    precision: int,
    scale: int,
) -> Column:
    """Compute a rate from two counts, rounded half up. Uses decimal arithmetic so ties are represented exactly."""
    scaled = (as_column(numerator) * per).cast("decimal(18,0)")
    return F.try_divide(scaled, as_column(denominator).cast("decimal(18,0)")).cast(
        f"decimal({precision},{scale})"
    )
