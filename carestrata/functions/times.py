"""Strict parsers for the feeds' timestamp formats, and date arithmetic helpers.

A `timestamp_ntz` (wall-clock time) keeps the time as written and ignores its offset. A `timestamp` (instant) applies
the offset, defaulting to UTC. The entire string must match the format; malformed input and invalid dates
return null. All functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.text import ColumnOrName, as_column, matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)

_ISO_PATTERN = r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?)?"
_HL7_PATTERN = r"\d{8}(?:\d{6}(?:[+-]\d{4})?)?"
_CDA_COMPACT_PATTERN = r"\d{8}(?:\d{4}|\d{6}(?:Z|[+-]\d{4})?)?"


def _pad_timestamp_text(text: ColumnOrName, pattern: str, template: str) -> Column:
    """Fill in missing trailing components from `template`. Return null if `text` does not match `pattern`."""
    padding = F.substr(F.lit(template), F.octet_length(text) + 1)
    return F.when(matches(text, f"(?!0000)(?:{pattern})"), F.concat(text, padding))


def _normalize_iso_text(text: ColumnOrName) -> Column:
    return _pad_timestamp_text(text, _ISO_PATTERN, "yyyy-MM-ddT00:00:00Z")


def _compact_to_iso_text(text: ColumnOrName, pattern: str) -> Column:
    padded = _pad_timestamp_text(text, pattern, "yyyyMMdd000000Z")
    return F.regexp_replace(padded, r"\A(....)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:")


def parse_iso_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd`, optionally followed by `HH:mm:ss` and an optional `Z` or `[+-]hh:mm` offset."""
    return _normalize_iso_text(text).try_cast("timestamp_ntz")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    return _normalize_iso_text(text).try_cast("timestamp")


def parse_compact_timestamp_ntz(text: ColumnOrName, pattern: str) -> Column:
    """Parse `yyyyMMdd[HHmm[ss[offset]]]`, accepting only the variants that match the regex `pattern`."""
    return _compact_to_iso_text(text, pattern).try_cast("timestamp_ntz")


def parse_hl7_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse `yyyyMMdd`, or `yyyyMMddHHmmss` with an optional `[+-]hhmm` offset."""
    return parse_compact_timestamp_ntz(text, _HL7_PATTERN)


def hl7_instant(text: ColumnOrName) -> Column:
    return _compact_to_iso_text(text, _HL7_PATTERN).try_cast("timestamp")


def _cda_to_iso_text(text: ColumnOrName) -> Column:
    return F.coalesce(
        _compact_to_iso_text(text, _CDA_COMPACT_PATTERN), _normalize_iso_text(text)
    )


def cda_wall_clock(text: ColumnOrName) -> Column:
    """Parse an HL7, `yyyyMMddHHmm`, `yyyyMMddHHmmssZ` or ISO timestamp as `timestamp_ntz`."""
    return _cda_to_iso_text(text).try_cast("timestamp_ntz")


def parse_cda_timestamp(text: ColumnOrName) -> Column:
    return _cda_to_iso_text(text).try_cast("timestamp")


def parse_digits_timestamp_ntz(text: ColumnOrName) -> Column:
    """Remove non-digit characters and parse as `yyyyMMddHHmmss` if exactly 14 digits remain."""
    return parse_compact_timestamp_ntz(F.regexp_replace(text, r"\D+", ""), r"\d{14}")


def parse_prefix_timestamp_ntz(text: ColumnOrName, length: int) -> Column:
    """Parse the first `length` characters (8 or 14) as a compact timestamp, ignoring the rest."""
    return parse_compact_timestamp_ntz(F.substring(text, 1, length), rf"\d{{{length}}}")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Naive datetimes are unchanged; timezone-aware ones are converted to UTC."""
    if value.tzinfo:
        value = (value - value.utcoffset()).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def ntz_to_epoch_seconds(timestamp_ntz: ColumnOrName) -> Column:
    """Return the seconds since 1970-01-01 00:00, without time zone conversion."""
    return (as_column(timestamp_ntz) - timestamp_ntz_literal(_EPOCH)).cast("long")


def ntz_to_utc_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to a `timestamp`, interpreting it as UTC."""
    return F.timestamp_seconds(ntz_to_epoch_seconds(timestamp_ntz))


def utc_wall_clock(instant: ColumnOrName) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def format_key_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Format a whole-second timestamp as `yyyy-MM-dd HH:mm:ss.SSS` for use in derived IDs."""
    return F.concat(as_column(timestamp_ntz).cast("string"), F.lit(".000"))


def truncate_to_month(value: ColumnOrName) -> Column:
    """Truncate a `timestamp_ntz` or date to the first day of its month."""
    return F.trunc(F.to_date(value), "month")


def utc_month(instant: ColumnOrName) -> Column:
    return F.trunc(
        F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY).cast("int")),
        "month",
    )


def to_epoch_hours(instant: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch. Differences count hour boundaries, so 00:59 to 01:00 is one hour."""
    return F.floor(F.unix_seconds(instant) / HOUR)
