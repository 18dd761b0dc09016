"""Scalar parsers and row helpers for the reference implementations."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

RUN_TIME = datetime(2025, 1, 1)
EARLIER_RUN_TIME = datetime(2023, 1, 1)

_DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)

ISO = r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(Z|[+-]\d\d:\d\d)?)?"
HL7 = r"(\d{4})(\d\d)(\d\d)(?:(\d\d)(\d\d)(\d\d)([+-]\d{4})?)?"
CDA = r"(\d{4})(\d\d)(\d\d)(?:(\d\d)(\d\d)(?:(\d\d)(Z|[+-]\d{4})?)?)?"


def _parse_time(text, pattern):
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match:
        return None, None
    *parts, offset = match.groups()
    offset = "+0000" if offset in (None, "Z") else offset.replace(":", "")
    utc_offset = timedelta(hours=int(offset[1:3]), minutes=int(offset[3:]))
    try:
        local_time = datetime(*(int(part or 0) for part in parts))
    except ValueError:
        return None, None
    if int(offset[3:]) > 59 or utc_offset > timedelta(hours=18):
        return None, None
    return local_time, utc_offset if offset[0] == "+" else -utc_offset


def parse_wall_clock(text, pattern):
    return _parse_time(text, pattern)[0]


def parse_instant(text, pattern):
    local_time, utc_offset = _parse_time(text, pattern)
    return local_time and as_utc(local_time - utc_offset)


def as_utc(time):
    return time and time.replace(tzinfo=timezone.utc)


def day(time):
    return time and time.date()


def month(time):
    return time and date(time.year, time.month, 1)


def parse_leading_time(text, digits):
    prefix = (text or "")[:digits]
    return parse_wall_clock(prefix, HL7) if len(prefix) == digits else None


def format_id_time(time):
    return time and time.isoformat(" ", "milliseconds")


def hours_between(start, end):
    return (
        end.replace(minute=0, second=0) - start.replace(minute=0, second=0)
    ) // timedelta(hours=1)


def number(text, precision, scale, percent_above_one=False):
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text or "", re.ASCII):
        return None
    value = Decimal(text)
    if percent_above_one and value > 1:
        value = _DECIMAL_CONTEXT.divide(value, 100)
    value = _DECIMAL_CONTEXT.quantize(value, Decimal(1).scaleb(-scale))
    return value if abs(value) < 10 ** (precision - scale) else None


def safe_divide(numerator, denominator, scale):
    return (
        _DECIMAL_CONTEXT.quantize(
            _DECIMAL_CONTEXT.divide(numerator, denominator), Decimal(1).scaleb(-scale)
        )
        if denominator
        else None
    )


def md5(*parts):
    return hashlib.md5("".join(part or "" for part in parts).encode()).hexdigest()


def trim(text):
    """Strip leading and trailing spaces, returning None for a null or blank value."""
    return (text or "").strip(" ") or None


def strip(text):
    return text.strip(" \t\r\n")


def upper(text):
    return text and text.upper()


def lower(text):
    return text and text.lower()


def known(patient_id):
    return bool(trim(patient_id)) and patient_id != "Unknown"


def nulls_last_key(value):
    """Return a sort key that orders None last."""
    return (value is None, 0 if value is None else value)


def group_by(rows, *keys):
    """Group rows by the tuple of `keys`, each a column name or a function of the row."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(key(row) if callable(key) else row[key] for key in keys)].append(
            row
        )
    return groups


def select_columns(row, *names):
    return {name: row[name] for name in names}


def distinct(rows, column):
    return len({row[column] for row in rows} - {None})
