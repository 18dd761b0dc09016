"""Quote-aware splitting of delimited lines.

A field that starts with a double quote is quoted up to its closing quote, or to the end of the line. Inside quotes,
delimiters are literal and a doubled quote is an escaped quote. Quotes anywhere else are literal. Spark's `from_csv` is
not used because it cannot distinguish an empty field from a missing one or report a line's field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.text import ColumnOrName, as_column, or_empty, stripped

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter == '"':
        raise ValueError(
            f"The delimiter must be one character other than a letter, digit or quote: {delimiter!r}"
        )
    return "\\" + delimiter


def _unquote_field(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def split_fields(line: ColumnOrName, delimiter: str = ",") -> Column:
    """Split a line into whitespace-stripped fields. A null or empty line returns an empty array."""
    line = as_column(line)
    separator = _escape_delimiter(delimiter)
    field_pattern = rf'{separator}((?:"{_QUOTED_TEXT}"?)?+[^{separator}]*+)'
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), F.lit(field_pattern), 1
    )
    return (
        F.when(or_empty(line) == "", F.array().cast("array<string>"))
        .when(
            line.contains('"'),
            F.transform(raw_fields, lambda field: stripped(_unquote_field(field))),
        )
        .otherwise(F.transform(F.split(line, separator), stripped))
    )


def has_open_quote(line: ColumnOrName, delimiter: str = ",") -> Column:
    """Check whether the line ends inside a quoted field."""
    separator = _escape_delimiter(delimiter)
    field_pattern = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^{separator}]*+{separator}'
    return F.contains(line, F.lit('"')) & F.rlike(
        line, F.lit(rf'\A(?:{field_pattern})*+"{_QUOTED_TEXT}\z')
    )
