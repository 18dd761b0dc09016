"""Test column expressions against hand-computed results and independent reference parsers."""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carestrata.functions import numbers, text, times
from carestrata.functions.arrays import split_before
from carestrata.functions.delimited import has_open_quote, split_fields
from tests.brute_force.extracts import split_line
from tests.brute_force.values import as_utc
from tests.support import collect, make_df


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["result"] for row in collect(df.select(function("value").alias("result")))
    ]


def assert_function_outputs(spark, function, cases: dict) -> None:
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_hl7_timestamps_apply_positive_and_negative_utc_offsets(spark):
    cases = {
        "20240101120000-0500": as_utc(datetime(2024, 1, 1, 17)),
        "20240101120000+0530": as_utc(datetime(2024, 1, 1, 6, 30)),
        "20240310023000": as_utc(datetime(2024, 3, 10, 2, 30)),
        "20240229": as_utc(datetime(2024, 2, 29)),
        **dict.fromkeys(
            [
                "20240230",
                "202401011200",
                "20240101120060",
                "20240101\n",
                "20240101120000Z",
                "",
                None,
            ]
        ),
    }
    assert_function_outputs(spark, times.hl7_instant, cases)


def test_cda_wall_clock_ignores_utc_offset(spark):
    noon = datetime(2024, 1, 1, 12)
    valid_inputs = [
        "20240101120000-0500",
        "20240101120000Z",
        "202401011200",
        "2024-01-01T12:00:00+05:30",
        "2024-01-01 12:00:00",
    ]
    invalid_inputs = [
        "2024",
        "2024-1-1",
        "2024-01-01T12:00",
        "2024-01-01T12:00:00.5",
        "0000-01-01",
        "UNK",
    ]
    assert_function_outputs(
        spark,
        times.cda_wall_clock,
        dict.fromkeys(valid_inputs, noon) | dict.fromkeys(invalid_inputs),
    )


def test_utc_month_and_wall_clock_ignore_session_time_zone(spark):
    timestamps = [
        as_utc(datetime(2024, 3, 1, 0, 10)),
        as_utc(datetime(1969, 12, 31, 23, 59, 59)),
    ]
    assert apply_column_function(spark, times.utc_month, timestamps, "timestamp") == [
        date(2024, 3, 1),
        date(1969, 12, 1),
    ]
    assert apply_column_function(
        spark, times.utc_wall_clock, timestamps, "timestamp"
    ) == [ts.replace(tzinfo=None) for ts in timestamps]


def test_timestamp_ntz_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert apply_column_function(
        spark, lambda _: times.timestamp_ntz_literal(aware_datetime), [""]
    ) == [datetime(2025, 1, 1)]


def test_decimals_round_half_up_and_overflow_to_null(spark):
    cases = {
        "-2.005": Decimal("-2.01"),
        "+7": Decimal("7.00"),
        **dict.fromkeys(["999.995", "52,000", "1e2", ".5", " 1"]),
    }
    assert_function_outputs(
        spark, lambda value: numbers.parse_decimal(value, 5, 2), cases
    )


def test_percentages_convert_to_fractions_without_double_rounding(spark):
    cases = {
        "1": Decimal("1.0000"),
        "1.5": Decimal("0.0150"),
        "37.004999": Decimal("0.3700"),
        "-5": Decimal("-5.0000"),
    }
    assert_function_outputs(
        spark, lambda value: numbers.parse_fraction(value, 9, 4), cases
    )


def test_rates_round_half_up_without_floating_point_error(spark):
    """100 * 201 / 20000 is exactly 1.005, but its double representation is slightly smaller."""
    rates = apply_column_function(
        spark,
        lambda value: numbers.rounded_rate(F.lit(201), value, 100, 18, 2),
        [20_000, 0, None],
        "long",
    )
    assert rates == [Decimal("1.01"), None, None]


def test_handles_null_and_blank_strings(spark):
    assert_function_outputs(
        spark,
        text.fill_unknown,
        {" a ": "a", "\t": "\t", " ": "Unknown", None: "Unknown"},
    )
    assert_function_outputs(
        spark,
        text.is_identified,
        {"P1": True, "unknown": True, "Unknown": False, " ": False, None: None},
    )


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "^"])
def test_split_fields_matches_reference_parser_on_all_short_lines(spark, delimiter):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product(f'a "{delimiter}', repeat=length)
    ]

    def parse_line(line):
        return F.struct(
            split_fields(line, delimiter).alias("fields"),
            has_open_quote(line, delimiter).alias("open"),
        )

    actual = [
        (row["fields"], row["open"])
        for row in apply_column_function(spark, parse_line, lines)
    ]
    assert actual == [split_line(line, delimiter) for line in lines]


def test_split_fields_handles_very_long_lines(spark):
    fields = apply_column_function(
        spark, split_fields, ['"' + 'a""' * 200_000 + '",b', '"x",' * 100_000]
    )
    assert fields == [['a"' * 200_000, "b"], ["x"] * 100_000 + [""]]
    assert apply_column_function(spark, has_open_quote, ['"x",' * 100_000 + '"']) == [
        True
    ]


def test_split_fields_rejects_invalid_delimiter(spark):
    with pytest.raises(ValueError, match="delimiter"):
        split_fields("line", "||")


def test_split_before_keeps_leading_items_and_positions(spark):
    blocks = apply_column_function(
        spark,
        lambda items: split_before(F.col(items), lambda item: item == 0),
        [[1, 0, 2, 0], []],
        "array<int>",
    )
    assert blocks == [
        [
            {"start": 1, "items": [1]},
            {"start": 2, "items": [0, 2]},
            {"start": 4, "items": [0]},
        ],
        [],
    ]
