"""Tests for column expressions on boundary and invalid values. All malformed strings are synthetic."""

import csv
import itertools
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import create_df
from tillstone.functions.csv_fields import split_fields
from tillstone.functions.dates import hour_start, hours_between
from tillstone.functions.money import line_total
from tillstone.functions.text import (
    ascii_fold,
    email_domain,
    parse_amount,
    parse_date,
    parse_integer,
)


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply ``column_fn`` to ``values`` and return a mapping from each input to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def parse_csv_strict(line):
    """Parse a line with ``csv.reader``, returning None if no quoting of the parsed fields reproduces the line."""
    fields = next(csv.reader([line]), None) or [""]
    quoting_variants = [
        ['"' + f.replace('"', '""') + '"'] + ([] if {'"', ","} & set(f) else [f])
        for f in fields
    ]
    return (
        fields if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_parse_amount_accepts_only_plain_decimal_format(spark):
    valid = {text: Decimal(text) for text in ["0", "-3.5", "007.10", "9" * 16 + ".99"]}
    invalid = [
        None,
        "",
        " 5",
        "5\n",
        "+5",
        ".5",
        "5.",
        "1.234",
        "1,250.00",
        "1e3",
        "٣",
        "9" * 17,
    ]
    assert evaluate(spark, parse_amount, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        None,
        "",
        "2025-02-29",
        "0000-00-00",
        "2025-1-2",
        "2025",
        "31/01/2025",
        "2025-01-02T00:00",
    ]
    assert evaluate(spark, parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_integer_returns_null_on_overflow_or_malformed_input(spark):
    expected = {
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "-": None,
        "-0": 0,
    }
    assert evaluate(spark, lambda col: parse_integer(col, "int"), expected) == expected


def test_email_domain_handles_malformed_input(spark):
    expected = {
        "a@Shop.example ": "Shop.example ",
        "a@b@c": "b",
        "a@@b": "",
        "a@": "",
        "a": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, email_domain, expected) == expected


def test_ascii_fold_only_lowercases_ascii_and_trims_spaces(spark):
    expected = {" ZOË Σ ": "zoË Σ", "\tA": "\ta", "😀A": "😀a"}
    assert evaluate(spark, ascii_fold, expected) == expected


def test_split_fields_matches_strict_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a", ', repeat=length)
    ]
    assert evaluate(spark, split_fields, lines) == {
        line: parse_csv_strict(line) for line in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    many_quotes = '"' + '""x' * 100_000 + '"'
    many_fields = ",".join(['"a"'] * 50_000)
    expected = {
        many_quotes: ['"x' * 100_000],
        many_fields: ["a"] * 50_000,
        many_fields + '"': None,
    }
    assert evaluate(spark, split_fields, expected) == expected


def test_line_total_does_not_overflow_or_round(spark):
    items_df = create_df(
        spark, "order_items", [(1, 1, -(2**31), Decimal("9999999999999999.99"))]
    )
    assert items_df.select(line_total()).first()[0] == Decimal(
        "-21474836479999999978525163.52"
    )


def test_hour_functions_ignore_daylight_saving_time(spark):
    dst_gap_ts = datetime(2026, 3, 8, 2, 59, 59, 999999)
    assert evaluate(spark, hour_start, [dst_gap_ts], "timestamp_ntz") == {
        dst_gap_ts: datetime(2026, 3, 8, 2)
    }
    interval_df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2026, 3, 8, 1), datetime(2026, 3, 8, 4, 30))],
    )
    assert interval_df.select(hours_between(F.col("a"), F.col("b"))).first()[0] == 3.5
