"""Tests for raw text parsing, exact monetary arithmetic and calendar months. All malformed values are synthetic."""

import random
import sys
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import frame
from tillhouse.functions import dates, money, text, values


def evaluate(spark, column_fn, inputs, dtype="string"):
    result_df = frame(spark, [(value,) for value in inputs], f"x {dtype}").select(
        column_fn(F.col("x"))
    )
    return [result for (result,) in result_df.collect()]


def assert_maps(spark, column_fn, cases, dtype="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, dtype))) == cases


def test_null_markers_require_exact_match(spark):
    cases = {
        None: None,
        "": None,
        "NA": None,
        "#N/A N/A": None,
        " NA": " NA",
        " ": " ",
        "na": "na",
    }
    assert_maps(spark, text.null_if_missing, cases)


def test_strip_trims_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in separators
    ]
    cases = {f"{char}a{char}b{char}{char}": f"a{char}b" for char in whitespace}
    unchanged = {
        value: value for value in (None, "", "~", "~a", "é", "\x1fa", "a\u200b")
    }
    assert_maps(spark, text.strip, {**cases, **unchanged, " \t": "", "a\u00a0": "a"})


def test_email_validation_requires_full_match_after_normalisation(spark):
    invalid = dict.fromkeys(["a@b", "a@b.c", "a@b.io\nx", " "], False)
    cases = {" Ada@Example.COM\n": True, "a+b@x.y.io": True, **invalid}
    assert_maps(spark, lambda col: text.is_email(text.normalize_email(col)), cases)


def test_parses_ids(spark):
    valid = {
        "007": 7,
        "7.0": 7,
        "7.9": 7,
        " +7.\t": 7,
        "-7.9": -7,
        "9007199254740993": 2**53 + 1,
    }
    invalid = dict.fromkeys([None, "", "NA", ".5", "1e3", "7 7", "٧", "1" * 19, "--7"])
    assert_maps(spark, values.read_id, {**valid, **invalid})


def test_parses_dates(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "\u30002024-09-08T00:30:00\n": datetime(2024, 9, 8, 0, 30),
        "1582-10-10 23:59:59": datetime(1582, 10, 10, 23, 59, 59),
    }
    invalid = [
        "2024",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024-01-05 10:00:00Z",
    ]
    assert_maps(spark, values.read_date, {**valid, **dict.fromkeys(invalid)})


def test_parses_amounts(spark):
    valid = {
        "12.50": 12.5,
        " -.5 ": -0.5,
        "5.": 5.0,
        "1250e-2": 12.5,
        "99999999999999": 99999999999999.0,
    }
    invalid = [
        None,
        "1e14",
        "-1e14",
        "9e999",
        "NAN",
        "Infinity",
        "1.5f",
        "1,5",
        "€5",
        ".",
    ]
    assert_maps(spark, values.read_amount, {**valid, **dict.fromkeys(invalid)})


def test_converts_alternative_date_formats_to_iso(spark):
    cases = {
        "05.06.2024": ("2024-06-05", "dd.MM.yyyy"),
        "2024-06-05": ("2024-06-05", "iso"),
        "05x06x2024": None,
        "5.6.2024": None,
    }
    assert_maps(spark, lambda col: values.to_iso_date(col, ["dd.MM.yyyy"]), cases)


def test_date_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        values.to_iso_date(F.col("x"), ["yyyy-MM"])


def test_exact_amount_rounds_decimal_representation_to_four_places(spark):
    rng = random.Random(1)
    amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(10), rng.randrange(6))
        for _ in range(3000)
    ]
    amounts += [
        0.00005,
        -0.00005,
        1.00005,
        2.675,
        1e-30,
        999999999.9999,
        1e9,
        12345678901234.5,
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert evaluate(spark, money.exact_amount, amounts, "double") == expected


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("20.01", 2, 10.01),
        ("-20.01", 2, -10.01),
        ("0.0149", 3, 0.0),
        ("4999999999.9999", 10**12, 0.0),
        (None, 0, 0.0),
    ],
)
def test_means_round_half_up_exactly_once(spark, total, count, mean):
    mean_col = money.mean_to_cents(
        lit(total).cast("decimal(38,4)"), lit(count).cast("long")
    )
    assert spark.range(1).select(mean_col).first()[0] == mean


def test_display_formats(spark):
    totals = {0.0: "0.00 €", 1234.5: "1,234.50 €", 1e13: "10,000,000,000,000.00 €"}
    assert_maps(spark, money.format_money, totals, "double")
    assert_maps(
        spark,
        lambda total: money.format_money(total, "EUR"),
        {5.0: "5.00 EUR"},
        "double",
    )
    assert_maps(spark, money.format_count, {0: "0", 12345: "12,345"}, "bigint")


def test_month_labels_ignore_session_time_zone(spark):
    cases = {
        datetime(2023, 12, 31, 23, 59, 59): "2023-12",
        datetime(2024, 1, 1): "2024-01",
        datetime(987, 6, 5): "0987-06",
        None: None,
    }
    assert_maps(
        spark,
        lambda timestamp: dates.month_label(dates.month_index(timestamp)),
        cases,
        "timestamp_ntz",
    )


def test_whole_days_between_ignores_session_time_zone_dst(spark):
    start = dates.timestamp_ntz_literal(datetime(2024, 9, 8))
    cases = {
        datetime(2024, 9, 8, 23, 59, 59, 999999): 0,
        datetime(2024, 9, 9): 1,
        datetime(2025, 9, 8): 365,
    }
    assert_maps(
        spark,
        lambda timestamp: dates.whole_days_between(start, timestamp),
        cases,
        "timestamp_ntz",
    )
