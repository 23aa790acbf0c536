from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from math import copysign

import pytest
from pyspark.sql.functions import col, lit

from tests.support import utc_timestamp, collect_rows
from tillroll.functions.dates import (
    in_years,
    iso_date,
    format_month_number,
    month_number,
    shift_date,
    utc_day,
)
from tillroll.functions.draws import KeyedRandom
from tillroll.functions.money import parse_amount, to_cents
from tillroll.functions.ratios import percent_change, percent_of, ratio
from tillroll.functions.text import normalize_ascii


@pytest.fixture
def check(spark):
    def check_cases(data_type, expression, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        )
        assert [value for value, in collect_rows(input_df.select(expression))] == list(
            cases.values()
        )

    return check_cases


def test_iso_date_parses_only_valid_dates_in_strict_format(check):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31": date(9999, 12, 31),
    }
    # Synthetic, deliberately malformed inputs.
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00:00",
        "",
        None,
    ]
    check("string", iso_date("x"), {**valid, **dict.fromkeys(invalid)})


def test_parse_amount_rounds_from_shortest_decimal_representation(check):
    valid = {
        1.005: "1.01",
        -2.675: "-2.68",
        0.004: "0.00",
        9999999999.994: "9999999999.99",
    }
    invalid = [9999999999.995, 1e300, float("inf"), float("nan"), None]
    check(
        "double",
        parse_amount("x"),
        {
            **{raw: Decimal(text) for raw, text in valid.items()},
            **dict.fromkeys(invalid),
        },
    )


def test_parse_amount_rounds_half_cents_up(spark):
    cents_df = spark.range(0, 999_999_999_990, 1_999_993).union(spark.range(500_000))
    assert cents_df.filter(
        to_cents(parse_amount((col("id") * 10 + 5) / 1000)) != col("id") + 1
    ).isEmpty()


def test_to_cents_is_exact_across_decimal_range(spark):
    cents_df = spark.range(-999_999_999_999, 999_999_999_999, 999_983).union(
        spark.range(-100_000, 100_000)
    )
    amount = (col("id").cast("decimal(14,0)") / 100).cast("decimal(12,2)")
    assert cents_df.filter(to_cents(amount) != col("id")).isEmpty()


def test_percent_of_rounds_half_away_from_zero(spark):
    pairs = [
        (part, whole) for part in range(-70, 71) for whole in (-400, -16, 3, 80, 2000)
    ]
    pairs += [(2**62 // 2000, 2**62), (2**62 // 2000 + 1, 2**62), (2**62, 2**62)]
    actual = collect_rows(
        spark.createDataFrame(pairs, "part long, whole long").select(
            percent_of("part", "whole")
        )
    )
    expected = [
        (Decimal(100 * part) / whole).quantize(Decimal("0.1"), ROUND_HALF_UP)
        for part, whole in pairs
    ]
    assert actual == [(float(value),) for value in expected]


def test_ratios_return_null_for_zero_divisor_and_avoid_negative_zero(spark):
    zero, one = lit(0), lit(1)
    [row] = collect_rows(
        spark.range(1).select(
            ratio(one, zero), percent_change(one, zero), ratio(zero, -one)
        )
    )
    assert row[:2] == (None, None) and copysign(1, row[2]) == 1


def test_month_numbers_are_consecutive_across_year_boundaries(check):
    check(
        "date",
        format_month_number(month_number("x") + 1),
        {date(2022, 12, 31): "2023-01", date(2023, 11, 1): "2023-12"},
    )


def test_in_years_includes_boundary_dates(check):
    cases = {
        date(2020, 12, 31): False,
        date(2021, 1, 1): True,
        date(2022, 6, 1): False,
        date(2023, 12, 31): True,
    }
    check("date", in_years("x", 2021, 2023), cases)


def test_shift_date_with_cap_preserves_null(check):
    cap = date(2023, 12, 31)
    check(
        "date",
        shift_date("x", 30, cap),
        {date(2023, 1, 1): date(2023, 1, 31), date(2023, 12, 2): cap, None: None},
    )


def test_utc_day_ignores_session_time_zone(check):
    cases = {
        utc_timestamp("2024-03-10 00:00:00"): date(2024, 3, 10),
        utc_timestamp("2024-03-09 23:59:59.999999"): date(2024, 3, 9),
        utc_timestamp("1969-12-31 23:59:59"): date(1969, 12, 31),
    }
    check("timestamp", utc_day("x"), cases)


def test_normalize_ascii_only_trims_spaces_and_lowercases_ascii(check):
    check(
        "string", normalize_ascii("x"), {"  A b ": "a b", "\tUK ": "\tuk ", "ÄK": "ÄK"}
    )


def test_keyed_random_ignores_partitioning_and_varies_by_seed_and_purpose(spark):
    def sample_integers(num_partitions, seed, purpose):
        return collect_rows(
            spark.range(0, 200, 1, num_partitions).select(
                KeyedRandom("id", seed).integer(purpose, 3, 7)
            )
        )

    assert sample_integers(1, 42, "size") == sample_integers(7, 42, "size")
    assert {value for value, in sample_integers(1, 42, "size")} == {3, 4, 5, 6, 7}
    assert sample_integers(1, 42, "size") not in (
        sample_integers(1, 43, "size"),
        sample_integers(1, 42, "colour"),
    )
