"""Test column expressions against worked examples and Python's exact decimal arithmetic."""

import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit, struct

from reefwright.functions import exact, thermal
from reefwright.functions.utc import (
    add_hours,
    parse_iso_timestamp,
    utc_day,
    make_utc_timestamp,
    utc_month,
)
from reefwright.risk.totals import TOTALS_SCHEMA, merge_total_aggs, with_means
from tests.support import frame, collect_dicts, collect_sorted_tuples, parse_utc


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate an expression over a column ``x`` holding the given values and return the results."""
    return [
        row["y"]
        for row in collect_dicts(
            frame(spark, f"x {data_type}", [(x,) for x in values]).select(
                expression.alias("y")
            )
        )
    ]


def round_decimal(value: Decimal, places: int, rounding_mode: str) -> float:
    return float(value.quantize(Decimal(10) ** -places, rounding_mode))


def test_risk_scores_and_labels_from_temperature(spark):
    expected = {
        27.0: (0.0, 0.0, "Normal"),
        27.2: (0.0, 0.02, "Watch"),
        28.0: (0.0, 0.1, "High Risk"),
        29.0: (0.0, 0.2, "High Risk"),
        29.37: (0.185, 0.348, "High Risk"),
        29.75: (0.375, 0.5, "Critical"),
        31.0: (1.0, 1.0, "Critical"),
        33.0: (1.0, 1.0, "Critical"),
        None: (None, 0.0, "Normal"),
    }
    bleaching = thermal.bleaching_risk("x")
    score = thermal.risk_score("x", bleaching)
    results = evaluate_expression(
        spark, "double", expected, struct(bleaching, score, thermal.risk_label(score))
    )
    assert [tuple(result.values()) for result in results] == list(expected.values())


def test_risk_score_does_not_clamp_bleaching_risk(spark):
    assert evaluate_expression(
        spark, "double", [1.5, -0.0951, None], thermal.risk_score(lit(27.0), "x")
    ) == [0.9, -0.0571, 0.0]


def test_at_risk_threshold_is_exclusive(spark):
    assert evaluate_expression(
        spark, "double", [0.02, 0.0201], thermal.is_at_risk("x")
    ) == [False, True]


def test_non_positive_or_missing_risk_gets_default_weight(spark):
    scores = [0.3, 0.0005, 0.0, -0.1, None, float("nan")]
    assert evaluate_expression(
        spark, "double", scores, thermal.objective_weight("x")
    ) == [0.3, 0.0005, *[0.001] * 4]


def test_kelvin_conversion_uses_decimal_half_even_rounding(spark):
    kelvins = [
        Decimal(thousandths) / 1000
        for thousandths in [*range(295_000, 306_000), *range(20_000, 21_000)]
    ]
    expected = [
        round_decimal(kelvin - Decimal("273.15"), 2, ROUND_HALF_EVEN)
        for kelvin in kelvins
    ]
    assert (
        evaluate_expression(
            spark, "double", map(float, kelvins), thermal.to_celsius("x")
        )
        == expected
    )


def test_to_celsius_accepts_celsius_and_rejects_fahrenheit(spark):
    assert evaluate_expression(
        spark, "double", [28.125], thermal.to_celsius("x", "C")
    ) == [28.12]
    with pytest.raises(ValueError, match="unit"):
        thermal.to_celsius("x", "F")


def test_baseline_uses_decimal_half_even_rounding(spark):
    lats = [Decimal(step) / 200 for step in range(-18_000, 18_001)]
    expected = [round_decimal(28 - abs(lat) / 10, 2, ROUND_HALF_EVEN) for lat in lats]
    assert (
        evaluate_expression(
            spark, "double", map(float, lats), thermal.baseline_sst("x")
        )
        == expected
    )


def test_exact_mean_rounds_half_away_from_zero(spark):
    rng = random.Random(0)
    groups = [
        [
            Decimal(rng.randint(-300_000, 300_000)) / 10_000
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(3000)
    ]
    df = frame(
        spark,
        "g int, x double",
        [(g, float(x)) for g, values in enumerate(groups) for x in values],
    )
    means = collect_sorted_tuples(
        df.groupBy("g").agg(exact.exact_mean("x").alias("mean")), "g", "mean"
    )
    assert means == [
        (g, round_decimal(sum(values) / len(values), 4, ROUND_HALF_UP))
        for g, values in enumerate(groups)
    ]


@pytest.mark.parametrize("absurd", [1e15, -1e30, 1e300])
def test_exact_mean_handles_extreme_values(spark, absurd):
    assert evaluate_expression(
        spark, "double", [absurd, absurd], exact.exact_mean("x")
    ) == [pytest.approx(absurd)]


def test_short_name_is_case_sensitive(spark):
    names = ["Great Barrier Reef North", "great barrier reef", None]
    assert evaluate_expression(spark, "string", names, thermal.short_name("x")) == [
        "GBR North",
        "great barrier reef",
        None,
    ]


def test_parse_iso_timestamp(spark):
    six_am_utc = parse_utc("2025-04-01T06:00")
    valid = [
        "2025-04-01T06:00:00+00:00",
        "2025-04-01T06:00:00Z",
        "2025-04-01T06:00:00",
        "2025-04-01T06:00",
    ]
    valid += [
        "2025-04-01T06:00Z",
        "2025-04-01T16:00+10:00",
        "2025-03-31T22:00:00-08:00",
        "2025-04-01T11:30:00+0530",
    ]
    valid += [
        "2025-04-01T08:00:00+02",
        "20250401T060000Z",
        "20250401T060000",
        "2025-04-01T06:00:00,000000Z",
    ]
    invalid = [
        "2025-04-31T06:00:00Z",
        "2025-04-01T25:00:00Z",
        "2025-04-01",
        "06:00:00",
        "2025",
        "n/a",
        "now",
        "",
        None,
    ]
    invalid += [
        "12/04/2025 6am",
        "2025-04-01T06:00:00 Europe/Paris",
        " 2025-04-01T06:00:00Z",
        "2025-04-01T06:00:00Z\n",
    ]
    expected = dict.fromkeys(valid, six_am_utc) | dict.fromkeys(invalid)
    expected["2025-04-01T06:00:00.123456789Z"] = six_am_utc.replace(microsecond=123456)
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(
                    spark, "string", expected, parse_iso_timestamp("x")
                ),
            )
        )
        == expected
    )


def test_date_functions_use_utc(spark):
    timestamps = [
        parse_utc("2025-03-31T23:59:59.999999"),
        parse_utc("2025-04-01T00:00"),
        parse_utc("1969-12-31T23:59:59.500"),
    ]
    days = [date(2025, 3, 31), date(2025, 4, 1), date(1969, 12, 31)]
    assert evaluate_expression(spark, "timestamp", timestamps, utc_day("x")) == days
    assert evaluate_expression(spark, "timestamp", timestamps, utc_month("x")) == [
        day.replace(day=1) for day in days
    ]
    assert evaluate_expression(spark, "date", days[:1], make_utc_timestamp("x", 6)) == [
        parse_utc("2025-03-31T06:00")
    ]


def test_add_hours_ignores_daylight_saving_time(spark):
    assert evaluate_expression(
        spark, "timestamp", [parse_utc("2025-04-05T06:00")], add_hours("x", 24)
    ) == [parse_utc("2025-04-06T06:00")]


def test_merged_totals_stay_exact_beyond_double_precision(spark):
    """With 40 billion readings averaging 28.00005, subtracting 0.0001 from the sum must change the rounded mean."""
    count = 4 * 10**10
    partial_totals = [(1, count, 280_000 * count + count // 2), (1, 0, -1)]
    totals_df = frame(spark, "zone int, n_sst bigint, sst_units bigint", partial_totals)
    totals_df = totals_df.unionByName(
        frame(spark, TOTALS_SCHEMA, []), allowMissingColumns=True
    )
    assert collect_sorted_tuples(
        with_means(totals_df.groupBy("zone").agg(*merge_total_aggs())), "avg_sst"
    ) == [(28.0,)]
    assert collect_sorted_tuples(
        with_means(totals_df.filter("n_sst > 0")), "avg_sst"
    ) == [(28.0001,)]
