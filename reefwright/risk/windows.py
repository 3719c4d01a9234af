"""Sliding window aggregations over whole UTC days (seven days by default)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
)

from reefwright import defaults
from reefwright.functions.thermal import excess_heat
from reefwright.functions.utc import make_utc_timestamp
from reefwright.operators.skew import sketch_merge_bucket, estimate_num_partitions
from reefwright.risk.daily import with_event_day
from reefwright.risk.totals import merge_total_aggs, reading_total_aggs, with_means

WINDOW_DAYS = 7

# Windows budgeted per row when sizing partitions. A reading that falls in more windows counts as multiple rows.
_WINDOWS_PER_ROW = 7


def explode_day_windows(days: int, slide: int) -> Column:
    """Return a generator column with the start day (``first_day``) of each window containing the row's ``day``."""
    if not 0 < slide <= days:
        raise ValueError(
            "a window must slide by at least one day and at most its own length"
        )
    day = unix_date("day")
    return explode(sequence(day - pmod(day, slide), day - days + 1, lit(-slide))).alias(
        "first_day"
    )


def window_bounds(days: int) -> list[Column]:
    """Return the ``window_start`` and ``window_end`` columns for windows from ``explode_day_windows``."""
    first_day = date_from_unix_date("first_day")
    return [
        make_utc_timestamp(first_day).alias("window_start"),
        make_utc_timestamp(first_day + days).alias("window_end"),
    ]


def aggregate_window_totals(
    readings: DataFrame,
    days: int = WINDOW_DAYS,
    slide: int = 1,
    threshold: float = defaults.BLEACHING_SST,
) -> DataFrame:
    """Aggregate totals per zone and window. Setting ``slide`` equal to ``days`` gives tumbling windows.

    Daily totals are repartitioned by zone before being exploded into windows, so the exploded rows are never
    shuffled. In the worst case every reading has its own day and windows, so the partition count for both
    aggregations scales with the input row count. Skewed (zone, day) keys are pre-aggregated in salt buckets.
    """
    windows = explode_day_windows(days, slide)
    num_partitions = estimate_num_partitions(
        readings.sparkSession,
        readings.count() * math.ceil(days / slide / _WINDOWS_PER_ROW),
    )
    return (
        with_event_day(readings)
        .select(
            "reef_id", "day", "sst_celsius", "bleaching_risk", sketch_merge_bucket()
        )
        .repartition(num_partitions, "reef_id", "day", "lane")
        .groupBy("reef_id", "day", "lane")
        .agg(*reading_total_aggs(threshold))
        .repartition(num_partitions, "reef_id")
        .select("*", windows)
        .groupBy("reef_id", "first_day")
        .agg(*merge_total_aggs())
        .select("*", *window_bounds(days))
    )


def compute_window_metrics(totals: DataFrame) -> DataFrame:
    """Compute temperature and risk metrics per zone and window from the window totals."""
    return with_means(totals).select(
        "reef_id",
        "window_start",
        "window_end",
        "n_readings",
        "avg_sst",
        "max_sst",
        "avg_risk_score",
    )


def filter_window_anomalies(
    totals: DataFrame, threshold: float = defaults.BLEACHING_SST
) -> DataFrame:
    """Return windows with a reading above ``threshold``. ``totals`` must be aggregated with the same threshold."""
    max_excess = excess_heat("max_sst", threshold).alias("max_excess")
    return totals.filter(col("n_above") > 0).select(
        "reef_id", "window_start", "window_end", "n_readings", "n_above", max_excess
    )


def compute_windowed_risk(
    readings: DataFrame, days: int = WINDOW_DAYS, slide: int = 1
) -> DataFrame:
    """Compute the reading count, mean and max temperature, and mean risk per zone and window."""
    return compute_window_metrics(aggregate_window_totals(readings, days, slide))


def detect_thermal_anomalies(
    readings: DataFrame,
    days: int = WINDOW_DAYS,
    slide: int = 1,
    threshold: float = defaults.BLEACHING_SST,
) -> DataFrame:
    """Return the windows in which a zone exceeded the threshold, with the exceedance count and maximum excess."""
    return filter_window_anomalies(
        aggregate_window_totals(readings, days, slide, threshold), threshold
    )
