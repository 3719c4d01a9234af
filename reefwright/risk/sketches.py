"""Approximate aggregations using mergeable sketches, whose size does not grow with the number of readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from reefwright.functions.thermal import exceeds_bleaching_threshold
from reefwright.ingest.messages import drop_missing_keys
from reefwright.operators.skew import sketch_merge_bucket
from reefwright.risk.daily import with_event_day
from reefwright.risk.windows import WINDOW_DAYS, window_bounds, explode_day_windows

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def estimate_sst_quantiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each zone's median, 90th and 99th percentile of temperature, to within ``rank_error``."""
    quantiles = percentile_approx(
        "sst_celsius", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        drop_missing_keys(readings)
        .filter(col("sst_celsius").isNotNull())
        .groupBy("reef_id")
        .agg(
            count("*").alias("n_values"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)]
        )
    )


def estimate_reporting_zones(readings: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Estimate how many distinct zones reported, and how many exceeded the bleaching threshold, per window.

    Each reading updates one daily HyperLogLog sketch; each sliding window is the union of its daily sketches.
    """
    zone_hash = xxhash64("reef_id")
    grouped = with_event_day(readings).groupBy("day", sketch_merge_bucket())
    daily_sketches = grouped.agg(
        count("*").alias("n_readings"),
        hll_sketch_agg(zone_hash, _HLL_PRECISION).alias("zones"),
        hll_sketch_agg(
            when(exceeds_bleaching_threshold("sst_celsius"), zone_hash), _HLL_PRECISION
        ).alias("hot_zones"),
    )
    return (
        daily_sketches.select("*", explode_day_windows(days, 1))
        .groupBy(*window_bounds(days))
        .agg(
            F.sum("n_readings").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("zones")).alias("approx_zones"),
            hll_sketch_estimate(hll_union_agg("hot_zones")).alias("approx_hot_zones"),
        )
    )
