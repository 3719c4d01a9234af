"""Daily time series per zone and the metrics derived from them.

Readings are first aggregated to one row per zone and day, so each window partition is bounded by the
number of calendar days, regardless of how many readings a zone sends.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lit,
    row_number,
    unix_date,
    zeroifnull,
)

from reefwright import defaults
from reefwright.functions.exact import (
    exact_mean,
    exact_sum,
    from_fixed_point,
    to_fixed_point,
)
from reefwright.functions.thermal import (
    excess_heat,
    exceeds_bleaching_threshold,
    risk_label,
)
from reefwright.functions.utc import utc_day
from reefwright.risk.snapshot import compute_zone_scores
from reefwright.risk.totals import reading_total_aggs


def get_date_range(df: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest UTC dates of ``event_time``."""
    first_day, last_day = df.agg(
        utc_day(F.min("event_time")), utc_day(F.max("event_time"))
    ).first()
    return first_day, last_day


def with_event_day(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``reef_id`` or ``event_time`` and add the UTC ``day`` column."""
    has_keys = col("reef_id").isNotNull() & col("event_time").isNotNull()
    return readings.filter(has_keys).withColumn("day", utc_day("event_time"))


def measured(readings: DataFrame) -> DataFrame:
    """Filter to timestamped readings from the measured source with a temperature in the plausible range."""
    is_plausible = col("sst_celsius").between(*defaults.PLAUSIBLE_SST_RANGE)
    return with_event_day(readings).filter(
        (col("data_source") == defaults.SOURCE_MEASURED) & is_plausible
    )


def daily_sst(readings: DataFrame) -> DataFrame:
    """Compute the mean measured temperature per zone and day as ``daily_sst``."""
    return (
        measured(readings)
        .groupBy("reef_id", "day")
        .agg(exact_mean("sst_celsius").alias("daily_sst"))
    )


def aggregate_daily_totals(
    readings: DataFrame, threshold: float = defaults.BLEACHING_SST
) -> DataFrame:
    """Aggregate readings from all sources into totals per zone and day."""
    return (
        with_event_day(readings)
        .groupBy("reef_id", "day")
        .agg(*reading_total_aggs(threshold))
    )


def zone_day_window() -> WindowSpec:
    """Return a window partitioned by zone and ordered by day, with range frames measured in calendar days."""
    return Window.partitionBy("reef_id").orderBy(unix_date("day"))


def trailing_sum(value: Column, days: int) -> Column:
    """Return the rolling sum over the current day and the preceding ``days - 1`` calendar days.

    Subtracting two cumulative sums is O(1) per row, whereas a sliding frame is re-aggregated for each row.
    """
    frames = [
        zone_day_window().rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -days)
    ]
    return F.sum(value).over(frames[0]) - zeroifnull(F.sum(value).over(frames[1]))


def hot_spells(daily: DataFrame) -> DataFrame:
    """Find each zone's runs of consecutive days with ``daily_sst`` above the bleaching threshold."""
    spell_id = unix_date("day") - row_number().over(zone_day_window())
    return (
        daily.filter(exceeds_bleaching_threshold("daily_sst"))
        .withColumn("spell", spell_id)
        .groupBy("reef_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("n_days"),
            F.max("daily_sst").alias("peak_sst"),
            exact_sum(excess_heat("daily_sst")).alias("degree_days"),
        )
        .drop("spell")
    )


def heat_stress(daily: DataFrame, weeks: int = 12) -> DataFrame:
    """Accumulate heat above the bleaching threshold over the trailing ``weeks``, in degree-weeks."""
    excess = to_fixed_point(greatest(excess_heat("daily_sst"), lit(0.0)))
    return daily.select(
        "reef_id",
        "day",
        "daily_sst",
        trailing_sum(lit(1), 7 * weeks).alias("n_days"),
        (from_fixed_point(trailing_sum(excess, 7 * weeks)) / 7).alias("degree_weeks"),
    )


def status_transitions(readings: DataFrame) -> DataFrame:
    """Return the days on which a zone's risk label differs from that of its previous day with readings."""
    previous_score = lag("risk_score").over(zone_day_window())
    return (
        compute_zone_scores(with_event_day(readings), "day")
        .withColumns(
            {
                "previous_day": lag("day").over(zone_day_window()),
                "previous_score": previous_score,
            }
        )
        .select(
            "reef_id",
            "day",
            "previous_day",
            risk_label("previous_score").alias("from_status"),
            risk_label("risk_score").alias("to_status"),
            "risk_score",
            (col("risk_score") > col("previous_score")).alias("escalated"),
        )
        .filter(col("from_status") != col("to_status"))
    )
