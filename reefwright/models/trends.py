"""Per-group linear regressions that use only aggregate functions, so they scale to any number of groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    unix_date,
    var_pop,
    when,
)

from reefwright.functions.exact import snap_to_zero
from reefwright.functions.thermal import estimate_sst_from_latitude
from reefwright.functions.utc import utc_month
from reefwright.risk.daily import measured

LATITUDE_FITS_SCHEMA = "month date, hemisphere string, n_readings bigint, intercept double, slope double, rmse double, fixed_rmse double"

# Minimum number of measured days needed for a reliable per-zone estimate.
MIN_DAYS = 14

# An unexplained variance ratio (1 - R^2) below this is floating-point error from a perfect fit.
_RELATIVE_NOISE_TOLERANCE = 1e-13


def fit_latitude_baseline(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of SST on absolute latitude, per month and hemisphere.

    ``rmse`` is the error of the fitted line and ``fixed_rmse`` is the error of the current imputation formula.
    """
    sst, abs_lat = col("sst_celsius"), F.abs("lat")
    hemisphere = when(col("lat") >= 0, "north").otherwise("south")
    unexplained_ratio = snap_to_zero(
        1 - regr_r2(sst, abs_lat), _RELATIVE_NOISE_TOLERANCE
    )
    fixed_rmse = sqrt(avg(F.pow(sst - estimate_sst_from_latitude("lat"), 2)))
    fit_stats = {
        "intercept": regr_intercept(sst, abs_lat),
        "slope": regr_slope(sst, abs_lat),
        "rmse": least(sqrt(var_pop(sst) * F.abs(unexplained_ratio)), fixed_rmse),
        "fixed_rmse": fixed_rmse,
    }
    return (
        measured(readings)
        .filter(col("lat").isNotNull())
        .groupBy(utc_month("event_time").alias("month"), hemisphere.alias("hemisphere"))
        .agg(
            count("*").alias("n_readings"),
            *[snap_to_zero(value).alias(name) for name, value in fit_stats.items()],
            (F.min("lat") < F.max("lat")).alias("has_spread"),
        )
        .filter("has_spread")
        .drop("has_spread")
    )


def fit_zone_warming_trend(daily: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Fit each zone's ``daily_sst`` trend in degrees per day and extrapolate it past the last measured day."""
    epoch_day = unix_date("day")
    slope = regr_slope("daily_sst", epoch_day)
    return (
        daily.groupBy("reef_id")
        .agg(
            count("*").alias("n_days"),
            F.max("day").alias("last_day"),
            snap_to_zero(slope).alias("slope_per_day"),
            (
                avg("daily_sst")
                + slope * (F.max(epoch_day) + days_ahead - avg(epoch_day))
            ).alias("projected_sst"),
        )
        .filter(col("n_days") >= MIN_DAYS)
    )
