"""Forecast each zone's next-day temperature and its probability of heat onset within a week.

Each model is pooled over all zones, with features derived from each zone's own recent history.
Features use only the row's day and earlier days. Each model is trained on data available before its
test period and evaluated only on that period.
"""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    exp,
    greatest,
    least,
    lit,
    signum,
)

from reefwright import defaults
from reefwright.functions.thermal import exceeds_bleaching_threshold
from reefwright.models.coefficients import Coefficients
from reefwright.risk.daily import trailing_sum, zone_day_window
from reefwright.sources.scratch import checkpoint

TEST_DAYS = 28
ONSET_HORIZON_DAYS = 7

FORECAST_FEATURES = ("pull_2", "pull_4", "pull_7", "pull_28", "spike")
ONSET_FEATURES = ("margin_1", "margin_7", "margin_28")

# Light L2 regularisation keeps the fit well defined with constant features or perfectly separable classes.
_RIDGE_PENALTY = 1e-4


def _trailing_mean(days: int) -> Column:
    return trailing_sum(col("daily_sst"), days) / trailing_sum(lit(1), days)


def _get_last_day(df: DataFrame) -> date:
    return df.agg(F.max("day")).first()[0] or date.today()


def add_forecast_features(daily: DataFrame) -> DataFrame:
    """Add mean-reversion features: each trailing mean minus the day's temperature.

    ``spike`` is the part of the 7-day deviation beyond one degree, since jumps that large mostly revert.
    """
    deviations = {
        f"pull_{days}": _trailing_mean(days) - col("daily_sst")
        for days in (2, 4, 7, 28)
    }
    weekly_deviation = col("pull_7")
    return daily.withColumns(deviations).withColumn(
        "spike",
        signum(weekly_deviation) * greatest(F.abs(weekly_deviation) - 1, lit(0.0)),
    )


def predict_next_day_sst(model: Coefficients) -> Column:
    """Return the next-day forecast for a row produced by ``add_forecast_features``."""
    return col("daily_sst") + model.apply()


def forecast_sst(daily: DataFrame) -> tuple[Coefficients, DataFrame]:
    """Fit a model of the next-day change, and return it with one-day-ahead forecasts for the last four weeks."""
    next_day_sst = F.max("daily_sst").over(zone_day_window().rangeBetween(1, 1))
    features_df = checkpoint(
        add_forecast_features(daily.withColumn("actual_sst", next_day_sst))
    )
    in_test_period = col("day") >= _get_last_day(features_df) - timedelta(
        days=TEST_DAYS
    )
    labelled_df = features_df.dropna(subset="actual_sst").withColumn(
        "label", col("actual_sst") - col("daily_sst")
    )
    train_df = labelled_df.filter(~in_test_period)

    if train_df.isEmpty():
        model = Coefficients()
    else:
        model = Coefficients.fit(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
            train_df,
            FORECAST_FEATURES,
        )
    return model, labelled_df.filter(in_test_period).select(
        "reef_id",
        date_add("day", 1).alias("day"),
        col("daily_sst").alias("previous_sst"),
        "actual_sst",
        predict_next_day_sst(model).alias("predicted_sst"),
    )


def add_onset_features(daily: DataFrame) -> DataFrame:
    """Add the margins of the day's value and trailing means below the threshold, clipped to the informative range."""
    margins = {
        days: defaults.BLEACHING_SST - _trailing_mean(days) for days in (1, 7, 28)
    }
    return daily.withColumns(
        {
            f"margin_{days}": least(greatest(margin, lit(-1.0)), lit(3.0))
            for days, margin in margins.items()
        }
    )


def predict_onset_probability(model: Coefficients) -> Column:
    """Return the probability of crossing the threshold within a week for a row produced by ``add_onset_features``."""
    return 1 / (1 + exp(-model.apply()))


def predict_heat_onset(daily: DataFrame) -> tuple[Coefficients, DataFrame]:
    """Fit a classifier for crossing the threshold within a week, and score the last four weeks with known outcomes."""
    future_max_sst = F.max("daily_sst").over(
        zone_day_window().rangeBetween(1, ONSET_HORIZON_DAYS)
    )
    features_df = checkpoint(
        add_onset_features(
            daily.withColumn("crossed", exceeds_bleaching_threshold(future_max_sst))
        )
    )
    horizon = timedelta(days=ONSET_HORIZON_DAYS)
    test_end = _get_last_day(features_df) - horizon
    test_start = test_end - timedelta(days=TEST_DAYS - 1)
    labelled_df = features_df.filter(
        ~exceeds_bleaching_threshold("daily_sst") & col("crossed").isNotNull()
    )
    # Training labels look a week ahead, so that week must also end before the test period to avoid leakage.
    train_df = labelled_df.filter(col("day") < test_start - horizon).withColumn(
        "label", col("crossed").cast("double")
    )

    n_positive, n_negative = train_df.agg(
        count_if("crossed"), count_if(~col("crossed"))
    ).first()
    if n_positive and n_negative:
        model = Coefficients.fit(
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4),
            train_df,
            ONSET_FEATURES,
        )
    else:
        model = Coefficients(intercept=math.log((n_positive + 1) / (n_negative + 1)))
    test_df = labelled_df.filter(col("day").between(test_start, test_end))
    return model, test_df.select(
        "reef_id",
        "day",
        "daily_sst",
        "crossed",
        predict_onset_probability(model).alias("probability"),
    )
