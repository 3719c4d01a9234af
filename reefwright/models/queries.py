"""Fit models to the archive in a data directory. Fitted parameters are saved to a new scratch path by default."""

from pyspark.sql import DataFrame, SparkSession

from reefwright.models import forecasts, regimes, trends
from reefwright.risk.daily import daily_sst
from reefwright.sources.scratch import new_scratch_path
from reefwright.sources.stored import StoredTable
from reefwright.sources.tables import Tables


def _load_daily_sst(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sst(Tables(spark, data_dir)["reef_readings"])


def fit_latitude_baseline(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit a latitude baseline for imputing failed fetches, and report its improvement over the fixed baseline."""
    table = StoredTable(
        spark,
        model_path or new_scratch_path(spark, "latitude-model"),
        trends.LATITUDE_FITS_SCHEMA,
    )
    table.replace(
        trends.fit_latitude_baseline(Tables(spark, data_dir)["reef_readings"])
    )
    return table.read()


def zone_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's warming or cooling rate and its one-month projection."""
    return trends.fit_zone_warming_trend(_load_daily_sst(spark, data_dir))


def forecast_sst(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return one-day-ahead temperature forecasts and actual values for the last four weeks."""
    model, predictions_df = forecasts.forecast_sst(_load_daily_sst(spark, data_dir))
    model.save(spark, model_path or new_scratch_path(spark, "forecast-model"))
    return predictions_df


def predict_heat_onset(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the probability that a zone below the bleaching threshold crosses it within a week, for early warning."""
    model, predictions_df = forecasts.predict_heat_onset(
        _load_daily_sst(spark, data_dir)
    )
    model.save(spark, model_path or new_scratch_path(spark, "onset-model"))
    return predictions_df


def thermal_regimes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster zones into five regimes by mean temperature and variability, so similar zones can be managed alike."""
    model_df, zones_df = regimes.cluster_thermal_regimes(
        _load_daily_sst(spark, data_dir)
    )
    StoredTable(
        spark,
        model_path or new_scratch_path(spark, "regime-model"),
        regimes.REGIME_MODEL_SCHEMA,
    ).replace(model_df)
    return zones_df
