"""Data quality reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from reefwright.quality import feed, gaps, readings
from reefwright.risk.daily import daily_sst
from reefwright.sources.tables import Tables


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by zone and event time, preferring measured values to retries and imputations."""
    return readings.dedup_readings(Tables(spark, data_dir)["reef_readings"])


def mock_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how imputed readings bias each zone's risk and whether they change its label."""
    return readings.compute_mock_bias(Tables(spark, data_dir)["reef_readings"])


def bleaching_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose reported bleaching risk is inconsistent with their temperature."""
    return readings.audit_bleaching_values(Tables(spark, data_dir)["reef_readings"])


def sst_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes and unit errors: readings more than 3 degrees from their zone's monthly median."""
    return readings.sst_outliers(Tables(spark, data_dir)["reef_readings"])


def zone_identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track zone renames and moves, which split a zone's snapshot rows and exclude it from the plan."""
    return readings.zone_identity_changes(Tables(spark, data_dir)["reef_readings"])


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's rejected, duplicate, imputed, undated and late messages per day."""
    return feed.feed_health(Tables(spark, data_dir).topic.read())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones that produce at least 0.5% of the topic's readings, with approximate counts."""
    return feed.find_heavy_hitters(Tables(spark, data_dir).topic.read())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a catalogued zone has no readings, for backfilling."""
    tables = Tables(spark, data_dir)
    return gaps.reporting_gaps(tables["reef_readings"], tables["reef_zones"])


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily temperature series per zone by interpolating between measured days."""
    return gaps.interpolate_gaps(daily_sst(Tables(spark, data_dir)["reef_readings"]))


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily temperatures from zones within 5 km, a better predictor than latitude."""
    tables = Tables(spark, data_dir)
    return gaps.fill_gaps_from_neighbours(
        daily_sst(tables["reef_readings"]), tables["reef_zones"]
    )
