"""Risk reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from reefwright.risk import (
    daily,
    dashboard,
    hotspots,
    scoring,
    sketches,
    snapshot,
    windows,
)
from reefwright.sources.tables import Tables


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["reef_readings"]


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the composite risk score for every archived reading that has a zone id."""
    return scoring.score_readings(_load_archive(spark, data_dir)).select(
        "reef_id",
        "event_time",
        "sst_celsius",
        "bleaching_risk",
        "data_source",
        "risk_score",
        "processed_at",
    )


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest scored readings, for inspecting the scoring inputs."""
    return scoring.preview_readings(
        scoring.score_readings(_load_archive(spark, data_dir))
    )


def zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's risk snapshot: mean temperature, bleaching risk and score per zone."""
    return snapshot.zone_risk(_load_archive(spark, data_dir))


def rank_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk zones."""
    return dashboard.rank_zones(zone_risk(spark, data_dir))


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every zone with its temperature, risk, label and threshold flags, ranked by descending risk."""
    return dashboard.build_status_report(zone_risk(spark, data_dir))


def risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monitored and at-risk zone counts, mean temperature and maximum risk."""
    return dashboard.risk_overview(zone_risk(spark, data_dir))


def portfolio_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk metrics by portfolio and month, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return dashboard.portfolio_risk_rollup(
        tables["reef_readings"], tables["reef_zones"]
    )


def windowed_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and risk per zone over a 7-day window that slides by one day."""
    return windows.compute_windowed_risk(_load_archive(spark, data_dir))


def thermal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 7-day sliding windows in which a zone had a reading above the bleaching threshold."""
    return windows.detect_thermal_anomalies(_load_archive(spark, data_dir))


def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hot days per zone, since sustained heat causes coral bleaching."""
    return daily.hot_spells(daily.daily_sst(_load_archive(spark, data_dir)))


def heat_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree-weeks above the bleaching threshold over the trailing 12 weeks, per zone and day."""
    return daily.heat_stress(daily.daily_sst(_load_archive(spark, data_dir)))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in a zone's daily risk label, for alerting on escalation and recovery."""
    return daily.status_transitions(_load_archive(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster at-risk zones into hotspots by transitively linking neighbours within 5 km."""
    tables = Tables(spark, data_dir)
    return hotspots.find_hotspot_clusters(
        snapshot.compute_zone_scores(tables["reef_readings"]), tables["reef_zones"]
    )


def approx_sst_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of temperature per zone, which the mean does not capture."""
    return sketches.estimate_sst_quantiles(_load_archive(spark, data_dir))


def approx_reporting_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting zones and hot zones in each 7-day sliding window."""
    return sketches.estimate_reporting_zones(_load_archive(spark, data_dir))
