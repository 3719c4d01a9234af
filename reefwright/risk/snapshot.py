"""Per-zone risk aggregated over all readings."""

from pyspark.sql import DataFrame

from reefwright import schemas
from reefwright.functions.exact import ColumnOrName, exact_mean
from reefwright.functions.thermal import risk_score
from reefwright.ingest.messages import drop_missing_keys
from reefwright.risk.totals import reading_total_aggs, with_means


def aggregate_snapshot_totals(readings: DataFrame) -> DataFrame:
    """Aggregate totals per zone identity. A renamed or moved zone has one row for each name and position."""
    return (
        drop_missing_keys(readings)
        .groupBy(*schemas.ZONE_IDENTITY_COLUMNS)
        .agg(*reading_total_aggs())
    )


def zone_risk(readings: DataFrame) -> DataFrame:
    """Compute the risk snapshot from a batch or streaming DataFrame of readings.

    Readings are scored before averaging, so a reading with a null measure scores 0 and lowers its
    zone's risk.
    """
    return with_means(aggregate_snapshot_totals(readings)).select(
        schemas.column_names(schemas.SNAPSHOT)
    )


def compute_zone_scores(readings: DataFrame, *periods: ColumnOrName) -> DataFrame:
    """Compute the mean ``risk_score`` per ``reef_id``, regardless of name changes, optionally per period."""
    return (
        drop_missing_keys(readings)
        .groupBy("reef_id", *periods)
        .agg(exact_mean(risk_score()).alias("risk_score"))
    )
