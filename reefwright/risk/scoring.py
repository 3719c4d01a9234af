"""Risk scoring for individual readings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, current_timestamp, lit

from reefwright.functions.thermal import risk_score
from reefwright.ingest.messages import drop_missing_keys


def score_readings(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``risk_score`` and ``processed_at`` (default: current timestamp) to readings that have a zone id."""
    processed_at = lit(as_of) if as_of else current_timestamp()
    return drop_missing_keys(readings).withColumns(
        {"risk_score": risk_score(), "processed_at": processed_at}
    )


def preview_readings(scored_readings: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` earliest scored readings in a deterministic order, independent of the file layout."""
    sort_columns = (
        "event_time",
        "reef_id",
        "name",
        "sst_celsius",
        "bleaching_risk",
        "data_source",
    )
    earliest = scored_readings.orderBy(*map(asc_nulls_last, sort_columns)).limit(n)
    return earliest.select(
        "reef_id", "name", "sst_celsius", "bleaching_risk", "risk_score", "data_source"
    )
