"""Named queries that run each ingestion step on a directory of input tables."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reefwright.ingest import catalogue, messages, observations
from reefwright.sources.grid_service import Transport, fetch_responses, http_get
from reefwright.sources.scans import ensure_parallelism
from reefwright.sources.tables import Tables

GRID_URL_CONFIG_KEY = "spark.reefwright.gridUrl"

# Uses the reserved .example domain, so requests never reach a real host.
PLACEHOLDER_GRID_URL = "https://sst.example/grid.json"

BACKFILL_PERIOD = (date(2025, 5, 1), date(2025, 5, 14))


def load_zone_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zones with their costs and a validation status for fetching and planning."""
    tables = Tables(spark, data_dir)
    return catalogue.validate_catalogue(tables["reef_zones"], tables["zone_params"])


def request_grid(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = BACKFILL_PERIOD,
    base_url: str = PLACEHOLDER_GRID_URL,
) -> DataFrame:
    """Build the backfill requests, one URL per zone and day, without fetching them."""
    return observations.build_requests(
        observations.build_daily_schedule(
            Tables(spark, data_dir)["reef_zones"], *date_range
        ),
        base_url,
    )


def fetch_observations(
    spark: SparkSession, data_dir: str, transport: Transport = http_get
) -> DataFrame:
    """Fetch today's temperature for every zone from the live service; null where the request fails.

    The service URL comes from the Spark config ``spark.reefwright.gridUrl``. If it is unset, every request fails.
    """
    today = datetime.now(timezone.utc).date()
    requests = request_grid(
        spark,
        data_dir,
        (today, today),
        spark.conf.get(GRID_URL_CONFIG_KEY, PLACEHOLDER_GRID_URL),
    )
    return observations.parse_responses(fetch_responses(requests, transport))


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded response into a Celsius temperature or a failure reason."""
    return observations.parse_responses(
        ensure_parallelism(Tables(spark, data_dir)["grid_responses"])
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's messages into typed readings, dropping those that are unparseable or have no ``reef_id``."""
    return messages.decode_messages(Tables(spark, data_dir).topic.read()).drop(
        "received_at"
    )
