"""Producer jobs that publish readings, and the quarantine job for invalid messages."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from reefwright import schemas
from reefwright.ingest.messages import OK, encode_readings, parse_messages
from reefwright.ingest.observations import (
    build_daily_schedule,
    impute_missing_readings,
    parse_responses,
    build_requests,
)
from reefwright.risk.daily import get_date_range
from reefwright.sources.files import Folder
from reefwright.sources.grid_service import Transport, fetch_responses, http_get
from reefwright.sources.scans import ensure_parallelism
from reefwright.sources.scratch import checkpoint
from reefwright.sources.stored import StoredTable
from reefwright.sources.topics import Topic

QUARANTINE_SCHEMA = f"{schemas.MESSAGES}, status string"


class PublishAttemptLog:
    """Marker files recording each batch's first publish attempt, so that a retry can find what was already sent."""

    _TIME = "%Y%m%dT%H%M%S.%fZ"

    def __init__(self, folder: Folder):
        self._folder = folder
        self._own: list[str] = []

    def first(self, batch_id: str) -> datetime | None:
        """Return the start time of the batch's first attempt, or None if there was none."""
        markers = (name.partition(".began.") for name in self._folder.names())
        start_times = [
            datetime.strptime(timestamp, self._TIME)
            for name, _, timestamp in markers
            if name == batch_id
        ]
        return min(start_times).replace(tzinfo=timezone.utc) if start_times else None

    def begin(self, batch_id: str) -> datetime:
        """Record the batch's first attempt and return its start time."""
        now = datetime.now(timezone.utc)
        self._own.append(f"{batch_id}.began.{now:{self._TIME}}")
        self._folder.add_marker(self._own[-1])
        return now

    def forget_own(self) -> None:
        """Delete the markers created by this instance. Call this once their batches can no longer be replayed."""
        while self._own:
            self._folder.remove_own(self._own.pop())


def publish_readings(readings: DataFrame, topic: Topic) -> None:
    """Publish one message per reading."""
    topic.publish(encode_readings(readings))


def ingest_readings(
    zones: DataFrame, responses: DataFrame, topic: Topic, unit: str = "K"
) -> None:
    """Publish one reading per zone and day over the date range of the recorded responses."""
    schedule = build_daily_schedule(zones, *get_date_range(responses))
    publish_readings(
        impute_missing_readings(
            schedule, parse_responses(ensure_parallelism(responses), unit)
        ),
        topic,
    )


def poll_zones(
    zones: DataFrame,
    base_url: str,
    topic: Topic,
    event_time: datetime | None = None,
    unit: str = "K",
    transport: Transport = http_get,
) -> None:
    """Poll the live service and publish one reading per zone, all with the same event time."""
    schedule = zones.withColumn(
        "event_time", lit(event_time or datetime.now(timezone.utc))
    )
    responses = fetch_responses(build_requests(schedule, base_url), transport)
    publish_readings(
        impute_missing_readings(schedule, parse_responses(responses, unit)), topic
    )


def quarantine_rejects(messages: DataFrame, path: str) -> DataFrame:
    """Quarantine the messages that fail validation with their raw payloads, and return every message's status."""
    is_rejected = col("status") != OK
    parsed = parse_messages(messages).withColumn(
        "value", when(is_rejected, col("value"))
    )
    validated = checkpoint(parsed.select(schemas.column_names(QUARANTINE_SCHEMA)))
    StoredTable(messages.sparkSession, path, QUARANTINE_SCHEMA).replace(
        validated.filter(is_rejected)
    )
    return validated.select("msg_id", "status")
