"""Stored tables that are updated incrementally from message batches, without reprocessing earlier ones."""

from datetime import date, datetime, time, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_seconds, when, zeroifnull

from reefwright import schemas
from reefwright.ingest.messages import decode_messages
from reefwright.quality.readings import MEASURE_COLUMNS, dedup_readings
from reefwright.risk.daily import aggregate_daily_totals, with_event_day
from reefwright.risk.snapshot import aggregate_snapshot_totals
from reefwright.risk.totals import TOTALS_SCHEMA, merge_total_aggs, with_means
from reefwright.sources.scratch import checkpoint
from reefwright.sources.stored import PartitionedTable, StoredTable
from reefwright.sources.topics import Topic

_ARCHIVE_LABEL = "archive"


def _filter_received_between(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    return messages.filter((col("received_at") >= start) & (col("received_at") < end))


def read_daily_batch(topic: Topic, day: date) -> DataFrame:
    """Read the messages received on a UTC day. The day must have ended so that the batch is complete."""
    start = datetime.combine(day, time.min, timezone.utc)
    end = start + timedelta(days=1)
    if end > datetime.now(timezone.utc):
        raise ValueError(f"messages can still arrive on {day}")
    return _filter_received_between(topic.read(since=start), start, end)


def split_by_arrival_time(messages: DataFrame, n_batches: int) -> dict[str, DataFrame]:
    """Split messages into equal ``received_at`` intervals, keyed by a batch id built from the interval bounds."""
    arrival_seconds = unix_seconds("received_at")
    first, last = messages.agg(F.min(arrival_seconds), F.max(arrival_seconds)).first()
    if first is None:
        return {}
    bounds = [
        first + (last + 1 - first) * step // n_batches for step in range(n_batches + 1)
    ]
    timestamps = {
        bound: datetime.fromtimestamp(bound, timezone.utc) for bound in bounds
    }
    return {
        f"{start}-{end}": _filter_received_between(
            messages, timestamps[start], timestamps[end]
        )
        for start, end in pairwise(bounds)
    }


def _change_type(in_archive: Column, in_topic: Column) -> Column:
    return (
        when(~in_archive, "inserted")
        .when(~in_topic, "unchanged")
        .otherwise("updated")
        .alias("change")
    )


def _initialize_table(table: StoredTable, df: DataFrame) -> None:
    """Run a table's initial load. Does nothing if it is already seeded, and raises if it holds other data."""
    if table.has_applied(_ARCHIVE_LABEL):
        return
    if table.is_written():
        raise FileExistsError(
            f"{table.folder.path} already holds rows that the archive would replace"
        )
    table.replace(df, _ARCHIVE_LABEL)


class MergedSnapshot:
    """A risk snapshot stored with its exact totals, so that new readings can be merged incrementally.

    The planner reads it like any other snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, f"{schemas.SNAPSHOT}, {TOTALS_SCHEMA}, n_archived bigint"
        )

    def seed(self, archive: DataFrame) -> None:
        """Initialize the snapshot from the archived readings."""
        _initialize_table(
            self._table,
            with_means(aggregate_snapshot_totals(archive)).withColumn(
                "n_archived", col("n_readings")
            ),
        )

    def merge(self, messages: DataFrame, batch_id: str) -> bool:
        """Merge a batch's readings into the snapshot. Return False if the batch was already applied."""
        label = f"batch-{batch_id}"
        if self._table.has_applied(label):
            return False
        if self._table.is_written() and not self._table.current_label():
            raise ValueError(
                f"the snapshot at {self._table.folder.path} was stored without the totals that merging needs"
            )
        merged = (
            self._table.read_or_empty()
            .unionByName(
                aggregate_snapshot_totals(decode_messages(messages)),
                allowMissingColumns=True,
            )
            .groupBy(*schemas.ZONE_IDENTITY_COLUMNS)
            .agg(
                *merge_total_aggs(), zeroifnull(F.sum("n_archived")).alias("n_archived")
            )
        )
        self._table.replace(with_means(merged), label)
        return True

    def read(self) -> DataFrame:
        """Return the snapshot with each row's reading count and change type."""
        change_type = _change_type(
            col("n_archived") > 0, col("n_readings") > col("n_archived")
        )
        return self._table.read().select(
            *schemas.column_names(schemas.SNAPSHOT), "n_readings", change_type
        )


class Archive:
    """A table with one reading per zone and event time, partitioned by day and updated by upserts."""

    _KEY = ("reef_id", "event_time", "day")
    _PLACE = ("name", "lat", "lon")

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.READINGS}, seeded boolean, received_at timestamp, msg_id bigint, day date"
        self._table = PartitionedTable(spark, path, schema, "day")

    def seed(self, archive: DataFrame) -> None:
        """Initialize the table from the deduplicated archived readings."""
        lineage_columns = {
            "seeded": lit(True),
            "received_at": lit(None).cast("timestamp"),
            "msg_id": lit(None).cast("long"),
        }
        _initialize_table(
            self._table,
            with_event_day(dedup_readings(archive, also=self._PLACE)).withColumns(
                lineage_columns
            ),
        )

    def upsert(self, messages: DataFrame) -> None:
        """Insert new readings and update existing ones, rewriting only the affected day partitions.

        The most recently received message is kept across all batches, so they can be replayed or applied in any order.
        """
        incoming = checkpoint(
            self._latest(
                with_event_day(decode_messages(messages)).withColumn(
                    "seeded", lit(False)
                )
            )
        )
        self._table.replace(
            self._latest(self._table.read_parts_of(incoming).unionByName(incoming))
        )

    def read(self) -> DataFrame:
        """Return the readings with each row's change type."""
        change_type = _change_type(col("seeded"), col("msg_id").isNotNull())
        return self._table.read().select(
            *schemas.column_names(schemas.READINGS), change_type
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = F.max(
            struct("received_at", "msg_id", *MEASURE_COLUMNS, *self._PLACE)
        ).alias("latest")
        return (
            df.groupBy(*self._KEY)
            .agg(latest, F.max("seeded").alias("seeded"))
            .select(*self._KEY, "seeded", "latest.*")
        )


class DailyRiskTable:
    """A table of risk metrics per zone and event day, updated when late data arrives."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"reef_id string, {TOTALS_SCHEMA}, avg_sst double, avg_risk_score double, day date"
        self._table = PartitionedTable(spark, path, schema, "day")

    def load(self, messages: DataFrame, batch_id: str) -> bool:
        """Merge a batch into the affected day partitions. Return False if the batch was already loaded."""
        label = f"batch-{batch_id}"
        if self._table.has_applied(label):
            return False
        incoming = checkpoint(aggregate_daily_totals(decode_messages(messages)))
        existing = self._table.read_parts_of(incoming).select(incoming.columns)
        self._table.replace(
            with_means(
                existing.union(incoming)
                .groupBy("reef_id", "day")
                .agg(*merge_total_aggs())
            ),
            label,
        )
        return True

    def read(self) -> DataFrame:
        """Return the metrics for every zone and day."""
        return self._table.read_or_empty().select(
            "reef_id", "day", "n_readings", "avg_sst", "max_sst", "avg_risk_score"
        )
