"""Append-only streaming jobs: scored, validated and deduplicated readings, and closed-window aggregates."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, window
from pyspark.sql.streaming import StreamingQuery

from reefwright import defaults, schemas
from reefwright.functions.utc import add_hours
from reefwright.ingest.messages import OK, decode_messages, parse_messages, is_late
from reefwright.jobs.publishing import QUARANTINE_SCHEMA
from reefwright.operators.shipping import register_pickle_by_value
from reefwright.risk.scoring import score_readings
from reefwright.risk.totals import reading_total_aggs
from reefwright.risk.windows import (
    WINDOW_DAYS,
    filter_window_anomalies,
    compute_window_metrics,
)
from reefwright.schemas import column_names
from reefwright.sources.topics import Topic
from reefwright.streaming.sinks import StreamOutput, read_appended
from reefwright.streaming.watermarks import (
    read_end_markers,
    write_end_marker,
    with_guarded_watermark,
)

register_pickle_by_value(__name__)

_READING_FIELDS = (
    "reef_id string, event_time timestamp, sst_celsius double, bleaching_risk double"
)
_WINDOW_FIELDS = (
    "reef_id string, window_start timestamp, window_end timestamp, n_readings bigint"
)

SCORES_SCHEMA = (
    f"msg_id bigint, {_READING_FIELDS}, risk_score double, processed_at timestamp"
)
ACCEPTED_SCHEMA = f"msg_id bigint, received_at timestamp, {schemas.READINGS}"
DISTINCT_READINGS_SCHEMA = f"{_READING_FIELDS}, data_source string"
WINDOW_METRICS_SCHEMA = (
    f"{_WINDOW_FIELDS}, avg_sst double, max_sst double, avg_risk_score double"
)
ALERTS_SCHEMA = f"{_WINDOW_FIELDS}, n_above bigint, max_excess double"


def append_scores(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append every reading with its risk score, skipping messages that do not decode to a reading."""
    return output.append(
        score_readings(decode_messages(messages)).select(column_names(SCORES_SCHEMA))
    )


def append_validated(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append decoded valid messages to ``table=accepted`` and the raw bytes of invalid ones to ``table=quarantine``.

    Both tables are partitions of one sink, so each message is parsed once and each batch commits to both atomically.
    """
    is_valid = col("status") == OK
    routed_df = parse_messages(messages).select(
        "msg_id",
        "received_at",
        "status",
        when(~is_valid, col("value")).alias("value"),
        *[
            when(is_valid, col(name)).alias(name)
            for name in column_names(schemas.READINGS)
        ],
        when(is_valid, "accepted").otherwise("quarantine").alias("table"),
    )
    return output.append(routed_df, split_by="table")


def read_validated(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the accepted readings and quarantined messages written by ``append_validated``."""
    accepted_df, quarantine_df = (
        read_appended(spark, path, f"{schema}, table string")
        .filter(col("table") == name)
        .drop("table")
        for name, schema in (
            ("accepted", ACCEPTED_SCHEMA),
            ("quarantine", QUARANTINE_SCHEMA),
        )
    )
    return accepted_df, quarantine_df


def append_distinct(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append deduplicated readings, dropping those that have no event time or are more than a day late.

    Deduplication state is retained for an hour past the last time a duplicate could be accepted.
    """
    # Adding zero normalizes -0.0 to 0.0; the state store would treat them as different keys.
    normalized_cols = {
        name: col(name) + 0.0 for name in ("sst_celsius", "bleaching_risk")
    }
    on_time_df = (
        decode_messages(messages).filter(~is_late()).withColumns(normalized_cols)
    )
    prededuped_df = on_time_df.select(
        column_names(DISTINCT_READINGS_SCHEMA)
    ).mapInArrow(_dedup_within_batches, DISTINCT_READINGS_SCHEMA)
    return output.append(
        with_guarded_watermark(
            prededuped_df, messages, defaults.LATE_THRESHOLD_HOURS + 1
        ).dropDuplicates()
    )


def _dedup_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, since streaming deduplication has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def append_window_figures(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append each zone's metrics for a weekly sliding window once the window has closed."""
    return output.append(
        compute_window_metrics(_aggregate_closed_windows(messages, output))
    )


def append_alerts(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append an alert for each closed weekly sliding window in which a zone exceeded the bleaching threshold."""
    return output.append(
        filter_window_anomalies(_aggregate_closed_windows(messages, output))
    )


def flush_weekly_windows(
    job: Callable[[DataFrame, StreamOutput], StreamingQuery], topic: Topic, path: str
) -> None:
    """Drain a finished topic with either weekly job, then close windows based on event time alone."""
    job(topic.stream(), StreamOutput(path, once=True)).awaitTermination()
    write_end_marker(decode_messages(topic.read()), path)
    job(topic.stream(), StreamOutput(path, once=True)).awaitTermination()


def _aggregate_closed_windows(messages: DataFrame, output: StreamOutput) -> DataFrame:
    """Aggregate readings per zone and weekly sliding window.

    A window is emitted and its state evicted once both event time and ingestion time are a day past its end.
    Lateness depends on each reading's own ``received_at`` rather than the watermark, and no window closes while
    it can still accept a reading. The result is therefore independent of micro-batch boundaries.
    """
    end_markers = read_end_markers(messages.sparkSession, output.path)
    timestamped_df = (
        decode_messages(messages)
        .dropna(subset="event_time")
        .unionByName(end_markers, allowMissingColumns=True)
    )
    readings = with_guarded_watermark(
        timestamped_df,
        messages.unionByName(end_markers, allowMissingColumns=True),
        defaults.LATE_THRESHOLD_HOURS,
    )
    sliding_window = window("event_time", f"{WINDOW_DAYS} days", "1 day")
    return (
        readings.select(
            "reef_id", "sst_celsius", "bleaching_risk", "received_at", sliding_window
        )
        .filter(
            col("received_at") < add_hours("window.end", defaults.LATE_THRESHOLD_HOURS)
        )
        .groupBy("reef_id", "window")
        .agg(*reading_total_aggs())
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
