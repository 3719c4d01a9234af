"""Queries that run each streaming job once over a data directory's recorded topic, writing to a new scratch path."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from pyspark.sql.streaming import StreamingQuery

from reefwright import schemas
from reefwright.sources.scans import ensure_parallelism, read_parquet_stream
from reefwright.sources.scratch import new_scratch_path
from reefwright.sources.tables import Tables
from reefwright.sources.topics import FolderTopic
from reefwright.streaming import live_tables, logs, monitor
from reefwright.streaming.sinks import StreamOutput, read_appended, read_replaced


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    **kwargs: object
) -> str:
    """Run a job over all available messages and return its output path."""
    output = StreamOutput(new_scratch_path(spark, "stream"), once=True)
    job(Tables(spark, data_dir).topic.stream(), output, **kwargs).awaitTermination()
    return output.path


def _run_and_flush(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> str:
    """Run a weekly job over the finished, recorded topic, flush its windows and return its output path."""
    path = new_scratch_path(spark, "stream")
    logs.flush_weekly_windows(job, Tables(spark, data_dir).topic, path)
    return path


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings as they arrive, storing each exactly once."""
    return read_appended(
        spark,
        _run_available_now(spark, data_dir, logs.append_scores),
        logs.SCORES_SCHEMA,
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming messages and return the quarantined ones with their payload sizes."""
    _, quarantine_df = logs.read_validated(
        spark, _run_available_now(spark, data_dir, logs.append_validated)
    )
    return quarantine_df.select(
        "msg_id", "received_at", "status", octet_length("value").alias("n_bytes")
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of readings so that producer retries are not double-counted."""
    return read_appended(
        spark,
        _run_available_now(spark, data_dir, logs.append_distinct),
        logs.DISTINCT_READINGS_SCHEMA,
    )


def stream_windowed_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's final temperature and risk metrics for every closed weekly sliding window."""
    return read_appended(
        spark,
        _run_and_flush(spark, data_dir, logs.append_window_figures),
        logs.WINDOW_METRICS_SCHEMA,
    )


def stream_thermal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per zone and closed weekly sliding window with a reading above the bleaching threshold."""
    return read_appended(
        spark, _run_and_flush(spark, data_dir, logs.append_alerts), logs.ALERTS_SCHEMA
    )


def stream_zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk snapshot, updated incrementally from the stream instead of recomputed daily."""
    return read_replaced(
        spark,
        _run_available_now(spark, data_dir, live_tables.keep_snapshot),
        schemas.SNAPSHOT,
    )


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's latest reading and risk label for a live status dashboard."""
    path = _run_available_now(spark, data_dir, live_tables.keep_latest_status)
    return live_tables.latest_status_table(spark, path).read()


def stream_heat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's heat episodes: sessions of above-threshold readings, split at gaps of more than two days."""
    path = _run_available_now(spark, data_dir, live_tables.keep_heat_episodes)
    return live_tables.read_episodes(spark, path)


def stream_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every portfolio's allocation, recomputed whenever new readings change the risk scores."""
    path = _run_available_now(
        spark, data_dir, live_tables.keep_plans, tables=Tables(spark, data_dir)
    )
    return read_replaced(spark, path, live_tables.LIVE_PLAN_SCHEMA)


def live_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a reading for every poll of the temperature service and return the resulting snapshot."""
    tables = Tables(spark, data_dir)
    output = StreamOutput(new_scratch_path(spark, "monitor"), once=True)
    polls = ensure_parallelism(
        read_parquet_stream(spark, schemas.RESPONSES, tables.path("grid_responses")),
        tables["grid_responses"],
    )
    for query in monitor.monitor(
        polls,
        tables["reef_zones"],
        FolderTopic(spark, new_scratch_path(spark, "topic")),
        output,
    ):
        query.awaitTermination()
    return read_replaced(spark, output.path, monitor.LIVE_SNAPSHOT_SCHEMA)
