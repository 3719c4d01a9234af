"""Streaming jobs that maintain current-state tables: risk snapshot, plan, latest readings and heat episodes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from reefwright import schemas
from reefwright.functions.thermal import (
    exceeds_bleaching_threshold,
    risk_label,
    risk_score,
)
from reefwright.functions.utc import add_hours, utc_day
from reefwright.ingest.messages import decode_messages, is_late
from reefwright.plans.allocation import allocate_budget
from reefwright.plans.candidates import plan_candidates, get_plannable_zones
from reefwright.risk.snapshot import zone_risk, compute_zone_scores
from reefwright.sources.scratch import checkpoint
from reefwright.sources.stored import PartitionedTable, StoredTable, UpsertTable
from reefwright.sources.tables import Tables
from reefwright.streaming.sinks import RETAINED_VERSIONS, StreamOutput

LIVE_PLAN_SCHEMA = "portfolio_id bigint, reef_id string, risk_score double, status string, spend bigint, area double"
LATEST_STATUS_SCHEMA = (
    "reef_id string, msg_id bigint, event_time timestamp, sst_celsius double, "
    "data_source string, risk_score double, status string"
)
EPISODES_SCHEMA = "reef_id string, first_time timestamp, last_time timestamp, n_readings bigint, peak_sst double"

# Session gap: an episode ends after more than this many hours without a reading above the bleaching threshold.
EPISODE_GAP_HOURS = 48


def keep_snapshot(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain the risk snapshot. Late readings are always included, so the state is one row per zone."""
    return output.replace(zone_risk(decode_messages(messages)), schemas.SNAPSHOT)


def keep_plans(
    messages: DataFrame, output: StreamOutput, tables: Tables
) -> StreamingQuery:
    """Recompute every portfolio's plan as risks change. Zones, costs and budgets are reloaded on each trigger."""

    def recompute_plans(scores: DataFrame) -> DataFrame:
        plannable_zones = get_plannable_zones(
            tables["reef_zones"], tables["zone_params"], tables["portfolios"]
        )
        return allocate_budget(plan_candidates(checkpoint(scores), plannable_zones))

    return output.replace(
        compute_zone_scores(decode_messages(messages)),
        LIVE_PLAN_SCHEMA,
        recompute_plans,
    )


def keep_latest_status(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Upsert each zone's latest reading and risk label. A late arrival never overwrites a newer reading."""
    valid_df = decode_messages(messages).dropna(subset=["event_time", "sst_celsius"])
    labelled_df = valid_df.withColumn("risk_score", risk_score()).withColumn(
        "status", risk_label("risk_score")
    )
    table = latest_status_table(messages.sparkSession, output.path)
    return output.each_batch(
        labelled_df.select(schemas.column_names(LATEST_STATUS_SCHEMA)), table.upsert
    )


def latest_status_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by ``keep_latest_status``. A trigger that changes few zones writes only those."""
    return UpsertTable(
        StoredTable(spark, path, LATEST_STATUS_SCHEMA, keep=RETAINED_VERSIONS),
        _get_latest_per_zone,
    )


def _get_latest_per_zone(statuses: DataFrame) -> DataFrame:
    latest = F.max(
        struct(
            "event_time", "msg_id", "sst_celsius", "data_source", "risk_score", "status"
        )
    )
    return (
        statuses.groupBy("reef_id")
        .agg(latest.alias("newest"))
        .select("reef_id", "newest.*")
    )


def keep_heat_episodes(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Sessionize each zone's above-threshold readings into heat episodes, including episodes that are still open.

    Readings more than a day late are dropped. Episodes are partitioned by end day, and a trigger rewrites only the
    partitions its earliest reading can affect. This leaves closed episodes untouched and handles out-of-order messages.
    """
    hot_readings = decode_messages(messages).filter(
        exceeds_bleaching_threshold("sst_celsius") & ~is_late()
    )
    event_time = col("event_time")
    initial_episode_cols = {
        "first_time": event_time,
        "last_time": event_time,
        "n_readings": lit(1).cast("long"),
        "peak_sst": col("sst_celsius"),
    }
    table = _episode_table(messages.sparkSession, output.path)

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.has_applied(batch_label):
            return
        incoming_df = checkpoint(_merge_episodes(batch_df))
        lookback_day = unix_date(utc_day(add_hours("first_time", -EPISODE_GAP_HOURS)))
        if (first_day := incoming_df.agg(F.min(lookback_day)).first()[0]) is not None:
            affected_partitions = [
                part
                for part in table.versions.parts()
                if int(part.partition("=")[2]) >= first_day
            ]
            merged_df = _merge_episodes(
                table.read_parts(affected_partitions)
                .drop("end_day")
                .unionByName(incoming_df)
            )
            table.replace(
                merged_df.withColumn("end_day", unix_date(utc_day("last_time"))),
                batch_label,
                dropping=affected_partitions,
            )

    return output.each_batch(
        hot_readings.withColumns(initial_episode_cols).select(
            schemas.column_names(EPISODES_SCHEMA)
        ),
        merge_batch,
    )


def read_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the episodes written by ``keep_heat_episodes``."""
    return _episode_table(spark, path).read_or_empty().drop("end_day")


def _episode_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        f"{EPISODES_SCHEMA}, end_day int",
        "end_day",
        keep=RETAINED_VERSIONS,
    )


def _merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each zone's episodes that are at most ``EPISODE_GAP_HOURS`` apart.

    Episodes that start on the same day always merge, so they are pre-aggregated and the window processes
    at most one row per zone and calendar day.
    """
    episode_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("n_readings").alias("n_readings"),
        F.max("peak_sst").alias("peak_sst"),
    ]
    zone_window = Window.partitionBy("reef_id").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.groupBy("reef_id", utc_day("first_time").alias("day"))
        .agg(*episode_aggs)
        .withColumn(
            "after_quiet",
            col("first_time") > add_hours(max_previous_end, EPISODE_GAP_HOURS),
        )
        .withColumn("episode", count_if("after_quiet").over(zone_window))
        .groupBy("reef_id", "episode")
        .agg(*episode_aggs)
        .drop("episode")
    )
