"""Entry points that run the write jobs on a directory of input tables, using fresh scratch paths for output.

Each returns the data it wrote. The CLI runs the same jobs against persistent paths and real topics.
"""

from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reefwright import schemas
from reefwright.ingest.messages import parse_messages
from reefwright.jobs.daily_run import DailyRun
from reefwright.jobs.incremental import Archive, DailyRiskTable, split_by_arrival_time
from reefwright.jobs.planning import plan_budget
from reefwright.jobs.publishing import (
    ingest_readings,
    publish_readings,
    quarantine_rejects,
)
from reefwright.jobs.repair import repair_archive
from reefwright.jobs.scoring import (
    check_snapshot,
    read_snapshot,
    score_topic,
    write_snapshot,
)
from reefwright.sources.files import Folder
from reefwright.sources.scans import ensure_parallelism
from reefwright.sources.scratch import new_scratch_path
from reefwright.sources.tables import Tables
from reefwright.sources.topics import FolderTopic


def ingest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one reading per zone and day from the service's responses, imputing failed fetches."""
    tables = Tables(spark, data_dir)
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    ingest_readings(tables["reef_zones"], tables["grid_responses"], topic)
    return parse_messages(topic.read()).select(schemas.column_names(schemas.READINGS))


def publish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic, and return each message's payload with its decoded fields."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish_readings(
        ensure_parallelism(Tables(spark, data_dir)["reef_readings"]), topic
    )
    return parse_messages(topic.read()).select(
        col("value").cast("string"), *schemas.column_names(schemas.READINGS)
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every message against the reading schema and quarantine the invalid ones for inspection."""
    return quarantine_rejects(
        Tables(spark, data_dir).topic.read(), new_scratch_path(spark, "quarantine")
    )


def score_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole topic and write the risk snapshot used for planning."""
    return score_topic(
        Tables(spark, data_dir).topic, new_scratch_path(spark, "snapshot")
    )


def check_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-planning snapshot check on a populated, an empty and a missing directory."""
    root = Folder(spark, new_scratch_path(spark, "snapshots"))
    write_snapshot(Tables(spark, data_dir)["reef_readings"], f"{root.path}/written")
    root.add_folder("empty")
    checks = {
        target: check_snapshot(spark, f"{root.path}/{target}")
        for target in ("written", "empty", "missing")
    }
    fields = ("found", "passed", "n_rows", "n_files")
    rows = [
        {"target": target} | {field: getattr(check, field) for field in fields}
        for target, check in checks.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def plan_budget_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's snapshot, then allocate the default budget across all its zones."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "planning")
    write_snapshot(tables["reef_readings"], f"{output_dir}/snapshot")
    return plan_budget(
        f"{output_dir}/snapshot", tables["zone_params"], f"{output_dir}/plan"
    ).lines.read()


def plan_from_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan from manually entered risk scores, as on a cold start before any snapshot exists."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "planning")
    plan = plan_budget(
        f"{output_dir}/snapshot",
        tables["zone_params"],
        f"{output_dir}/plan",
        fallback=tables["fallback_risk"],
    )
    return plan.lines.read()


def _create_daily_run(tables: Tables) -> tuple[DailyRun, date]:
    """Create a run whose topic extends the recorded messages. It runs interactively, so retries have no delay."""
    output_dir = new_scratch_path(tables.spark, "daily")
    topic = FolderTopic(
        tables.spark, f"{output_dir}/topic", history=[tables.path("reef_messages")]
    )
    run = DailyRun(
        topic,
        tables["reef_zones"],
        tables["zone_params"],
        output_dir,
        retry_delay_seconds=0,
    )
    return run, datetime.now(timezone.utc).date()


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline: publish today's readings, score the topic, check the snapshot and plan."""
    run, today = _create_daily_run(Tables(spark, data_dir))
    run.run(today)
    return run.plan.lines.read()


def daily_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline in three invocations, each resuming from saved state, and summarize the output."""
    run, today = _create_daily_run(Tables(spark, data_dir))
    for last_step in ("publish", "score", "plan"):
        run.run(today, until=last_step)
    outputs = {
        "n_messages": run.topic.read(),
        "n_snapshot_rows": read_snapshot(spark, run.snapshot_path),
    }
    counts = [df.agg(count("*")).scalar().alias(name) for name, df in outputs.items()]
    summary_columns = (
        "budget",
        "status",
        "total_cost",
        "total_impact",
        "budget_used_pct",
        "n_zones",
    )
    return run.plan.summary.read().select(*counts, *summary_columns)


def upsert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's messages into the stored archive, so that corrections overwrite earlier readings."""
    tables = Tables(spark, data_dir)
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.seed(tables["reef_readings"])
    archive.upsert(tables.topic.read())
    return archive.read().select(
        "reef_id",
        "event_time",
        "sst_celsius",
        "bleaching_risk",
        "data_source",
        "change",
    )


def daily_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily risk table in two incremental loads, the second adding late data to days of the first."""
    table = DailyRiskTable(spark, new_scratch_path(spark, "daily-risk"))
    for batch_id, messages in split_by_arrival_time(
        Tables(spark, data_dir).topic.read(), 2
    ).items():
        table.load(messages, batch_id)
    return table.read()


def repair_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renamed, moved and mistyped zones, keep one valid reading per zone and time, and quarantine the rest."""
    tables = Tables(spark, data_dir)
    return repair_archive(
        tables["reef_readings"], tables["reef_zones"], new_scratch_path(spark, "repair")
    ).outcomes()
