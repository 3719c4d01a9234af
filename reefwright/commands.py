"""CLI subcommands. Function parameters become options, and docstrings become help text."""

from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reefwright import defaults, schemas
from reefwright.ingest.messages import decode_messages
from reefwright.ingest.observations import build_daily_schedule, build_requests
from reefwright.jobs import publishing, scoring
from reefwright.jobs.daily_run import STEPS, DailyRun
from reefwright.jobs.incremental import (
    Archive,
    DailyRiskTable,
    MergedSnapshot,
    read_daily_batch,
)
from reefwright.jobs.planning import plan_budget, refresh_results
from reefwright.jobs.repair import repair_archive
from reefwright.named_queries import get_all_queries
from reefwright.plans.costing import is_funded
from reefwright.risk import dashboard
from reefwright.sources.grid_service import fetch_responses
from reefwright.sources.scans import read_parquet_stream
from reefwright.sources.tables import Tables
from reefwright.sources.topics import Topic
from reefwright.streaming import live_tables, logs
from reefwright.streaming.monitor import monitor
from reefwright.streaming.sinks import StreamOutput

STREAMS = {
    "scores": logs.append_scores,
    "validated": logs.append_validated,
    "distinct": logs.append_distinct,
    "weeks": logs.append_window_figures,
    "alerts": logs.append_alerts,
    "snapshot": live_tables.keep_snapshot,
    "latest": live_tables.keep_latest_status,
    "episodes": live_tables.keep_heat_episodes,
}

_MAX_DISPLAY_ROWS = 20


def poll(
    zones: DataFrame, topic: Topic, grid_url: str = defaults.GRID_URL, unit: str = "K"
) -> None:
    """Fetch every zone's current temperature and publish it, imputing where the fetch fails."""
    publishing.poll_zones(zones, grid_url, topic, unit=unit)


def fetch(
    zones: DataFrame,
    first_day: date,
    last_day: date,
    output: str,
    grid_url: str = defaults.GRID_URL,
) -> None:
    """Fetch a date range from the temperature service and append the responses to a Parquet directory."""
    requests = build_requests(
        build_daily_schedule(zones, first_day, last_day), grid_url
    )
    fetch_responses(requests).write.parquet(output, mode="append")


def ingest(
    zones: DataFrame, responses: DataFrame, topic: Topic, unit: str = "K"
) -> None:
    """Publish one reading per zone and day from recorded responses, imputing missing values."""
    publishing.ingest_readings(zones, responses, topic, unit)


def replay(readings: DataFrame, topic: Topic) -> None:
    """Republish archived readings to backfill a new topic."""
    publishing.publish_readings(readings, topic)


def validate(topic: Topic, output: str) -> None:
    """Count the topic's messages by status and quarantine rejected messages for inspection."""
    publishing.quarantine_rejects(topic.read(), output).groupBy("status").count().show()


def score(topic: Topic, snapshot: str) -> None:
    """Score the whole topic and overwrite the stored risk snapshot."""
    scoring.score_topic(topic, snapshot)


def check(spark: SparkSession, snapshot: str) -> None:
    """Fail if the stored snapshot is missing or empty."""
    snapshot_stats = scoring.check_snapshot(spark, snapshot).require()
    print(f"{snapshot_stats.n_rows} rows in {snapshot_stats.n_files} files")


def status(
    spark: SparkSession, snapshot: str, fallback: DataFrame | None = None
) -> None:
    """Show summary metrics for the stored snapshot and the highest-risk zones."""
    risks = scoring.read_snapshot(spark, snapshot, fallback)
    dashboard.risk_overview(risks).show()
    dashboard.build_status_report(risks).orderBy("risk_rank").show(_MAX_DISPLAY_ROWS)


def plan(
    snapshot: str,
    params: DataFrame,
    output: str,
    budget: int = defaults.BUDGET,
    fallback: DataFrame | None = None,
) -> None:
    """Allocate a budget across the snapshot's zones, and write the plan and its summary."""
    stored_plan = plan_budget(snapshot, params, output, budget, fallback)
    stored_plan.summary.read().show(truncate=False)
    stored_plan.lines.read().filter(is_funded()).orderBy(
        "impact", ascending=False
    ).show(_MAX_DISPLAY_ROWS)


def refresh(
    readings: DataFrame,
    topic: Topic,
    params: DataFrame,
    snapshot: str,
    output: str,
    budget: int = defaults.BUDGET,
) -> None:
    """Rebuild the snapshot, the plan and its summary from the union of the archive and the topic."""
    all_readings = readings.unionByName(
        decode_messages(topic.read()), allowMissingColumns=True
    )
    refresh_results(all_readings, params, snapshot, output, budget).summary.read().show(
        truncate=False
    )


def daily_run(
    topic: Topic,
    zones: DataFrame,
    params: DataFrame,
    output: str,
    day: date | None = None,
    until: str = STEPS[-1],
    budget: int = defaults.BUDGET,
    retries: int = defaults.STEP_RETRIES,
    retry_delay: float = defaults.RETRY_DELAY_SECONDS,
) -> None:
    """Publish, score, check and plan for one day (today by default), skipping completed steps."""
    pipeline = DailyRun(topic, zones, params, output, budget, retries, retry_delay)
    steps = pipeline.run(day or datetime.now(timezone.utc).date(), until)
    print(f"steps run: {', '.join(steps) or 'none'}")


def merge(
    spark: SparkSession,
    topic: Topic,
    day: date,
    snapshot: str,
    readings: DataFrame | None = None,
) -> None:
    """Merge the messages received on a past day into an incremental snapshot, optionally seeded from readings."""
    merged_snapshot = MergedSnapshot(spark, snapshot)
    if readings is not None:
        merged_snapshot.seed(readings)
    print(
        "merged"
        if merged_snapshot.merge(read_daily_batch(topic, day), str(day))
        else "already merged"
    )


def upsert(
    spark: SparkSession,
    topic: Topic,
    day: date,
    output: str,
    readings: DataFrame | None = None,
) -> None:
    """Upsert the messages received on a past day into a stored archive, optionally seeded from readings."""
    archive = Archive(spark, output)
    if readings is not None:
        archive.seed(readings)
    archive.upsert(read_daily_batch(topic, day))


def load_daily_risk(spark: SparkSession, topic: Topic, day: date, output: str) -> None:
    """Load the messages received on a past day into the table of daily risk per zone."""
    loaded = DailyRiskTable(spark, output).load(read_daily_batch(topic, day), str(day))
    print("loaded" if loaded else "already loaded")


def repair(readings: DataFrame, zones: DataFrame, output: str) -> None:
    """Write a cleaned archive with zones resolved against the catalogue, and quarantine all other readings."""
    repair_archive(readings, zones, output).outcomes().groupBy("outcome").count().show()


def stream(
    job: str, topic: Topic, output: str, once: bool = False, topic_ended: bool = False
) -> None:
    """Stream the topic into a table. Restarting with the same output resumes the job."""
    if topic_ended and job in ("weeks", "alerts"):
        logs.flush_weekly_windows(STREAMS[job], topic, output)
    else:
        STREAMS[job](
            topic.stream(), StreamOutput(output, once or topic_ended)
        ).awaitTermination()


def live(
    spark: SparkSession,
    polls: str,
    zones: DataFrame,
    topic: Topic,
    snapshot: str,
    unit: str = "K",
    once: bool = False,
) -> None:
    """Publish a reading for each service response as it arrives, and keep the snapshot up to date."""
    spark.streams.resetTerminated()
    streaming_queries = monitor(
        read_parquet_stream(spark, schemas.RESPONSES, polls),
        zones,
        topic,
        StreamOutput(snapshot, once),
        unit,
    )
    try:
        if once:
            streaming_queries[-1].awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
    finally:
        for streaming_query in streaming_queries:
            streaming_query.stop()


def stream_plans(
    spark: SparkSession, topic: Topic, data_dir: str, output: str, once: bool = False
) -> None:
    """Continuously update each portfolio's allocation, using the zones, costs and budgets in a data directory."""
    live_tables.keep_plans(
        topic.stream(), StreamOutput(output, once), Tables(spark, data_dir)
    ).awaitTermination()


def train(spark: SparkSession, model: str, data_dir: str, output: str) -> None:
    """Train a model on the archive in a data directory, save it, and show a sample of its results."""
    get_all_queries()[model](spark, data_dir, model_path=output).show(_MAX_DISPLAY_ROWS)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory; show the first rows or write all rows to a new Parquet directory."""
    result_df = get_all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def queries() -> None:
    """List the named queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:<28}{query_fn.__doc__.splitlines()[0]}")


COMMANDS: tuple[Callable[..., None], ...] = (
    poll,
    fetch,
    ingest,
    replay,
    validate,
    score,
    check,
    status,
    plan,
    refresh,
    daily_run,
    merge,
    upsert,
    load_daily_risk,
    repair,
    stream,
    live,
    stream_plans,
    train,
    query,
    queries,
)
