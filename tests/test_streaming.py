"""Test that streaming jobs match the batch results across micro-batches, restarts and crashes."""

import json
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, octet_length

from reefwright import schemas
from reefwright.sources.scans import read_parquet_stream
from reefwright.sources.tables import Tables
from reefwright.sources.topics import FolderTopic
from reefwright.streaming import live_tables, logs, monitor, sql
from reefwright.streaming.sinks import StreamOutput, read_appended, read_replaced
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
    parse_utc,
)


class StreamHarness:
    """Test harness that publishes messages to a folder topic and runs streaming jobs on it."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.topic = base_dir / "topic"
        self.output = base_dir / "output"
        self.topic.mkdir()

    def deliver(self, messages):
        pq.write_table(
            messages, self.topic / f"{len(list(self.topic.iterdir()))}.parquet"
        )

    def deliver_readings(self, *readings, zones=("A",)):
        """Publish each (received_at, event_time, sst) reading once per zone."""
        records = [
            (
                parse_utc(received_at),
                json.dumps(
                    {"reef_id": zone, "timestamp": event_time, "sst_celsius": sst}
                ).encode(),
            )
            for received_at, event_time, sst in readings
            for zone in zones
        ]
        self.deliver(
            make_arrow_table(
                schemas.MESSAGES, [(i, *record) for i, record in enumerate(records)]
            )
        )

    def run(self, job):
        query = job(
            FolderTopic(self.spark, str(self.topic)).stream(),
            StreamOutput(str(self.output), once=True),
        )
        query.awaitTermination()
        return query

    def finish(self, job):
        logs.flush_weekly_windows(
            job, FolderTopic(self.spark, str(self.topic)), str(self.output)
        )

    def visible_files(self):
        return {
            path
            for path in self.output.rglob("*.parquet")
            if "/_" not in f"/{path.relative_to(self.output)}"
        }

    def lose_last_commit(self, of=""):
        """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it commits."""
        commits_dir = self.output / of / "_checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def read_scores(spark, path):
    scores_df = read_appended(spark, path, logs.SCORES_SCHEMA)
    return scores_df.filter(col("processed_at").isNotNull()).drop("processed_at")


def read_quarantine(spark, path):
    _, quarantine_df = logs.read_validated(spark, path)
    return quarantine_df.withColumn("n_bytes", octet_length("value")).drop("value")


def read_latest(spark, path):
    return live_tables.latest_status_table(spark, path).read()


JOBS = {
    "scores": (logs.append_scores, read_scores, sql.STREAM_SCORES_WITHOUT_CLOCK),
    "validated": (logs.append_validated, read_quarantine, sql.STREAM_QUARANTINE),
    "distinct": (
        logs.append_distinct,
        partial(read_appended, schema=logs.DISTINCT_READINGS_SCHEMA),
        sql.STREAM_DEDUP,
    ),
    "weeks": (
        logs.append_window_figures,
        partial(read_appended, schema=logs.WINDOW_METRICS_SCHEMA),
        sql.STREAM_WINDOWED_RISK,
    ),
    "alerts": (
        logs.append_alerts,
        partial(read_appended, schema=logs.ALERTS_SCHEMA),
        sql.STREAM_THERMAL_ANOMALIES,
    ),
    "snapshot": (
        live_tables.keep_snapshot,
        partial(read_replaced, schema=schemas.SNAPSHOT),
        sql.STREAM_ZONE_RISK,
    ),
    "latest": (live_tables.keep_latest_status, read_latest, sql.STREAM_LATEST_STATUS),
    "episodes": (
        live_tables.keep_heat_episodes,
        live_tables.read_episodes,
        sql.STREAM_HEAT_EPISODES,
    ),
    "plans": (
        live_tables.keep_plans,
        partial(read_replaced, schema=live_tables.LIVE_PLAN_SCHEMA),
        sql.STREAM_REPLAN,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_batch_after_restarts_and_crash(spark, awkward_dir, feed, name):
    job, read_output, expected_sql = JOBS[name]
    tables = Tables(spark, awkward_dir)
    if name == "plans":
        job = partial(job, tables=tables)
    messages = pq.read_table(tables.path("reef_messages")).sort_by("received_at")
    batch_size = len(messages) // 3
    for batch in (messages[:batch_size], messages[batch_size : 2 * batch_size]):
        feed.deliver(batch)
        feed.run(job)
    feed.lose_last_commit()
    feed.deliver(messages[2 * batch_size :])
    (feed.finish if name in ("weeks", "alerts") else feed.run)(job)
    assert_same_rows(
        read_output(spark, str(feed.output)), run_sql(expected_sql, awkward_dir)
    )


def test_every_message_is_either_accepted_or_quarantined(spark, awkward_dir, feed):
    tables = Tables(spark, awkward_dir)
    feed.deliver(pq.read_table(tables.path("reef_messages")))
    feed.run(logs.append_validated)
    accepted_df, quarantine_df = logs.read_validated(spark, str(feed.output))
    assert_same_rows(
        accepted_df.select("msg_id").union(quarantine_df.select("msg_id")),
        tables["reef_messages"].select("msg_id"),
    )
    assert accepted_df.filter("reef_id IS NULL").isEmpty()
    assert quarantine_df.drop("status").exceptAll(tables["reef_messages"]).isEmpty()


def test_far_future_event_time_does_not_close_windows_or_drop_readings(spark, feed):
    feed.deliver_readings(
        ("2025-04-01T06:00", "2025-04-01T06:00:00Z", 28),
        ("2025-04-01T07:00", "2099-01-01T00:00:00Z", 28),
    )
    feed.run(logs.append_window_figures)
    feed.deliver_readings(
        ("2025-04-02T23:59", "2025-04-01T07:00:00Z", 30),
        ("2025-04-03T00:00", "2025-04-01T08:00:00Z", 35),
    )
    feed.deliver_readings(("2025-04-03T00:00", "2025-04-03T00:00:00Z", 28))
    feed.run(logs.append_window_figures)
    closed_windows_df = read_appended(
        spark, str(feed.output), logs.WINDOW_METRICS_SCHEMA
    )
    assert collect_sorted_tuples(
        closed_windows_df, "window_end", "n_readings", "max_sst"
    ) == [(parse_utc("2025-04-02T00:00"), 2, 30)]


@pytest.mark.parametrize(
    "name, cut", [("weeks", 2), ("weeks", 3), ("alerts", 1), ("alerts", 2)]
)
def test_small_clock_skew_closes_window_only_on_final_flush(spark, feed, name, cut):
    job, read_output, _ = JOBS[name]
    readings = [
        ("2025-04-01T06:00", "2025-04-01T06:00:00Z", 28),
        ("2025-04-02T23:55", "2025-04-03T00:02:00Z", 28),
        ("2025-04-02T23:58", "2025-04-01T07:00:00Z", 31),
    ]
    feed.deliver_readings(*readings[:cut])
    feed.run(job)
    assert read_output(spark, str(feed.output)).isEmpty()
    feed.deliver_readings(*readings[cut:])
    feed.finish(job)
    metric_col, expected_value = (
        ("max_sst", 31) if name == "weeks" else ("max_excess", 2)
    )
    assert collect_sorted_tuples(
        read_output(spark, str(feed.output)), "window_end", "n_readings", metric_col
    ) == [(parse_utc("2025-04-02"), 2, expected_value)]


def test_closed_windows_are_evicted_from_state(feed):
    feed.deliver_readings(
        *[
            (f"2025-04-{day:02}T06:00", f"2025-04-{day:02}T06:00:00Z", 28)
            for day in (1, 2, 30)
        ]
    )
    [state_metrics] = feed.run(logs.append_window_figures).lastProgress[
        "stateOperators"
    ]
    assert state_metrics["numRowsTotal"] == 7


def test_deduplication_state_survives_restart_then_expires(spark, feed):
    for received_at, event_time in (
        ("2025-04-01T06:00", "2025-04-01T06:00:00Z"),
        ("2025-04-02T06:00", "2025-04-02T06:00:00Z"),
        ("2025-04-02T06:00", "2025-04-01T16:00:00+10:00"),
        ("2025-04-09T06:00", "2025-04-09T06:00:00Z"),
    ):
        feed.deliver_readings((received_at, event_time, 28))
        [state_metrics] = feed.run(logs.append_distinct).lastProgress["stateOperators"]
    assert (
        read_appended(spark, str(feed.output), logs.DISTINCT_READINGS_SCHEMA).count()
        == 3
    )
    assert state_metrics["numRowsTotal"] == 1


def test_out_of_order_reading_merges_two_episodes(spark, feed):
    start_time = parse_utc("2025-04-01T06:00")
    feed.deliver_readings(
        ("2025-04-01T06:00", "2025-04-01T06:00:00Z", 30),
        ("2025-04-03T07:00", "2025-04-03T06:00:01Z", 31),
    )
    feed.run(live_tables.keep_heat_episodes)
    assert live_tables.read_episodes(spark, str(feed.output)).count() == 2
    feed.deliver_readings(("2025-04-03T08:00", "2025-04-03T06:00:00Z", 29.01))
    feed.run(live_tables.keep_heat_episodes)
    episodes_df = live_tables.read_episodes(spark, str(feed.output))
    assert collect_sorted_tuples(episodes_df, *episodes_df.columns) == [
        ("A", start_time, start_time + timedelta(hours=48, seconds=1), 3, 31)
    ]


def test_upserting_many_zones_does_not_rewrite_status_files(spark, feed):
    feed.deliver_readings(
        ("2025-04-01T06:00", "2025-04-01T06:00:00Z", 28), zones=range(3000)
    )
    feed.run(live_tables.keep_latest_status)
    files_before = feed.visible_files()
    feed.deliver_readings(
        ("2025-04-02T06:00", "2025-04-02T06:00:00Z", 30), zones=range(300)
    )
    feed.run(live_tables.keep_latest_status)
    assert files_before and feed.visible_files() == files_before
    counts_df = read_latest(spark, str(feed.output)).groupBy("sst_celsius").count()
    assert collect_sorted_tuples(counts_df, "sst_celsius", "count") == [
        (28, 2700),
        (30, 300),
    ]


def test_updating_many_hot_zones_does_not_rewrite_closed_episodes(spark, feed):
    files_per_run = []
    for day in (1, 10, 11):
        feed.deliver_readings(
            (f"2025-04-{day:02}T06:00", f"2025-04-{day:02}T06:00:00Z", 30),
            zones=range(300),
        )
        feed.run(live_tables.keep_heat_episodes)
        files_per_run.append(feed.visible_files())
    assert files_per_run[0] and files_per_run[0] == files_per_run[1] & files_per_run[2]
    counts_df = spark.read.parquet(str(feed.output)).groupBy("n_readings").count()
    assert collect_sorted_tuples(counts_df, "n_readings", "count") == [
        (1, 300),
        (2, 300),
    ]


def test_live_monitor_processes_each_poll_exactly_once(
    spark, awkward_dir, feed, tmp_path
):
    tables = Tables(spark, awkward_dir)
    polls_dir = tmp_path / "polls"
    polls = pq.read_table(tables.path("grid_responses"))
    polls_dir.mkdir()

    def run_monitor(batch, **trigger_options):
        pq.write_table(batch, polls_dir / f"{len(list(polls_dir.iterdir()))}.parquet")
        responses_df = read_parquet_stream(spark, schemas.RESPONSES, str(polls_dir))
        topic = FolderTopic(spark, str(feed.topic))
        for query in monitor.monitor(
            responses_df,
            tables["reef_zones"],
            topic,
            StreamOutput(str(feed.output), **trigger_options),
        ):
            query.processAllAvailable()
            query.stop()

    run_monitor(polls[:150], once=True)
    run_monitor(polls[150:300], once=True)
    feed.lose_last_commit(of="_publisher")
    run_monitor(polls[300:], every_seconds=1)
    assert_same_rows(
        spark.read.parquet(str(feed.output)), run_sql(sql.LIVE_MONITOR_JOB, awkward_dir)
    )


def test_running_stream_picks_up_new_messages(spark, feed):
    query = logs.append_scores(
        FolderTopic(spark, str(feed.topic)).stream(),
        StreamOutput(str(feed.output), every_seconds=1),
    )
    try:
        for expected_count in (1, 2):
            feed.deliver_readings(("2025-04-01T06:00", None, 28))
            query.processAllAvailable()
            assert read_scores(spark, str(feed.output)).count() == expected_count
    finally:
        query.stop()
