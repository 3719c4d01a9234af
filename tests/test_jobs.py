"""Tests for the output and failure handling of jobs that write tables."""

import json
from dataclasses import replace
from datetime import date, datetime, timezone

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from reefwright import schemas
from reefwright.functions.utc import utc_day
from reefwright.ingest.messages import decode_messages
from reefwright.jobs import daily_run, queries, sql
from reefwright.jobs.daily_run import DailyRun
from reefwright.jobs.incremental import (
    Archive,
    DailyRiskTable,
    MergedSnapshot,
    split_by_arrival_time,
    read_daily_batch,
)
from reefwright.jobs.planning import (
    InfeasiblePlan,
    build_plan,
    plan_budget,
    refresh_results,
)
from reefwright.jobs.publishing import QUARANTINE_SCHEMA, quarantine_rejects
from reefwright.jobs.scoring import UnusableSnapshot, read_snapshot, write_snapshot
from reefwright.risk.snapshot import zone_risk
from reefwright.sources.stored import StoredTable, TableNotWritten
from reefwright.sources.tables import Tables
from reefwright.sources.topics import FolderTopic
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    collect_sorted_tuples,
    parse_utc,
)

TEST_DATE = date(2025, 5, 1)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def test_quarantine_preserves_raw_rejected_messages(spark, tables, tmp_path):
    statuses_df = quarantine_rejects(tables["reef_messages"], str(tmp_path))
    expected_df = tables["reef_messages"].join(
        statuses_df.where("status <> 'ok'"), "msg_id"
    )
    assert_same_rows(
        StoredTable(spark, str(tmp_path), QUARANTINE_SCHEMA).read(), expected_df
    )


def test_output_check_passes_only_for_non_empty_snapshot(spark, tables):
    checks_df = queries.check_output(spark, tables.data_dir).selectExpr(
        "*", "n_files > 0 AS has_files"
    )
    assert collect_sorted_tuples(
        checks_df, "target", "found", "passed", "n_rows", "has_files"
    ) == [
        ("empty", True, False, 0, False),
        ("missing", False, False, 0, False),
        ("written", True, True, zone_risk(tables["reef_readings"]).count(), True),
    ]


def test_plan_is_written_with_summary_and_rejected_zones(tables, tmp_path):
    snapshot_df = write_snapshot(tables["reef_readings"], f"{tmp_path}/snapshot")
    plan_args = (f"{tmp_path}/snapshot", tables["zone_params"], f"{tmp_path}/plan")
    plan = plan_budget(
        *plan_args,
        budget=0,
        fallback=tables["fallback_risk"],
        as_of=parse_utc("2025-05-01T06:00"),
    )

    [summary_file] = tmp_path.glob("plan/summary/*.json")
    assert json.loads(summary_file.read_text()) == {
        "timestamp": "2025-05-01T06:00:00+00:00",
        "budget": 0,
        "total_cost": 0,
        "budget_used_pct": 0,
        "total_impact": 0,
        "status": "Optimal",
        "n_zones": 0,
    }
    reasons = dict(collect_sorted_tuples(plan.rejected.read(), "reef_id", "reason"))
    assert reasons["Z03"] == "several_identities" and "bad_params" in reasons.values()
    output_ids_df = (
        plan.lines.read()
        .select("reef_id")
        .union(plan.rejected.read().select("reef_id"))
    )
    assert_same_rows(output_ids_df, snapshot_df.select("reef_id").distinct())

    with pytest.raises(InfeasiblePlan):
        plan_budget(*plan_args, budget=-1)
    assert collect_sorted_tuples(plan.summary.read(), "budget") == [(0,)]


def test_external_readers_see_only_last_successful_write(spark, tables, tmp_path):
    readings_df = tables["reef_readings"]
    params_df = tables["zone_params"]
    for budget in (100_000, 500_000):
        stored_plan = refresh_results(
            readings_df, params_df, f"{tmp_path}/snapshot", f"{tmp_path}/plan", budget
        )
    larger_plan = build_plan(zone_risk(readings_df), params_df, 10_000_000)
    failing_summary_df = larger_plan.summary.withColumn(
        "status", raise_error("made up for the test").cast("string")
    )
    with pytest.raises(PySparkException):
        stored_plan.replace(larger_plan._replace(summary=failing_summary_df))

    assert_same_rows(spark.read.parquet(f"{tmp_path}/snapshot"), zone_risk(readings_df))
    assert len(pd.read_parquet(tmp_path / "snapshot")) == zone_risk(readings_df).count()
    total_cost = pd.read_parquet(tmp_path / "plan/lines")["cost_used"].sum()
    summary_df = spark.read.json(f"{tmp_path}/plan/summary")
    assert collect_sorted_tuples(summary_df, "budget", "total_cost") == [
        (500_000, pytest.approx(total_cost))
    ]


@pytest.mark.parametrize(
    "file, error",
    [("part.parquet", Py4JJavaError), ("_versions/1/a.parquet", TableNotWritten)],
)
def test_corrupt_or_incomplete_snapshot_does_not_use_fallback(
    tables, tmp_path, file, error
):
    corrupt_file = tmp_path / "snapshot" / file
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("made up for the test, and not Parquet")
    with pytest.raises(error):
        plan_budget(
            f"{tmp_path}/snapshot",
            tables["zone_params"],
            f"{tmp_path}/plan",
            fallback=tables["fallback_risk"],
        )


@pytest.fixture
def run(spark, tables, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    return DailyRun(
        topic, tables["reef_zones"], tables["zone_params"], f"{tmp_path}/output"
    )


@pytest.fixture
def pauses(monkeypatch):
    """Patch ``sleep`` to record retry delays instead of waiting."""
    delays = []
    monkeypatch.setattr(daily_run, "sleep", delays.append)
    return delays


class FlakyTopic:
    """Topic wrapper whose first ``failures`` publish calls raise ConnectionError after a partial write."""

    def __init__(self, topic, failures):
        self.read = topic.read
        self._topic = topic
        self._failures = failures

    def publish(self, messages_df):
        self._failures -= 1
        self._topic.publish(
            messages_df.limit(7) if self._failures >= 0 else messages_df
        )
        if self._failures >= 0:
            raise ConnectionError


def test_daily_run_resumes_from_first_incomplete_step(run):
    start_time = datetime.now(timezone.utc)
    assert run.run(TEST_DATE, until="publish") == ["publish"]
    assert replace(run).run(TEST_DATE) == ["score", "check", "plan"]
    assert replace(run).run(TEST_DATE) == []
    published_df = decode_messages(run.topic.read())
    [(event_time,)] = collect_sorted_tuples(
        published_df.select("event_time").distinct(), "event_time"
    )
    assert start_time <= event_time <= datetime.now(timezone.utc)
    expected = [
        (*zone, "mock", event_time)
        for zone in collect_sorted_tuples(run.zones, "reef_id")
    ]
    assert (
        collect_sorted_tuples(published_df, "reef_id", "data_source", "event_time")
        == expected
    )

    assert run.run(date(2025, 5, 2), until="publish") == ["publish"]
    assert run.topic.read().count() == 2 * len(expected)


def test_publish_retries_do_not_duplicate_readings(run, pauses):
    flaky_run = replace(run, topic=FlakyTopic(run.topic, failures=4))
    with pytest.raises(ConnectionError):
        flaky_run.run(TEST_DATE)
    assert pauses == [300, 300]
    assert flaky_run.run(TEST_DATE, until="publish") == ["publish"]
    assert collect_sorted_tuples(
        decode_messages(run.topic.read()), "reef_id"
    ) == collect_sorted_tuples(run.zones, "reef_id")


@pytest.mark.usefixtures("pauses")
def test_daily_run_fails_before_planning_on_empty_snapshot(run):
    with pytest.raises(UnusableSnapshot, match="has no rows"):
        replace(run, zones=run.zones.limit(0)).run(TEST_DATE)
    assert not run.plan.lines.folder.exists()


def test_daily_run_fails_on_infeasible_plan(run):
    with pytest.raises(InfeasiblePlan):
        replace(run, budget=-1, retries=0).run(TEST_DATE)
    assert run.run(TEST_DATE) == ["plan"]


@pytest.fixture
def deliveries(tables):
    """Split the messages into three batches and return them out of order, with one batch duplicated."""
    first, second, third = split_by_arrival_time(tables["reef_messages"], 3).items()
    return [second, first, second, third]


def test_incremental_merge_matches_full_recompute(spark, tables, deliveries, tmp_path):
    MergedSnapshot(spark, str(tmp_path)).seed(tables["reef_readings"])
    applied = [
        MergedSnapshot(spark, str(tmp_path)).merge(batch_df, batch_id)
        for batch_id, batch_df in deliveries
    ]
    MergedSnapshot(spark, str(tmp_path)).seed(tables["reef_readings"])
    assert applied == [True, True, False, True]
    all_readings_df = tables["reef_readings"].unionByName(
        decode_messages(tables["reef_messages"]), allowMissingColumns=True
    )
    assert_same_rows(read_snapshot(spark, str(tmp_path)), zone_risk(all_readings_df))


def test_merged_snapshot_records_change_type(spark, tmp_path):
    snapshot = MergedSnapshot(spark, str(tmp_path))
    snapshot.seed(
        frame(
            spark,
            schemas.READINGS,
            [(zone, None, None, None, 28.0, 0.0, None, None) for zone in "AAB"],
        )
    )
    payloads = [
        json.dumps({"reef_id": zone, "sst_celsius": 30, "bleaching_risk": 0.5}).encode()
        for zone in "BC"
    ]
    snapshot.merge(
        frame(
            spark,
            schemas.MESSAGES,
            [(i, None, payload) for i, payload in enumerate(payloads)],
        ),
        "first",
    )
    assert collect_sorted_tuples(
        snapshot.read(), "reef_id", "n_readings", "avg_sst", "avg_risk_score", "change"
    ) == [
        ("A", 2, 28, 0.1, "unchanged"),
        ("B", 2, 29, 0.35, "updated"),
        ("C", 1, 30, 0.6, "inserted"),
    ]


def test_snapshot_without_totals_rejects_merge_and_seed(spark, tables, tmp_path):
    write_snapshot(tables["reef_readings"], str(tmp_path))
    with pytest.raises(ValueError, match="totals"):
        MergedSnapshot(spark, str(tmp_path)).merge(tables["reef_messages"], "all")
    with pytest.raises(FileExistsError):
        MergedSnapshot(spark, str(tmp_path)).seed(tables["reef_readings"])


def test_upsert_is_idempotent_and_order_independent(
    spark, tables, deliveries, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    archive.seed(tables["reef_readings"])
    for _, batch_df in deliveries:
        archive.upsert(batch_df)
    assert_same_rows(
        archive.read().drop("name", "lat", "lon"),
        run_sql(sql.UPSERT_ARCHIVE, tables.data_dir),
    )


def test_daily_risk_load_skips_duplicate_batches(spark, tables, deliveries, tmp_path):
    table = DailyRiskTable(spark, str(tmp_path))
    assert [table.load(batch_df, batch_id) for batch_id, batch_df in deliveries] == [
        True,
        True,
        False,
        True,
    ]
    assert_same_rows(table.read(), run_sql(sql.DAILY_RISK_TABLE, tables.data_dir))


def test_read_daily_batch_filters_by_received_date(tables):
    expected_df = tables["reef_messages"].where(
        utc_day("received_at") == date(2025, 4, 3)
    )
    assert_same_rows(read_daily_batch(tables.topic, date(2025, 4, 3)), expected_df)


def test_read_daily_batch_rejects_incomplete_day(tables):
    with pytest.raises(ValueError, match="can still arrive"):
        read_daily_batch(tables.topic, datetime.now(timezone.utc).date())
