"""Tests for the repair job's shuffle and staging counts, and its deduplication of hot keys split across tasks."""

import re

import pytest
from pyspark.sql.functions import col

from reefwright import defaults, schemas
from reefwright.jobs import queries, repair, sql
from reefwright.operators import running, skew
from reefwright.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    settings,
    collect_sorted_tuples,
    parse_utc,
)

NOON = parse_utc("2025-04-01T12:00")

# Synthetic test data with deliberately malformed IDs and invalid values.
ZONES = [(zone, f"Reef {zone}", 1.0, 2.0, 1) for zone in ("A", "Bb", "bB", "É")]
BASE_READINGS = [
    (zone, "old name", 0.0, 0.0, sst, 0.5, source, time)
    for zone in ("A", " a ", "Bb", "bB", "BB", "É", "é", None)
    for time in (None, *(parse_utc(f"2025-04-01T0{hour}:00") for hour in range(4)))
    for sst, source in (
        (29.5, defaults.SOURCE_MEASURED),
        (30.0, defaults.SOURCE_MEASURED),
        (41.0, defaults.SOURCE_MEASURED),
        (35.0, None),
    )
]
HOT_KEY_READINGS = [
    (
        "Aa"[i % 2],
        f"copy {i % 7}",
        0.0,
        0.0,
        20.0 + i % 11,
        0.0,
        defaults.SOURCE_MEASURED,
        NOON,
    )
    for i in range(300)
]


@pytest.fixture(scope="module")
def archive_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive")
    frame(spark, schemas.ZONES, ZONES).write.parquet(f"{path}/reef_zones.parquet")
    frame(spark, schemas.READINGS, BASE_READINGS + HOT_KEY_READINGS).repartition(
        4
    ).write.parquet(f"{path}/reef_readings.parquet")
    return str(path)


def test_unskewed_readings_are_shuffled_and_staged_once(
    spark, archive_dir, monkeypatch, capsys
):
    staged_row_counts = []

    def spy_on(materialize):
        def wrapper(df):
            staged_df = materialize(df)
            if "sst_celsius" in df.columns and (n_rows := staged_df.count()):
                staged_row_counts.append(n_rows)
                df.explain("formatted")
            return staged_df

        return wrapper

    monkeypatch.setattr(repair, "written_table", spy_on(repair.written_table))
    monkeypatch.setattr(running, "checkpoint", spy_on(running.checkpoint))
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcomes_df = queries.repair_archive_job(spark, archive_dir)
    assert_same_rows(outcomes_df, run_sql(sql.REPAIR_ARCHIVE_JOB, archive_dir))
    assert (
        len(re.findall(r"\) Exchange\nInput .*sst_celsius", capsys.readouterr().out))
        == 1
    )
    assert staged_row_counts == [len(BASE_READINGS + HOT_KEY_READINGS)]


def test_hot_key_keeps_one_reading_and_quarantines_duplicates(
    spark, archive_dir, tmp_path, like_a_cluster
):
    tables = Tables(spark, archive_dir)
    result = repair.repair_archive(
        tables["reef_readings"], tables["reef_zones"], str(tmp_path)
    )
    assert_same_rows(result.outcomes(), run_sql(sql.REPAIR_ARCHIVE_JOB, archive_dir))
    _, *duplicates = sorted(HOT_KEY_READINGS, key=lambda row: (-row[4], row))
    quarantined_df = result.quarantine.read().filter(col("event_time") == NOON)
    assert collect_sorted_tuples(
        quarantined_df, *schemas.column_names(schemas.READINGS)
    ) == sorted(duplicates)


def test_hot_keys_are_flagged_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 100)
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN xxhash64(id) END AS key"
    )
    key_flags = collect_sorted_tuples(
        skew.with_hot_key_flag(df, col("key"), 3000), "key", "crowded"
    )
    hot_keys = [key for key, is_hot in key_flags if is_hot]
    assert len(key_flags) == 3000 and key_flags.count((None, False)) == 1000
    assert hot_keys.count(0) == 1000 and len(hot_keys) < 1020
