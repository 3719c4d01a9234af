"""Test that sliding-window queries scale by adding partitions, keeping partition size bounded as the archive grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reefwright.operators import skew
from reefwright.risk import queries, sql
from tests.support import assert_same_rows, run_sql

ROWS_PER_TASK = 500
N_DAYS = 20


@pytest.fixture(params=[100, 600])
def archive_dir(request, spark, tmp_path, monkeypatch):
    """Readings made up for the test: one per zone and day, and a flood on one zone's first day, in several files."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    daily_df = spark.range(request.param * N_DAYS).selectExpr(
        "id", f"id DIV {N_DAYS} AS zone", f"id % {N_DAYS} AS day"
    )
    daily_df.union(spark.range(400).selectExpr("id", "0", "0")).selectExpr(
        "concat('Z', zone) AS reef_id",
        "timestamp_seconds((20000 + day) * 86400 + id) AS event_time",
        "if(id % 13 = 0, NULL, 28 + id % 9 / 4) AS sst_celsius",
        "id % 5 / 4 AS bleaching_risk",
        "'NOAA_ERDDAP' AS data_source",
        "'Reef' AS name",
        "0D AS lat",
        "0D AS lon",
    ).write.parquet(f"{tmp_path}/reef_readings.parquet")
    return str(tmp_path)


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_thermal_anomalies_partition_size_is_bounded(spark, archive_dir):
    anomalies_df = queries.thermal_anomalies(spark, archive_dir)
    assert_same_rows(anomalies_df, run_sql(sql.THERMAL_ANOMALIES, archive_dir))
    assert max_partition_size(anomalies_df) <= 3 * ROWS_PER_TASK


def test_windowed_risk_partition_size_is_bounded(spark, archive_dir):
    metrics_df = queries.windowed_risk(spark, archive_dir)
    assert_same_rows(metrics_df, run_sql(sql.WINDOWED_RISK, archive_dir))
    assert max_partition_size(metrics_df) <= 3 * ROWS_PER_TASK
