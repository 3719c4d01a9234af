"""Shared test helpers."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reefwright.operators import skew
from reefwright.sources.tables import TABLE_SCHEMAS


def data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from a DDL schema and a list of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]


def run_sql(sql: str, data_path: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = f"{data_path}/{table}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and allowing a floating-point tolerance."""
    got, want = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(got.column_names) == sorted(want.column_names)
    assert got.num_rows == want.num_rows

    ordered_columns = sorted(
        got.column_names, key=lambda name: pa.types.is_floating(got[name].type)
    )
    sort_keys = [
        (name, "ascending")
        for name in ordered_columns
        if not pa.types.is_list(got[name].type)
    ]
    got, want = got.sort_by(sort_keys), want.sort_by(sort_keys)
    for name in ordered_columns:
        if pa.types.is_floating(got[name].type):
            assert pa.types.is_floating(want[name].type), name
            assert got[name].null_count == want[name].null_count, name
            np.testing.assert_allclose(
                got[name].to_numpy(),
                want[name].to_numpy(),
                rtol=2e-9,
                atol=1e-13,
                err_msg=name,
            )
        else:
            if pa.types.is_integer(got[name].type):
                assert got[name].type == want[name].type, name
            mismatches = [
                pair
                for pair in zip(got[name].to_pylist(), want[name].to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, (name, len(mismatches), mismatches[:5])


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: disable partition coalescing and size-based broadcasts, and lower the skew thresholds."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SMALL_GROUP_ROWS", 3)
        patch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(skew, "ROWS_PER_SALT", 5)
        patch.setattr(skew, "fits_one_task", lambda df: False)
        yield
