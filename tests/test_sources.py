"""Tests for topics, stored tables and scratch directories."""

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from reefwright.sources import scratch
from reefwright.sources.files import Folder
from reefwright.sources.stored import (
    PartitionedTable,
    StoredTable,
    TableNotWritten,
    UpsertTable,
)
from reefwright.sources.topics import (
    FolderTopic,
    KafkaTopic,
    open_topic,
    sasl_plain_options,
)
from tests.support import frame, collect_sorted_tuples, parse_utc


def test_folder_topic_appends_after_history_with_new_ids(spark, tmp_path):
    old_topic = FolderTopic(spark, str(tmp_path / "old"))
    new_topic = FolderTopic(spark, str(tmp_path / "new"), history=[old_topic.path])
    for topic, values in (
        (old_topic, [b"a", None]),
        (new_topic, [b"\xff", b"b\n"]),
        (new_topic, [b"c"]),
    ):
        topic.publish(frame(spark, "value binary", [(value,) for value in values]))
    messages = dict(collect_sorted_tuples(new_topic.read(), "msg_id", "value"))
    assert list(messages.values()) == [b"a", None, b"\xff", b"b\n", b"c"]
    assert old_topic.read().count() == 2


def test_publish_rescans_topic_only_after_external_writes(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    message_df = frame(spark, "value binary", [(b"a",)])
    topic.publish(message_df.limit(0))
    topic.publish(message_df)
    topic.read().withColumn("msg_id", lit(10**15)).write.parquet(
        topic.path, mode="append"
    )
    topic.publish(message_df)
    assert topic.read().where(col("msg_id") > 10**15).count() == 1
    for file in tmp_path.glob("*.parquet"):
        file.write_text("made up for the test, and not Parquet")
    topic.publish(message_df)


def test_kafka_topic_forwards_caller_options(spark):
    mock_spark = MagicMock()
    reader = mock_spark.read.format.return_value
    now = parse_utc("2025-04-01T00:00")
    reader.options.return_value.load.return_value = frame(
        spark,
        "partition int, offset bigint, timestamp timestamp, value binary",
        [(0, 1, now, b"a"), (1, 1, now, b"b")],
    )
    topic = open_topic(
        mock_spark, "kafka://one:9092,two:9092/readings", {"kafka.client.id": "me"}
    )
    assert collect_sorted_tuples(topic.read(), "msg_id", "received_at", "value") == [
        (65536, now, b"a"),
        (65537, now, b"b"),
    ]

    connection_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.client.id": "me",
    }
    read_options = {
        **connection_options,
        "subscribe": "readings",
        "startingOffsets": "earliest",
    }
    reader.options.assert_called_once_with(**read_options, endingOffsets="latest")
    assert topic.read(since=now).count() == 2
    assert reader.options.call_args.kwargs["startingTimestamp"] == "1743465600000"
    topic.stream()
    mock_spark.readStream.format.return_value.options.assert_called_once_with(
        **read_options
    )
    mock_df = MagicMock()
    topic.publish(mock_df)
    mock_df.select.assert_called_once_with("value")
    mock_df.select.return_value.write.format.return_value.options.assert_called_once_with(
        **connection_options, topic="readings"
    )


def test_credentials_are_escaped_and_omitted_from_repr(spark):
    # The username and password are dummy test values.
    options = sasl_plain_options("someone", 'made"up\\')
    assert options["kafka.sasl.jaas.config"].endswith(
        r'required username="someone" password="made\"up\\";'
    )
    assert "someone" not in repr(KafkaTopic(spark, "host:9092", "readings", options))


def test_kafka_url_requires_topic_name(spark):
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        open_topic(spark, "kafka://host:9092")


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(9).where(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df, "first try")
    with pytest.raises(TableNotWritten):
        table.read()

    table.replace(spark.range(3), "a/b: c-d")
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second try")
    assert (
        table.read().count()
        == spark.read.parquet(str(tmp_path)).count()
        == len(pd.read_parquet(tmp_path))
        == 3
    )
    assert [
        table.has_applied(label) for label in ("first try", "a/b: c-d", "second try")
    ] == [False, True, False]

    table.replace(table.read().where("id > 1"))
    assert collect_sorted_tuples(
        StoredTable(spark, str(tmp_path), "id bigint").read(), "id"
    ) == [(2,)]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "id") == [(2,)]
    assert pd.read_parquet(tmp_path).to_dict("list") == {"id": [2]}


def test_interrupted_commit_never_exposes_mixed_versions_and_recovers(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    original_move_to = Folder.move_to
    moves = []

    def fail_on_fifth_move(source, target):
        moves.append(source)
        if len(moves) == 5:
            raise ConnectionError
        original_move_to(source, target)

    table.replace(spark.range(0, 4, numPartitions=2))
    monkeypatch.setattr(Folder, "move_to", fail_on_fifth_move)
    with pytest.raises(ConnectionError):
        table.replace(spark.range(4, 8, numPartitions=2))
    with pytest.raises((pa.ArrowInvalid, OSError)):
        pd.read_parquet(tmp_path)
    assert StoredTable(spark, str(tmp_path), "id bigint").read().count() == 4
    assert sorted(pd.read_parquet(tmp_path)["id"]) == [4, 5, 6, 7]


def test_externally_written_files_are_readable_but_never_overwritten(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "plain"))
    table = StoredTable(spark, str(tmp_path / "plain"), "id bigint")
    with pytest.raises(FileExistsError, match="not written by this table"):
        table.replace(spark.range(5))
    assert table.read().count() == 2


def test_small_upserts_are_compacted_periodically(spark, tmp_path):
    table = UpsertTable(
        StoredTable(spark, str(tmp_path), "id bigint"),
        lambda df: df.distinct(),
        max_pending=2,
    )
    counts = []
    for start, end in (
        (0, 20),
        (19, 21),
        (21, 22),
        (22, 23),
        (23, 24),
        (23, 24),
        (24, 40),
    ):
        table.upsert(spark.range(start, end), f"from {start}")
        counts.append((table.read().count(), len(pd.read_parquet(tmp_path))))
    assert counts == [
        (20, 20),
        (21, 20),
        (22, 20),
        (23, 23),
        (24, 23),
        (24, 23),
        (40, 40),
    ]


def test_writer_prunes_only_its_own_versions(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table = StoredTable(spark, str(tmp_path), "id bigint", keep=2)
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    assert sorted(path.name for path in tmp_path.glob("_versions/*")) == ["1", "3", "4"]
    assert table.read().count() == 4
    with pytest.raises(PermissionError):
        Folder(spark, f"{tmp_path}/_versions").remove_own("1")


def test_partitioned_table_overwrites_only_affected_partitions(spark, tmp_path):
    schema = "id int, day date"
    day1 = date(2025, 4, 1)
    day2 = date(2025, 4, 2)
    table = PartitionedTable(spark, str(tmp_path), schema, "day", keep=1)
    table.replace(frame(spark, schema, [(1, day1), (2, day2)]))
    day1_df = frame(spark, "day date", [(day1,)])
    original_files = table.read_parts_of(day1_df).inputFiles()
    for new_id in (3, 4):
        table.replace(frame(spark, schema, [(new_id, day2)]))
    assert collect_sorted_tuples(table.read(), "id", "day") == [(1, day1), (4, day2)]
    assert (
        len(original_files) == 1
        and table.read_parts_of(day1_df).inputFiles() == original_files
    )
    assert sorted(path.name for path in tmp_path.glob("_versions/*")) == ["1", "3"]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "id", "day") == [
        (1, day1),
        (4, day2),
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert (
        checkpoint_dir
        in Path(scratch.new_scratch_path(spark, "test").removeprefix("file:")).parents
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)
