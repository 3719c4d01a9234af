"""Topics: append-only logs of unkeyed messages, backed by Kafka or a Parquet directory.

Both backends expose ``msg_id, received_at, value`` for batch and streaming reads, so every job runs on
either. Connection options and credentials are always supplied by the caller.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    zeroifnull,
)

from reefwright import schemas
from reefwright.sources.files import Folder
from reefwright.sources.scans import ensure_parallelism, scan, read_parquet_stream

# Kafka message IDs are computed as offset * _MAX_KAFKA_PARTITIONS + partition.
_MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    """Interface for reading from and publishing to a message log."""

    def read(self, since: datetime | None = None) -> DataFrame:
        """Batch-read all messages up to the latest. The optional ``since`` filter is pushed down to the source."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that starts from the earliest message."""

    def publish(self, messages: DataFrame) -> None:
        """Append one message per row of a DataFrame with a binary ``value`` column."""

    def create(self) -> None:
        """Initialize the topic so that it can be read before any message is published."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector, to which ``options`` are passed."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, since: datetime | None = None) -> DataFrame:
        start_options = {"startingOffsets": "earliest"}
        if since:
            since_ms = str(int(since.timestamp() * 1000))
            start_options = {
                "startingTimestamp": since_ms,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        options = self._with_connection(
            subscribe=self.name, endingOffsets="latest", **start_options
        )
        return _filter_received_since(
            self._as_messages(
                self.spark.read.format("kafka").options(**options).load()
            ),
            since,
        )

    def stream(self) -> DataFrame:
        options = self._with_connection(subscribe=self.name, startingOffsets="earliest")
        return self._as_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        options = self._with_connection(topic=self.name)
        messages.select("value").write.format("kafka").options(**options).save(
            mode="append"
        )

    def create(self) -> None:
        """No-op: the broker auto-creates topics."""

    def _with_connection(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        msg_id = col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")
        return records.select(
            msg_id.alias("msg_id"), col("timestamp").alias("received_at"), "value"
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files under ``path``. Concurrent publishers are not supported.

    ``history`` lists additional read-only files or directories of earlier messages, which are read
    in place. ``options``, such as ``maxFilesPerTrigger``, are passed to the streaming reader.
    """

    spark: SparkSession
    path: str
    history: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, since: datetime | None = None) -> DataFrame:
        return ensure_parallelism(_filter_received_since(self._scan(), since))

    def stream(self) -> DataFrame:
        streams = [
            read_parquet_stream(self.spark, schemas.MESSAGES, path, **self.options)
            for path in self._paths()
        ]
        return ensure_parallelism(
            reduce(DataFrame.unionByName, streams), like=self._scan()
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages and cache the highest ID, keyed by file count, so the next publish avoids a scan."""
        self.create()
        id_cache = Folder(self.spark, self.path) / "_last_ids"
        existing_messages = self._scan()
        observation = Observation()
        num_files = len(existing_messages.inputFiles())
        if cached_ids := (id_cache / str(num_files)).names():
            last_id = max(map(int, cached_ids))
        else:
            last_id = (
                num_files
                and existing_messages.agg(zeroifnull(F.max("msg_id"))).first()[0]
            )
        new_messages = messages.select(
            (monotonically_increasing_id() + last_id + 1).alias("msg_id"),
            current_timestamp().alias("received_at"),
            "value",
        )
        new_messages.observe(
            observation, F.max("msg_id").alias("last_id")
        ).write.parquet(self.path, mode="append")
        (id_cache / str(len(self._scan().inputFiles()))).add_marker(
            str(observation.get["last_id"] or last_id)
        )

    def create(self) -> None:
        Folder(self.spark, self.path).create()

    def _paths(self) -> list[str]:
        if self.history:
            self.create()
        return [*self.history, self.path]

    def _scan(self) -> DataFrame:
        return scan(self.spark, schemas.MESSAGES, *self._paths())


def _filter_received_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    return messages.filter(col("received_at") >= since) if since else messages


def sasl_plain_options(username: str, password: str) -> dict[str, str]:
    """Return Kafka options for SASL/PLAIN authentication over TLS."""
    escaped_username, escaped_password = (
        re.sub(r'(["\\])', r"\\\1", text) for text in (username, password)
    )
    login_module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": f'{login_module} required username="{escaped_username}" password="{escaped_password}";',
    }


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other address."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address, options=options or {})
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, not {address!r}")
    return KafkaTopic(spark, servers, name, options or {})
