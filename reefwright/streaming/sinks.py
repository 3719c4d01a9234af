"""Exactly-once streaming sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reefwright import defaults
from reefwright.sources.scans import scan
from reefwright.sources.stored import StoredTable

# Number of table versions a stream retains out of those it has written.
RETAINED_VERSIONS = 10


@dataclass(frozen=True)
class StreamOutput:
    """A stream's output directory. It also holds the checkpoint, so a job restarted on the same path resumes.

    With ``once`` the job processes the available data and stops; otherwise it triggers every ``every_seconds``.
    """

    path: str
    once: bool = False
    every_seconds: int = defaults.STREAM_TRIGGER_SECONDS

    def append(self, df: DataFrame, split_by: str | None = None) -> StreamingQuery:
        """Append rows to Parquet. Readers rely on the sink's metadata log, which lists each batch's files once."""
        writer = df.writeStream.format("parquet").option("path", self.path)
        return self._start(writer.partitionBy(split_by) if split_by else writer)

    def replace(
        self,
        aggregated_df: DataFrame,
        schema: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Overwrite a stored table on every trigger with a running aggregate, applying ``transform`` if given."""
        table = StoredTable(
            aggregated_df.sparkSession, self.path, schema, keep=RETAINED_VERSIONS
        )

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            table.replace(transform(batch_df) if transform else batch_df)

        return self._start(
            aggregated_df.writeStream.outputMode("complete").foreachBatch(write_batch)
        )

    def each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and a label that is stable across replays after a crash."""
        return self._start(
            df.writeStream.foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    batch_df, f"trigger-{batch_id}"
                )
            )
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.once
            else {"processingTime": f"{self.every_seconds} seconds"}
        )
        return (
            writer.option("checkpointLocation", f"{self.path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the committed rows of a table written by ``StreamOutput.append``."""
    return scan(spark, schema, path)


def read_replaced(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current version of a table written by ``StreamOutput.replace``."""
    return StoredTable(spark, path, schema).read_or_empty()
