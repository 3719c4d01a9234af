"""Watermarks that producer clock skew cannot advance prematurely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reefwright.functions.utc import add_hours
from reefwright.sources.files import Folder
from reefwright.sources.scans import read_parquet_stream

_END_MARKER_PATH = "_topic/end"

# Offset of an end marker's received_at from its event time, so that it is too late to count in any window.
_END_MARKER_HOURS = 24 * 365


def with_guarded_watermark(
    readings: DataFrame, messages: DataFrame, delay_hours: int
) -> DataFrame:
    """Set the watermark ``delay_hours`` behind the latest ``event_time`` or ``received_at``, whichever is earlier.

    With event time alone, one reading dated next year would evict all state and make every subsequent reading
    look late. Spark uses the minimum watermark across a union, so a second input that tracks only
    ``received_at`` and emits no rows caps the watermark at ingestion time.
    """
    delay = f"{delay_hours} hours"
    # Keep received_at, or a downstream filter on it would be pushed down and drop these rows before the watermark.
    ingestion_times = messages.select(
        "received_at", col("received_at").alias("event_time")
    )
    watermark_only_df = ingestion_times.withWatermark("event_time", delay).filter(
        col("event_time").isNull()
    )
    return readings.withWatermark("event_time", delay).unionByName(
        watermark_only_df, allowMissingColumns=True
    )


def read_end_markers(spark: SparkSession, output_path: str) -> DataFrame:
    """Return a stream that stays empty until ``write_end_marker`` is called.

    Union it with both inputs of ``with_guarded_watermark`` so that the marker lifts the ingestion-time cap.
    """
    marker_dir = Folder(spark, output_path) / _END_MARKER_PATH
    marker_dir.create()
    return read_parquet_stream(
        spark, "received_at timestamp, event_time timestamp", marker_dir.path
    )


def write_end_marker(readings: DataFrame, output_path: str) -> None:
    """Signal end of input to the stream at ``output_path``, which must already have consumed all of ``readings``.

    The marker repeats the latest event time because a restarted stream restores only the minimum of its watermarks.
    """
    max_event_time = F.max("event_time")
    marker_df = readings.agg(
        add_hours(max_event_time, _END_MARKER_HOURS).alias("received_at"),
        max_event_time.alias("event_time"),
    )
    marker_df.write.parquet(f"{output_path}/{_END_MARKER_PATH}", mode="append")
