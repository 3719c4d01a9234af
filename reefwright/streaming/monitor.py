"""End-to-end streaming pipeline: publish temperature service polls as readings and aggregate them into a snapshot."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from reefwright import defaults, schemas
from reefwright.ingest.messages import decode_messages, encode_readings
from reefwright.ingest.observations import build_readings, parse_responses
from reefwright.jobs.publishing import PublishAttemptLog
from reefwright.operators.skew import salted_join
from reefwright.risk.totals import reading_total_aggs, with_means
from reefwright.sources.files import Folder
from reefwright.sources.scratch import checkpoint
from reefwright.sources.topics import Topic
from reefwright.streaming.sinks import StreamOutput

LIVE_SNAPSHOT_SCHEMA = (
    "reef_id string, name string, lat double, lon double, n_readings bigint, n_mock bigint, "
    "avg_sst double, avg_bleaching_risk double, avg_risk_score double"
)


def monitor(
    polls: DataFrame,
    zones: DataFrame,
    topic: Topic,
    output: StreamOutput,
    unit: str = "K",
) -> list[StreamingQuery]:
    """Start two queries: one publishes polls to the topic, the other scores the topic into the snapshot at ``output``.

    The queries run concurrently. With ``output.once``, scoring starts after all available polls are published.
    """
    topic.create()
    publisher = publish_polls(
        polls, zones, topic, replace(output, path=f"{output.path}/_publisher"), unit
    )
    if output.once:
        publisher.awaitTermination()
    return [publisher, maintain_snapshot_with_counts(topic.stream(), output)]


def publish_polls(
    polls: DataFrame,
    zones: DataFrame,
    topic: Topic,
    output: StreamOutput,
    unit: str = "K",
) -> StreamingQuery:
    """Publish one reading for each poll of a catalogued zone, imputing it if the poll failed.

    A batch replayed after a restart sends only the messages the topic has not received since the first attempt.
    Identical polls produce identical messages, so this is a multiset difference. The broker's clock must be
    in sync with the local clock.
    """
    attempt_log = PublishAttemptLog(
        Folder(polls.sparkSession, f"{output.path}/attempts")
    )

    def publish_batch(batch_df: DataFrame, batch_label: str) -> None:
        observations = salted_join(
            checkpoint(parse_responses(batch_df, unit)),
            zones,
            ["reef_id"],
            spark_partition_id(),
        )
        messages = encode_readings(build_readings(observations, col("sst_celsius")))
        if first_attempt_time := attempt_log.first(batch_label):
            messages = messages.exceptAll(
                topic.read(since=first_attempt_time).select("value")
            )
        else:
            attempt_log.forget_own()
            attempt_log.begin(batch_label)
        topic.publish(messages)

    return output.each_batch(polls, publish_batch)


def maintain_snapshot_with_counts(
    messages: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Maintain the risk snapshot with each zone's total and imputed reading counts."""
    n_mock = count_if(col("data_source") == defaults.SOURCE_IMPUTED).alias("n_mock")
    totals = (
        decode_messages(messages)
        .groupBy(*schemas.ZONE_IDENTITY_COLUMNS)
        .agg(*reading_total_aggs(), n_mock)
    )
    return output.replace(
        with_means(totals).select(schemas.column_names(LIVE_SNAPSHOT_SCHEMA)),
        LIVE_SNAPSHOT_SCHEMA,
    )
