"""Health metrics for the message topic."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    sha2,
    unhex,
    when,
)

from reefwright import defaults
from reefwright.functions.utc import utc_day
from reefwright.ingest.messages import (
    MALFORMED,
    MISSING_KEY,
    decode_messages,
    parse_messages,
    is_late,
)
from reefwright.operators.skew import sketch_merge_bucket


def feed_health(messages: DataFrame) -> DataFrame:
    """Count rejected and duplicate messages, distinct zones, and imputed, undated and late readings per day received.

    Two grouping sets share a single scan of the topic: day and zone for the counts, and a payload
    digest to find the day on which each distinct payload was first received.
    """
    is_reading = col("reef_id").isNotNull()
    count_conditions = {
        "n_messages": lit(True),
        "n_malformed": col("status") == MALFORMED,
        "n_missing_key": col("status") == MISSING_KEY,
        "n_values": col("value").isNotNull(),
        "n_mock": is_reading & (col("data_source") == defaults.SOURCE_IMPUTED),
        "n_undated": is_reading & col("event_time").isNull(),
        "n_late": is_reading & is_late(),
    }
    grouped_counts = (
        parse_messages(messages)
        .withColumns(
            {
                **count_conditions,
                "day": utc_day("received_at"),
                "digest": unhex(sha2("value", 256)),
            }
        )
        .groupingSets([["day", "reef_id"], ["digest"]], "day", "reef_id", "digest")
        .agg(
            F.min("received_at").alias("first_received"),
            *[count_if(name).alias(name) for name in count_conditions],
        )
    )

    def daily_total(name: str) -> Column:
        return F.sum(when(col("day").isNotNull(), col(name)))

    return grouped_counts.groupBy(utc_day("first_received").alias("day")).agg(
        *[
            daily_total(name).alias(name)
            for name in ("n_messages", "n_malformed", "n_missing_key")
        ],
        (daily_total("n_values") - count("digest")).alias("n_resent"),
        count("reef_id").alias("n_zones"),
        *[daily_total(name).alias(name) for name in ("n_mock", "n_undated", "n_late")],
    )


def find_heavy_hitters(
    messages: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every zone that sends at least ``share`` of the readings, and none below ``share - error``.

    Builds fixed-size frequent-items sketches in a single pass. As a fraction of all readings, their count
    error is at most 3.5 divided by the number of counters, which is sized to keep it under half of ``error``.
    """
    n_counters = lit(round(8 / error))
    max_heavy_hitters = lit(math.ceil(1 / (share - error)))
    sketch = call_function("approx_top_k_accumulate", col("reef_id"), n_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_counters)
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_heavy_hitters)
    return (
        decode_messages(messages)
        .groupBy(sketch_merge_bucket())
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        # Group by a constant so an empty topic yields no rows; a global aggregate would fail on zero sketches.
        .groupBy(lit("topic"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(inline(top_k).alias("reef_id", "approx_count"), "n_total")
        .filter(col("approx_count") >= (share - error / 2) * col("n_total"))
    )
