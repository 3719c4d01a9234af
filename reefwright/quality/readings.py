"""Audit the archive for duplicates, imputation bias, inconsistent values, outliers and identity changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reefwright import defaults, schemas
from reefwright.functions.exact import exact_mean, from_fixed_point, to_fixed_point
from reefwright.functions.thermal import bleaching_risk, risk_label, risk_score
from reefwright.functions.utc import utc_month
from reefwright.ingest.messages import drop_missing_keys
from reefwright.operators.running import with_running_aggregates
from reefwright.operators.skew import join_group_aggregates
from reefwright.risk.daily import with_event_day
from reefwright.sources.scratch import checkpoint, written_table

MEASURE_COLUMNS = ("sst_celsius", "bleaching_risk", "data_source")

_ID_HASH_BUCKETS = 2**22


def dedup_readings(readings: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Deduplicate readings by zone and event time, recording each key's row count in ``n_copies``.

    Rows are prioritized by non-null temperature, then measured source, then highest temperature,
    then highest bleaching risk, then source name in ascending order. ``also`` lists additional
    columns to keep from the selected row.
    """
    sst, bleaching, source = map(col, MEASURE_COLUMNS)
    sort_keys = [
        sst.isNull(),
        ~source.eqNullSafe(defaults.SOURCE_MEASURED),
        -sst,
        bleaching.isNull(),
        -bleaching,
        source.isNull(),
    ]
    best_row = F.min(struct(*sort_keys, *MEASURE_COLUMNS, *also))
    return (
        with_event_day(readings)
        .groupBy("reef_id", "event_time")
        .agg(
            *[best_row[name].alias(name) for name in (*MEASURE_COLUMNS, *also)],
            count("*").alias("n_copies")
        )
    )


def compute_mock_bias(readings: DataFrame) -> DataFrame:
    """Compare each zone's risk from all readings with its measured-only risk, flagging label differences."""
    source = col("data_source")
    return (
        drop_missing_keys(readings)
        .groupBy("reef_id")
        .agg(
            count("*").alias("n_readings"),
            count_if(source == defaults.SOURCE_IMPUTED).alias("n_mock"),
            exact_mean(risk_score()).alias("risk_all"),
            exact_mean(when(source == defaults.SOURCE_MEASURED, risk_score())).alias(
                "risk_measured"
            ),
        )
        .withColumn(
            "label_differs", risk_label("risk_all") != risk_label("risk_measured")
        )
    )


def audit_bleaching_values(readings: DataFrame) -> DataFrame:
    """Return readings whose bleaching risk, which scoring uses as is, is inconsistent with their temperature."""
    return (
        drop_missing_keys(readings)
        .select("reef_id", "event_time", "sst_celsius", "bleaching_risk")
        .withColumn("expected_risk", bleaching_risk("sst_celsius"))
        .filter(~col("bleaching_risk").eqNullSafe(col("expected_risk")))
    )


def sst_outliers(readings: DataFrame, max_deviation: float = 3.0) -> DataFrame:
    """Return readings more than ``max_deviation`` degrees from their zone's exact monthly median.

    Spark's median keeps a count per distinct temperature, so aggregation state stays small even for
    high-volume zones. Only zone-months whose min or max is an outlier are joined back to the readings.
    """
    sst_readings = (
        with_event_day(readings)
        .filter(col("sst_celsius").isNotNull())
        .withColumns(
            {"month": utc_month("event_time"), "units": to_fixed_point("sst_celsius")}
        )
    )
    threshold = to_fixed_point(lit(max_deviation))
    median = col("median")
    peak_deviation = greatest(
        F.max("units") - F.median("units"), F.median("units") - F.min("units")
    )
    outlier_months = (
        sst_readings.groupBy("reef_id", "month")
        .agg(
            F.median("units").alias("median"),
            peak_deviation.alias("reach"),
            count("*").alias("count"),
        )
        .filter(col("reach") > threshold)
        .drop("reach")
    )
    deviation = col("units") - median
    return (
        join_group_aggregates(
            sst_readings, outlier_months, ["reef_id", "month"], spark_partition_id()
        )
        .filter(F.abs(deviation) > threshold)
        .select(
            "reef_id",
            "event_time",
            "sst_celsius",
            from_fixed_point(median).alias("median_sst"),
            from_fixed_point(deviation).alias("deviation"),
        )
    )


def zone_identity_changes(readings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each zone's name and position, with versions and validity intervals.

    Most zones have a single identity and need only an aggregation. Readings of the remaining zones are
    selected by a semi join on the id hash, where collisions only add a few extra rows, and only those are
    sorted by event time. The hashes are materialized so that Spark decides whether to broadcast them
    from their actual size.
    """
    observations = readings.select(
        *schemas.ZONE_IDENTITY_COLUMNS, "event_time"
    ).dropna()
    identity = struct("name", "lat", "lon")
    zone_summary = checkpoint(
        observations.groupBy(*schemas.ZONE_IDENTITY_COLUMNS)
        .agg(F.min("event_time").alias("event_time"))
        .groupBy("reef_id")
        .agg(
            F.min(struct("event_time", identity.alias("identity"))).alias("first"),
            count("*").alias("n"),
        )
    )
    id_hash = pmod(xxhash64("reef_id"), _ID_HASH_BUCKETS).alias("id_hash")
    changed_id_hashes = written_table(
        zone_summary.filter(col("n") > 1).select(id_hash).distinct()
    )
    events = (
        observations.select("*", id_hash)
        .join(changed_id_hashes, "id_hash", "semi")
        .groupBy("reef_id", "event_time")
        .agg(F.min(identity).alias("identity"))
    )
    changes = (
        with_running_aggregates(
            events,
            ["reef_id"],
            ["event_time"],
            max_before={"previous": struct("event_time", "identity")},
        )
        .filter(col("identity") != col("previous.identity"))
        .drop("previous")
    )

    version_starts = zone_summary.select("reef_id", "first.*").unionByName(changes)
    versions = with_running_aggregates(
        version_starts, ["reef_id"], ["event_time"], rank="version"
    )
    version_ends = versions.select(
        "reef_id",
        (col("version") - 1).alias("version"),
        col("event_time").alias("valid_to"),
    )
    return versions.join(
        version_ends.filter(col("version") > 0), ["reef_id", "version"], "left"
    ).select(
        "reef_id",
        col("version").cast("int"),
        "identity.*",
        col("event_time").alias("valid_from"),
        "valid_to",
    )
