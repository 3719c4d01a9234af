"""The repair job: write a clean archive with canonical zone attributes, and quarantine all other readings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    row_number,
    size,
    spark_partition_id,
    struct,
    translate,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from reefwright import defaults, schemas
from reefwright.functions.exact import ColumnOrName
from reefwright.functions.thermal import bleaching_risk
from reefwright.operators.running import with_running_aggregates
from reefwright.operators.skew import (
    SALT_COLUMN,
    salted_join,
    estimate_num_partitions,
    with_hot_key_flag,
)
from reefwright.sources.scratch import written_table
from reefwright.sources.stored import StoredTable, replace_atomically

KEPT = "kept"

_QUARANTINE_SCHEMA = f"{schemas.READINGS}, outcome string, zone_id string"
_PLACE = ("name", "lat", "lon")
_DEDUP_KEY = ("zone_id", "event_time")


class RepairedArchive:
    """The repair job's output. ``quarantine`` holds unmodified rows with their ``outcome`` and any matched ``zone_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.clean = StoredTable(spark, path, schemas.READINGS, part="clean")
        self.quarantine = StoredTable(
            spark, path, _QUARANTINE_SCHEMA, part="quarantine"
        )

    def outcomes(self) -> DataFrame:
        """Return every reading with its resolved zone id and outcome, plus the repaired values for clean rows."""
        clean = self.clean.read().withColumn("outcome", lit(KEPT))
        quarantined = self.quarantine.read().withColumn(
            "reef_id", coalesce("zone_id", "reef_id")
        )
        common_columns = ("reef_id", "event_time", "sst_celsius", "outcome")
        return clean.select(*common_columns, *_PLACE, "bleaching_risk").unionByName(
            quarantined.select(*common_columns), True
        )


def repair_archive(readings: DataFrame, zones: DataFrame, path: str) -> RepairedArchive:
    """Keep the valid reading with the highest SST per zone and event time, and overwrite both tables atomically."""
    outcome = col("outcome")
    classified = written_table(_classify_readings(readings, zones))
    hot_key_candidates = with_running_aggregates(
        classified.filter(outcome.isNull()),
        _DEDUP_KEY,
        _order_by_sst_desc(),
        rank="rank",
    )
    hot_key_candidates = hot_key_candidates.withColumn(
        "outcome", when(col("rank") == 1, KEPT).otherwise("duplicate")
    ).drop("rank")
    resolved = classified.filter(outcome.isNotNull()).unionByName(
        written_table(hot_key_candidates)
    )

    canonical_columns = {
        name: col("zone")[name] for name in schemas.ZONE_IDENTITY_COLUMNS
    }
    clean = resolved.filter(outcome == KEPT).withColumns(
        {**canonical_columns, "bleaching_risk": bleaching_risk("sst_celsius")}
    )
    repaired = RepairedArchive(readings.sparkSession, path)
    replace_atomically(
        {repaired.clean: clean, repaired.quarantine: resolved.filter(outcome != KEPT)}
    )
    return repaired


def _classify_readings(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone``, ``zone_id`` and ``outcome`` to each reading, using a single shuffle.

    The join key is the normalized zone id, salted by event time to handle skew, so the shuffle for the catalogue
    join also co-locates duplicates. Only a hot (zone, event time) key is spread over multiple tasks. Its
    highest-SST reading per salt is left with a null outcome, to be ranked against the others afterwards.
    """
    sst = col("sst_celsius")
    is_hot_key = col("crowded")
    reject_reason = (
        when(col("reef_id").isNull(), "unknown_zone")
        .when(col("event_time").isNull(), "undated")
        .when(
            sst.isNull() | ~col("data_source").eqNullSafe(defaults.SOURCE_MEASURED),
            "unmeasured",
        )
        .when(~sst.between(*defaults.PLAUSIBLE_SST_RANGE), "implausible")
    )
    normalized_id = translate(trim("reef_id"), ascii_uppercase, ascii_lowercase).alias(
        "loose_id"
    )
    catalogue = zones.groupBy(normalized_id).agg(
        collect_list(struct(*schemas.ZONE_IDENTITY_COLUMNS)).alias("alike")
    )

    columns = schemas.column_names(schemas.READINGS)
    n_readings = readings.count()
    key_hash = when(reject_reason.isNull(), xxhash64("loose_id", "event_time"))
    flagged = with_hot_key_flag(
        readings.select(*columns, normalized_id), key_hash, n_readings
    )
    salt_source = when(
        reject_reason.isNull() & ~is_hot_key, unix_micros("event_time")
    ).otherwise(spark_partition_id())
    joined = salted_join(
        flagged,
        catalogue,
        ["loose_id"],
        salt_source,
        "left",
        estimate_num_partitions(readings.sparkSession, n_readings),
    )

    dedup_window = Window.partitionBy(
        "loose_id", SALT_COLUMN, *_DEDUP_KEY, "defect"
    ).orderBy(*_order_by_sst_desc())
    outcome = (
        when(col("zone").isNull(), "unknown_zone")
        .when(col("defect").isNotNull(), col("defect"))
        .when(row_number().over(dedup_window) > 1, "duplicate")
        .when(~is_hot_key, KEPT)
    )
    return (
        joined.withColumns({"zone": _resolve_zone(), "defect": reject_reason})
        .withColumn("zone_id", col("zone.reef_id"))
        .select(*columns, "zone", "zone_id", outcome.alias("outcome"))
    )


def _resolve_zone() -> Column:
    """Return the only zone with the same normalized id (``alike``), or the exact id match if there are several."""
    exact_match_index = array_position("alike.reef_id", col("reef_id")).cast("int") - 1
    return get("alike", when(size("alike") == 1, 0).otherwise(exact_match_index))


def _order_by_sst_desc() -> list[ColumnOrName]:
    return [desc("sst_celsius"), "reef_id", *_PLACE, "bleaching_risk"]
