"""Build requests for the gridded temperature service, parse its responses, and convert them to readings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    sequence,
    struct,
    to_json,
    try_variant_get,
    when,
)

from reefwright import defaults, schemas
from reefwright.functions.exact import ColumnOrName, as_column
from reefwright.functions.thermal import baseline_sst, bleaching_risk, to_celsius
from reefwright.functions.utc import utc_day, make_utc_timestamp
from reefwright.operators.strict_json import parse_json_object

_HTTP_OK = 200


def build_daily_schedule(
    zones: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Return one row per zone and day in the date range, with the day's polling time as ``event_time``."""
    if first_day and last_day and first_day > last_day:
        raise ValueError(
            f"the period ends on {last_day}, before it begins on {first_day}"
        )
    days = sequence(lit(first_day).cast("date"), lit(last_day).cast("date"))
    return zones.withColumn("day", explode(days)).withColumn(
        "event_time", make_utc_timestamp("day", defaults.DAILY_POLL_HOUR)
    )


def grid_url(
    base_url: str, timestamp: ColumnOrName, lat: ColumnOrName, lon: ColumnOrName
) -> Column:
    """Build the point query URL for a location's SST on a timestamp's UTC day; null if a coordinate is missing."""

    def format_axis_range(degrees: ColumnOrName) -> Column:
        coordinate = as_column(degrees).try_cast("decimal(18,4)").cast("string")
        return concat(lit("[("), coordinate, lit("):1:("), coordinate, lit(")]"))

    day = utc_day(timestamp).cast("string")
    return concat(
        lit(f"{base_url}?analysed_sst[("),
        day,
        lit("T00:00:00Z)]"),
        format_axis_range(lat),
        format_axis_range(lon),
    )


def build_requests(schedule: DataFrame, base_url: str) -> DataFrame:
    """Build the request ``url`` for each zone and polling time."""
    return schedule.select(
        "reef_id",
        "event_time",
        grid_url(base_url, "event_time", "lat", "lon").alias("url"),
    )


def parse_responses(responses: DataFrame, unit: str = "K") -> DataFrame:
    """Extract the Celsius temperature from each response, with an ``outcome`` of 'ok' or the failure reason.

    The temperature is the fourth cell of the first row and must be a JSON number. It is interpreted in
    ``unit``, regardless of the unit declared in the response.
    """
    status = col("status_code")
    cell = try_variant_get("document.table.rows", "$[0][3]", "variant")
    # to_json preserves the quotes around numeric strings, so only JSON numbers cast successfully.
    raw_temperature = to_json(cell).try_cast("double")
    outcome = (
        when(status.isNull(), "no_reply")
        .when(status != _HTTP_OK, "http_error")
        .when(col("number").isNull(), "no_value")
        .otherwise("ok")
    )
    return (
        parse_json_object(
            responses,
            when(status == _HTTP_OK, col("body")),
            "table struct<rows: variant>",
        )
        .withColumn("number", raw_temperature)
        .select(
            "reef_id",
            "event_time",
            outcome.alias("outcome"),
            to_celsius("number", unit).alias("sst_celsius"),
        )
    )


def impute_missing_readings(schedule: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one reading per scheduled poll: the day's latest observation (highest SST on ties) or an imputed value."""
    latest = F.max(
        when(col("sst_celsius").isNotNull(), struct("event_time", "sst_celsius"))
    )
    daily_observations = observations.groupBy(
        "reef_id", utc_day("event_time").alias("day")
    ).agg(latest["sst_celsius"].alias("observed"))
    joined_df = schedule.withColumn("day", utc_day("event_time")).join(
        daily_observations, ["reef_id", "day"], "left"
    )
    return build_readings(joined_df, col("observed"))


def build_readings(
    schedule: DataFrame, observed_sst: Column | None = None
) -> DataFrame:
    """Build readings for zones with an ``event_time``. Missing SSTs are imputed from latitude and tagged 'mock'."""
    observed_sst = lit(observed_sst).cast("double")
    return (
        schedule.withColumn(
            "data_source",
            when(observed_sst.isNull(), defaults.SOURCE_IMPUTED).otherwise(
                defaults.SOURCE_MEASURED
            ),
        )
        .withColumn("sst_celsius", coalesce(observed_sst, baseline_sst("lat")))
        .withColumn("bleaching_risk", bleaching_risk("sst_celsius"))
        .select(schemas.column_names(schemas.READINGS))
    )
