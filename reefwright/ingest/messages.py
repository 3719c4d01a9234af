"""Message serialization. Each reading is an unkeyed message holding a UTF-8 JSON object with eight fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from reefwright import defaults, schemas
from reefwright.functions.utc import add_hours, parse_iso_timestamp
from reefwright.operators.strict_json import parse_json_object

OK = "ok"
MALFORMED = "malformed"
MISSING_KEY = "missing_key"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a JSON message ``value``, with explicit nulls and an ISO-8601 UTC timestamp."""
    body = struct(*schemas.column_names(schemas.MESSAGE_BODY))
    timestamped_df = readings.withColumn("timestamp", col("event_time"))
    return timestamped_df.select(
        to_json(body, _JSON_OPTIONS).cast("binary").alias("value")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded fields, ``event_time`` and a ``status`` to every message.

    The status is 'malformed' if the message is not a single complete JSON object or a numeric field has a
    non-numeric value, 'missing_key' if ``reef_id`` is null, and 'ok' otherwise.
    """
    status = (
        when(col("document").isNull() | col("mistyped"), MALFORMED)
        .when(col("document.reef_id").isNull(), MISSING_KEY)
        .otherwise(OK)
    )
    return parse_json_object(
        messages, col("value").cast("string"), schemas.MESSAGE_BODY
    ).select(
        *messages.columns,
        "document.*",
        parse_iso_timestamp("document.timestamp").alias("event_time"),
        status.alias("status"),
    )


def drop_missing_keys(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``reef_id``."""
    return readings.filter(col("reef_id").isNotNull())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into readings, keeping complete JSON objects with a ``reef_id``. Mistyped fields become null."""
    return drop_missing_keys(parse_messages(messages)).drop("value", "status")


def is_late() -> Column:
    """Return whether a message was received more than a day after its event time."""
    return col("received_at") > add_hours("event_time", defaults.LATE_THRESHOLD_HOURS)
