"""Join and validate the zone catalogue and its restoration parameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from reefwright import defaults


def _with_default_params(df: DataFrame) -> DataFrame:
    return df.fillna({"unit_cost": defaults.UNIT_COST, "max_area": defaults.MAX_AREA})


def join_zone_params(zones: DataFrame, params: DataFrame) -> DataFrame:
    """Left join zones to their parameters, filling in the default cost and area for missing rows or values."""
    return _with_default_params(zones.join(params, "reef_id", "left"))


def has_valid_params() -> Column:
    """Return whether a zone is valid for planning: its unit cost is positive and its area is non-negative."""
    return (col("unit_cost") > 0) & (col("max_area") >= 0)


def validate_catalogue(zones: DataFrame, params: DataFrame) -> DataFrame:
    """Full outer join zones and parameters, adding a ``status`` with the first failed check or 'ok'."""
    has_valid_coordinates = col("lat").between(-90, 90) & col("lon").between(-180, 180)
    status = (
        when(col("catalogued").isNull(), "uncatalogued")
        .when(~has_valid_coordinates.eqNullSafe(True), "bad_position")
        .when(~has_valid_params(), "bad_params")
        .when(col("defaulted"), "defaulted")
        .otherwise("ok")
    )
    joined_df = (
        zones.withColumn("catalogued", lit(True))
        .join(params, "reef_id", "full")
        .withColumn("defaulted", col("unit_cost").isNull() | col("max_area").isNull())
    )
    return _with_default_params(joined_df).select(
        "reef_id", "name", "lat", "lon", "unit_cost", "max_area", status.alias("status")
    )
