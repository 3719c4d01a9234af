"""Detect gaps in each zone's daily data and impute the missing temperatures."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from reefwright import defaults
from reefwright.functions.exact import from_fixed_point, to_fixed_point
from reefwright.operators.proximity import (
    SpatialBlocks,
    build_spatial_blocks,
    compute_proximity_matrix,
)
from reefwright.operators.skew import fan_out_join, salted_join
from reefwright.risk.daily import with_event_day, get_date_range, zone_day_window
from reefwright.sources.scratch import checkpoint, written_table

_DAYS_PER_TILE = 64

# Co-located zones per task when joining a site's full series of estimates to its zones.
_ZONES_PER_TASK = 1000

# Block pairs per task when joining a block's sums to its neighbouring blocks.
_BLOCK_PAIRS_PER_TASK = 64


def reporting_gaps(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the date ranges within the archive's period in which a catalogued zone has no readings."""
    start, end = (lit(day).cast("date") for day in get_date_range(readings))
    # The collected set is bounded by the number of calendar days, regardless of a zone's reading count.
    reported_days = (
        with_event_day(readings)
        .groupBy("reef_id")
        .agg(sort_array(collect_set("day")).alias("days"))
    )
    days = coalesce("days", array())
    before = array_prepend(days, start - 1).alias("before")
    after = array_append(days, end + 1).alias("after")
    first_day = col("before") + 1
    last_day = col("after") - 1
    gap_kind = (
        when((first_day == start) & (last_day == end), "never")
        .when(first_day == start, "leading")
        .when(last_day == end, "trailing")
        .otherwise("inner")
    )
    return (
        zones.join(reported_days, "reef_id", "left")
        .select("reef_id", inline(arrays_zip(before, after)))
        .where(first_day <= last_day)
        .select(
            "reef_id",
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            datediff("after", first_day).cast("long").alias("n_days"),
            gap_kind.alias("kind"),
        )
    )


def interpolate_gaps(daily: DataFrame) -> DataFrame:
    """Return one row per day between a zone's first and last ``daily_sst``, linearly interpolating gaps."""
    span = col("span")
    step = col("step")
    sst = col("daily_sst")
    segments = daily.withColumns(
        {
            "span": coalesce(
                datediff(lead("day").over(zone_day_window()), "day"), lit(1)
            ),
            "rise": zeroifnull(lead(sst).over(zone_day_window()) - sst),
        }
    )
    return segments.withColumn("step", explode(sequence(lit(0), span - 1))).select(
        "reef_id",
        date_add("day", step).alias("day"),
        (sst + col("rise") * step / span).alias("sst_celsius"),
        when(step == 0, 0).otherwise(span - 1).alias("gap_days"),
    )


def fill_gaps_from_neighbours(
    daily: DataFrame, zones: DataFrame, radius_km: float = defaults.NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Impute a zone's missing ``daily_sst`` as the mean of its neighbours' measurements for that day.

    Co-located zones are pre-aggregated into one site and share an estimate. Neighbours are summed per
    spatial block, which avoids materializing a row for every pair of zones in dense areas.
    """
    blocks = build_spatial_blocks(zones, radius_km)
    zone_sites = written_table(
        salted_join(
            zones.select("reef_id", "lat", "lon"),
            blocks.sites,
            ["lat", "lon"],
            "reef_id",
        )
    )
    observed = checkpoint(daily.join(zone_sites.drop("lat", "lon"), "reef_id"))
    site_days = observed.groupBy("block", "site", "day").agg(
        F.sum(to_fixed_point("daily_sst")).alias("units"),
        count("*").alias("n"),
        (count("*") == F.max("n_zones")).alias("complete"),
    )
    partial_sums = _sum_partially_covered_blocks(blocks, site_days, radius_km)
    if not blocks.wholly_near.isEmpty():
        partial_sums = partial_sums.unionByName(
            _sum_fully_covered_blocks(blocks, site_days)
        )
    estimates = partial_sums.groupBy("site", "day").agg(
        from_fixed_point(F.sum("units") / F.sum("n")).alias("sst_celsius"),
        F.sum("n").alias("n_neighbours"),
    )
    # A site has an estimate only if one of its zones is missing that day, so single-zone sites need no anti join.
    return (
        fan_out_join(zone_sites, estimates, ["site"], "reef_id", _ZONES_PER_TASK)
        .join(observed.where(col("n_zones") > 1), ["reef_id", "day"], "anti")
        .select("reef_id", "day", "sst_celsius", "n_neighbours")
    )


def _sum_fully_covered_blocks(blocks: SpatialBlocks, site_days: DataFrame) -> DataFrame:
    """For each site and day with a gap, sum the measurements from blocks entirely within its radius."""
    sum_aggs = [F.sum(name).alias(name) for name in ("units", "n")]
    block_sums = site_days.groupBy(col("block").alias("other"), "day").agg(*sum_aggs)
    pair_sums = fan_out_join(
        blocks.wholly_near, block_sums, ["other"], "block", _BLOCK_PAIRS_PER_TASK
    )
    neighbour_sums = pair_sums.groupBy("block", "day").agg(*sum_aggs)
    site_sums = neighbour_sums.join(blocks.sites, "block").select(
        "site", "day", "units", "n"
    )
    return site_sums.join(site_days.where("complete"), ["site", "day"], "anti")


def _sum_partially_covered_blocks(
    blocks: SpatialBlocks, site_days: DataFrame, radius_km: float
) -> DataFrame:
    """For each site and day with a gap, sum the neighbouring measurements from partially covered blocks.

    A *tile* holds a block's sums for a fixed number of days, as cells of a site-by-day matrix. Each
    block pair requires one matrix multiplication per tile.
    """
    tile_days = _DAYS_PER_TILE

    def multiply_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                proximity = compute_proximity_matrix(
                    pair.points, pair.other_points, radius_km
                )
                tile = np.zeros((2, proximity.shape[1] * tile_days))
                tile[:, pair.cell] = pair.units, pair.n
                units, counts = (
                    proximity.astype(float) @ tile.reshape(2, -1, tile_days)
                ).reshape(2, -1)
                counts[pair.complete_cells] = 0
                gap_cells = np.flatnonzero(counts)
                keys = {
                    "site": pair.block + gap_cells // tile_days,
                    "day": pair.first_day + gap_cells % tile_days,
                }
                yield pd.DataFrame(
                    {
                        **keys,
                        "units": units[gap_cells],
                        "n": counts[gap_cells].astype(np.int64),
                    }
                )

    day_offset = pmod(unix_date("day"), tile_days)
    cell_index = (
        ((col("site") - col("block")) * tile_days + day_offset)
        .cast("int")
        .alias("cell")
    )
    tiles = checkpoint(
        site_days.groupBy(
            "block", (unix_date("day") - day_offset).alias("first_day")
        ).agg(
            collect_list(struct(cell_index, "units", "n")).alias("sums"),
            collect_list(when(col("complete"), cell_index)).alias("complete_cells"),
        )
    )
    neighbour_tiles = tiles.select(
        col("block").alias("other"), "first_day", "sums.cell", "sums.units", "sums.n"
    )
    pairs = fan_out_join(
        blocks.partly_near, neighbour_tiles, ["other"], "block", _BLOCK_PAIRS_PER_TASK
    )
    pairs = fan_out_join(
        pairs,
        tiles.drop("sums"),
        ["block", "first_day"],
        "other",
        _BLOCK_PAIRS_PER_TASK,
        "left",
    )
    pairs = pairs.withColumn("complete_cells", coalesce("complete_cells", array()))
    partial_sums = pairs.mapInPandas(
        multiply_tiles, "site bigint, day int, units double, n bigint"
    )
    return partial_sums.withColumn("day", date_from_unix_date("day"))
