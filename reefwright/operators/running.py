"""Ranks and running aggregates over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from reefwright.functions.exact import ColumnOrName
from reefwright.operators.skew import Aggregate, is_small_group, find_oversized_groups
from reefwright.sources.scratch import checkpoint, fits_one_task

_SLICE_COLUMN = "_slice"


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    rank: str | None = None,
    sum_before: Mapping[str, ColumnOrName] | None = None,
    max_before: Mapping[str, ColumnOrName] | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Add each row's 1-based rank, plus sums (0 if empty) and maxima over the preceding rows of its group.

    Normal-sized groups use a single window and therefore one shuffle. That would sort an oversized group in one
    task, so oversized groups are range-partitioned into even slices, windowed per slice, and combined with the
    aggregates of their earlier slices. ``order`` must be unique within a group, or ties are broken arbitrarily.
    Passing a small upper bound on the group size as ``largest_group`` skips counting the rows per group.
    """
    sums = {**(sum_before or {}), **({rank: lit(1)} if rank else {})}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in (max_before or {}).items()}

    def apply_window(df: DataFrame, is_sliced: bool = False) -> DataFrame:
        window = (
            Window.partitionBy(*by, _SLICE_COLUMN)
            if is_sliced
            else Window.partitionBy(*by)
        )
        preceding_window = window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        result_cols = {}
        for name, (agg_func, value) in aggregates.items():
            local_agg = agg_func(value).over(preceding_window)
            prior_agg = col(f"_carried_{name}") if is_sliced else lit(None)
            result_cols[name] = (
                zeroifnull(local_agg) + zeroifnull(prior_agg)
                if name in sums
                else greatest(local_agg, prior_agg)
            )
        if rank:
            result_cols[rank] += 1
        return df.withColumns(result_cols).select(
            *dict.fromkeys([*rows.columns, *result_cols])
        )

    if is_small_group(largest_group):
        return apply_window(rows)
    checkpointed = checkpoint(rows)
    if fits_one_task(checkpointed):
        return apply_window(checkpointed)

    # Wrap the keys in a struct to make the joins null-safe.
    keyed = checkpointed.withColumn("_group", struct(lit(0), *by))
    oversized_keys = checkpoint(find_oversized_groups(keyed, "_group"))
    if oversized_keys.isEmpty():
        return apply_window(checkpointed)
    oversized_rows = (
        keyed.join(broadcast(oversized_keys), "_group", "semi") if by else checkpointed
    )
    # Range boundaries are sampled, so checkpoint to ensure both downstream reads see the same slices.
    sliced = checkpoint(
        oversized_rows.repartitionByRange(*by, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    result = apply_window(
        _with_prior_slice_aggregates(sliced, by, aggregates), is_sliced=True
    )
    return (
        result.unionByName(
            apply_window(keyed.join(broadcast(oversized_keys), "_group", "anti"))
        )
        if by
        else result
    )


def _with_prior_slice_aggregates(
    sliced: DataFrame, by: Sequence[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Add a ``_carried_<name>`` column for each aggregate, computed over the group's rows in earlier slices."""
    slice_key = struct(*by, _SLICE_COLUMN)
    slice_window = Window.partitionBy(*by).orderBy(_SLICE_COLUMN)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_aggs = (
        sliced.groupBy(*by, _SLICE_COLUMN)
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            ]
        )
        .select(
            slice_key.alias("_place"),
            lag(_SLICE_COLUMN).over(slice_window).alias("_previous_slice"),
            *[
                agg_func(name).over(preceding_window).alias(f"_carried_{name}")
                for name, (agg_func, _) in aggregates.items()
            ],
        )
        .filter(col("_previous_slice").isNotNull())
    )
    # Safe to broadcast: only a slice's first group can start in an earlier slice, so there is at most one row per slice.
    return sliced.join(broadcast(prior_aggs), slice_key == col("_place"), "left")
