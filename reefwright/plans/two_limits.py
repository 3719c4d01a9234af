"""Allocation under both budget and crew capacity constraints, where no single greedy ordering is optimal.

Zones are aggregated into a bounded number of *bundles* per portfolio, and all zones in a bundle share
one restored fraction. The reduced linear program over a portfolio's bundles yields a shadow price for
each constraint, which Spark uses to compute every zone's reduced profit. A portfolio with no duality
gap is optimal. Otherwise, each bundle is split into its profitable and unprofitable zones and the step
is repeated (Bienstock and Zuckerberg, 2010). A small portfolio has one bundle per distinct weight and
unit cost, so it converges in one iteration.

The bundle count does not grow exponentially. Profit is linear in weight and cost, so each iteration
splits the weight-by-cost grid along one more line. After k iterations, a portfolio has at most
(b + 1)^2 + k(2b + 1) + k(k - 1) / 2 bundles, where b is ``GRID_BANDS``.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    floor,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reefwright.operators.shipping import register_pickle_by_value
from reefwright.operators.skew import salted_join, with_group_aggregates
from reefwright.plans.allocation import is_budget_feasible
from reefwright.plans.candidates import BY_PORTFOLIO
from reefwright.sources.scratch import checkpoint, written_table

register_pickle_by_value(__name__)

# USD of budget per square kilometre of crew capacity, used to derive the default area limit.
USD_PER_CREW_KM2 = 16_000

# Number of log-scale bins per axis (weight and unit cost) in a large portfolio's initial grid.
GRID_BANDS = 64

_RELATIVE_GAP = 1e-9
_SOLUTION_SCHEMA = "portfolio_id bigint, bundle bigint, fraction double, money_price double, crew_price double, objective double"


def allocate_two_limits(
    candidates: DataFrame, area_limit: Column | None = None
) -> DataFrame:
    """Maximise each portfolio's weighted restored area subject to its budget and its total ``area_limit``."""
    area_limit = col("budget") / USD_PER_CREW_KM2 if area_limit is None else area_limit
    zones = _assign_initial_bundles(
        candidates.where(is_budget_feasible()).select(
            "portfolio_id",
            "reef_id",
            "weight",
            "unit_cost",
            "max_area",
            "budget",
            area_limit.alias("area_limit"),
        )
    )
    priced_zones = _with_reduced_profit(zones)
    converged_dfs = []
    while not (
        improvable_portfolios := _find_improvable_portfolios(priced_zones)
    ).isEmpty():
        flagged_zones = written_table(
            salted_join(
                priced_zones, improvable_portfolios, BY_PORTFOLIO, "reef_id", "left"
            )
        )
        converged_dfs.append(
            flagged_zones.where(col("forgone").isNull()).drop("forgone")
        )
        rebundled_zones = flagged_zones.dropna(subset="forgone").withColumn(
            "bundle", xxhash64("bundle", col("profit") > 0)
        )
        priced_zones = _with_reduced_profit(rebundled_zones.select(zones.columns))
    area = col("fraction") * col("max_area")
    solved_zones = reduce(DataFrame.unionByName, converged_dfs, priced_zones)
    return solved_zones.select(
        "portfolio_id", "reef_id", area.alias("area"), "area_limit", "objective"
    )


def _with_reduced_profit(zones: DataFrame) -> DataFrame:
    """Add each zone's ``fraction`` and its reduced ``profit`` per square kilometre at the current shadow prices."""
    profit = col("weight") - col("money_price") * col("unit_cost") - col("crew_price")
    solved_zones = salted_join(
        zones, _solve_bundles(zones), ["portfolio_id", "bundle"], "reef_id"
    )
    return checkpoint(solved_zones.withColumn("profit", profit))


def _find_improvable_portfolios(priced_zones: DataFrame) -> DataFrame:
    """Return portfolios whose duality gap exceeds the tolerance, counting only bundles with mixed profit signs."""
    profit = col("profit")
    duality_gap = col("max_area") * (
        greatest(profit, lit(0.0)) - col("fraction") * profit
    )
    is_mixed = (F.min(profit) <= 0) & (F.max(profit) > 0)
    return (
        priced_zones.groupBy("portfolio_id", "objective", "bundle")
        .agg(when(is_mixed, F.sum(duality_gap)).alias("forgone"))
        .groupBy("portfolio_id", "objective")
        .agg(F.sum("forgone").alias("forgone"))
        .where(col("forgone") > _RELATIVE_GAP * col("objective"))
        .drop("objective")
    )


def _assign_initial_bundles(zones: DataFrame) -> DataFrame:
    def log_bin(name: str) -> Column:
        low = col(f"low_{name}")
        high = col(f"high_{name}")
        return zeroifnull(
            floor(GRID_BANDS * try_divide(log(col(name) / low), log(high / low)))
        )

    grid_cols = ("weight", "unit_cost")
    range_aggs = {
        f"{prefix}_{name}": (agg_fn, name)
        for name in grid_cols
        for prefix, agg_fn in (("low", F.min), ("high", F.max))
    }
    zones_with_stats = with_group_aggregates(
        zones, BY_PORTFOLIO, "reef_id", n_zones=(count, "*"), **range_aggs
    )
    bundle = when(col("n_zones") <= GRID_BANDS**2, xxhash64(*grid_cols)).otherwise(
        xxhash64(*map(log_bin, grid_cols))
    )
    return checkpoint(zones_with_stats.select(*zones.columns, bundle.alias("bundle")))


def _solve_bundles(zones: DataFrame) -> DataFrame:
    """Return the optimal fraction of each bundle, with its portfolio's shadow prices and objective."""

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            solutions = [
                _solve_bundle_fractions(
                    *np.reshape(row.amounts, (-1, 3)).T, row.budget, row.area_limit
                )
                for row in batch.itertuples()
            ]
            result_pdf = pd.DataFrame(
                solutions,
                columns=["fraction", "money_price", "crew_price", "objective"],
            )
            result_pdf = result_pdf.assign(
                portfolio_id=batch["portfolio_id"], bundle=batch["bundles"]
            )
            yield result_pdf.explode(["bundle", "fraction"])

    bundle_totals = array(
        *[
            F.sum(col("max_area") * per_km2)
            for per_km2 in (col("weight"), col("unit_cost"), 1)
        ]
    )
    return (
        zones.groupBy("portfolio_id", "budget", "area_limit", "bundle")
        .agg(bundle_totals.alias("amounts"))
        .groupBy("portfolio_id", "budget", "area_limit")
        .agg(sort_array(collect_list(struct("bundle", "amounts"))).alias("listed"))
        .withColumns(
            {"bundles": col("listed.bundle"), "amounts": flatten("listed.amounts")}
        )
        .drop("listed")
        .mapInPandas(solve_batches, _SOLUTION_SCHEMA)
    )


def _solve_bundle_fractions(
    value: np.ndarray,
    cost: np.ndarray,
    area: np.ndarray,
    budget: float,
    area_limit: float,
) -> tuple[np.ndarray, float, float, float]:
    """Return one portfolio's optimal bundle fractions, budget and crew shadow prices, and objective.

    Lagrangian relaxation of the area limit leaves a fractional knapsack problem, which is solved
    greedily. Each iteration sets the crew price so that a plan over the limit and a plan under it have
    the same relaxed objective, stopping when no other plan is better at that price. The convex
    combination of the two that meets the limit exactly is then optimal.
    """

    def solve_relaxation(crew_price: float) -> tuple[np.ndarray, float]:
        ratio = np.divide(
            value - crew_price * area, cost, out=np.zeros_like(value), where=cost > 0
        )
        order = np.argsort(-ratio, kind="stable")[: np.count_nonzero(ratio > 0)]
        fraction = np.zeros_like(value)
        fraction[order] = np.clip(
            (budget - np.cumsum(cost[order]) + cost[order]) / cost[order], 0, 1
        )
        return fraction, ratio[fraction < 1].max(initial=0.0)

    upper_plan, budget_price = solve_relaxation(0.0)
    if upper_plan @ area <= area_limit:
        return upper_plan, budget_price, 0.0, upper_plan @ value
    lower_plan = np.zeros_like(value)
    while True:
        delta = upper_plan - lower_plan
        crew_price = (delta @ value) / (delta @ area)
        plan, budget_price = solve_relaxation(crew_price)
        if (plan - upper_plan) @ (value - crew_price * area) <= 1e-12 * (
            upper_plan @ value
        ):
            optimal_plan = lower_plan + delta * (area_limit - lower_plan @ area) / (
                delta @ area
            )
            return (
                np.clip(optimal_plan, 0, 1),
                budget_price,
                crew_price,
                optimal_plan @ value,
            )
        upper_plan, lower_plan = (
            (plan, lower_plan) if plan @ area > area_limit else (upper_plan, plan)
        )
