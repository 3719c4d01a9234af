"""All-or-nothing zone selection: a 0/1 knapsack per portfolio, solved to within 1% by default.

The approximation scheme follows Ibarra and Kim (1975). Relative to a lower bound on the optimum, most
zones of a large portfolio are *small*. Selecting those greedily by value-to-cost ratio adds negligible
error, so Spark merges consecutive ones into knapsack items called *lots*. Each *large* zone is its own
lot, but within a class of nearly equal value only the cheapest zones that jointly fit the budget are
needed. The number of lots per portfolio is therefore bounded by the tolerance rather than by the
portfolio's size, and only the lots are passed to the solver in a single task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from reefwright.functions.exact import from_fixed_point, to_fixed_point
from reefwright.operators.running import with_running_aggregates
from reefwright.operators.shipping import register_pickle_by_value
from reefwright.operators.skew import salted_join, with_group_aggregates
from reefwright.plans.allocation import with_funding_order, is_budget_feasible
from reefwright.plans.candidates import BY_PORTFOLIO
from reefwright.sources.scratch import checkpoint

register_pickle_by_value(__name__)


def select_whole_zones(candidates: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Select zones within each budget whose total value is within a relative ``tolerance`` of the optimum.

    The selection is maximal: no unselected zone fits the remaining budget. The tolerance is split into
    five equal parts: two for merging small zones, one for bucketing large ones, and two for the solver.
    """
    epsilon = tolerance / 5
    fits_budget = col("full_cost").between(1, col("budget"))
    zones = candidates.where(is_budget_feasible()).withColumn(
        "full_value", from_fixed_point(to_fixed_point("weight") * col("max_area"))
    )
    ranked_zones = with_funding_order(zones, need=when(fits_budget, col("full_cost")))
    greedy_value = when(
        col("cost_before") + col("full_cost") <= col("budget"), col("full_value")
    )
    eligible_zones = with_group_aggregates(
        ranked_zones.where(fits_budget),
        BY_PORTFOLIO,
        "reef_id",
        greedy=(F.sum, greedy_value),
        best_single=(F.max, "full_value"),
    ).withColumn("lot_value", epsilon * greatest("greedy", "best_single"))
    zones_with_lots = checkpoint(_assign_lots(eligible_zones, epsilon))
    solved_zones = salted_join(
        zones_with_lots, _select_lots(zones_with_lots, epsilon), BY_PORTFOLIO, "reef_id"
    )
    selection = _fill_remaining_budget(
        solved_zones.withColumn(
            "chosen", array_contains("chosen", col("lot")).eqNullSafe(True)
        )
    )
    return ranked_zones.join(selection, "reef_id", "left").select(
        "portfolio_id",
        "reef_id",
        "full_cost",
        "full_value",
        coalesce("selected", lit(False)).alias("selected"),
    )


def _assign_lots(eligible_zones: DataFrame, epsilon: float) -> DataFrame:
    """Add ``lot``, which is null once the cumulative cost within the zone's value class exceeds the budget."""
    scaled_value = col("full_value") / col("lot_value")
    is_small = col("value_class") == 0
    bucketed_zones = eligible_zones.withColumn(
        "value_class", greatest(ceil(log(scaled_value) / math.log1p(epsilon)), lit(0))
    )
    running_totals = with_running_aggregates(
        bucketed_zones,
        by=["portfolio_id", "value_class"],
        order=[when(is_small, 0).otherwise(col("full_cost")), "funding_rank"],
        sum_before={"class_cost": "full_cost", "class_size": scaled_value},
    )
    lot = when(is_small, -floor("class_size")).otherwise(col("funding_rank"))
    is_affordable = col("class_cost") + col("full_cost") <= col("budget")
    return running_totals.select(
        "portfolio_id",
        "reef_id",
        "budget",
        "full_cost",
        "full_value",
        when(is_affordable, lot).alias("lot"),
    )


def _select_lots(zones_with_lots: DataFrame, epsilon: float) -> DataFrame:
    """Solve each portfolio's knapsack, returning its ``chosen`` lots and its remaining budget as ``left``."""

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            solutions = []
            for row in batch.itertuples():
                selected_idx = solve_knapsack(row.value, row.cost, row.budget, epsilon)
                solutions.append(
                    (
                        row.portfolio_id,
                        row.lot[selected_idx],
                        row.budget - row.cost[selected_idx].sum(),
                    )
                )
            yield pd.DataFrame(solutions, columns=["portfolio_id", "chosen", "left"])

    return (
        zones_with_lots.dropna(subset="lot")
        .groupBy("portfolio_id", "budget", "lot")
        .agg(
            F.sum(to_fixed_point("full_value")).alias("value"),
            F.sum("full_cost").alias("cost"),
        )
        .groupBy("portfolio_id", "budget")
        .agg(sort_array(collect_list(struct("lot", "value", "cost"))).alias("lots"))
        .select("portfolio_id", "budget", "lots.lot", "lots.value", "lots.cost")
        .mapInPandas(
            solve_batches, "portfolio_id bigint, chosen array<bigint>, left bigint"
        )
    )


def _fill_remaining_budget(solved_zones: DataFrame) -> DataFrame:
    """Add unselected zones in ascending cost order. Once one exceeds the remaining budget, so do all later ones."""
    extra_cost = when(~col("chosen"), col("full_cost"))
    eligible_zones = solved_zones.where(
        col("chosen") | (col("full_cost") <= col("left"))
    )
    running_totals = with_running_aggregates(
        eligible_zones,
        BY_PORTFOLIO,
        ["full_cost", "reef_id"],
        sum_before={"cheaper": extra_cost},
    )
    return running_totals.select(
        "reef_id",
        (col("chosen") | (col("cheaper") + extra_cost <= col("left"))).alias(
            "selected"
        ),
    )


def solve_knapsack(
    value: np.ndarray, cost: np.ndarray, budget: int, slack: float
) -> np.ndarray:
    """Return the item indices of a 0/1 knapsack solution with a relative error of at most 2 * slack.

    Each item must fit the budget on its own. Dynamic programming processes items in descending
    value-to-cost order. A state is kept only if it is the cheapest for its scaled value and its
    fractional upper bound, discounted by ``slack``, exceeds the best solution found so far.
    """
    order = np.argsort(-value / cost, kind="stable")
    value, cost = value[order], cost[order]
    cum_value = np.append(0, np.cumsum(value))
    cum_cost = np.append(0, np.cumsum(cost))
    max_items = np.searchsorted(np.cumsum(np.sort(cost)), budget, side="right")
    scale_factor = slack * np.interp(budget, cum_cost, cum_value) / (2 * max_items)

    # One entry per state (partial solution): its value, scaled value, cost, and bitmask of selected items.
    state_value, state_scaled, state_cost, state_mask = (
        np.zeros(1, dtype) for dtype in (float, float, np.int64, object)
    )
    best_value, best_mask = -1.0, 0
    for item in range(len(value)):
        cum_cost_limit = cum_cost[item] + np.minimum(budget - state_cost, cum_cost[-1])
        break_idx = np.searchsorted(cum_cost, cum_cost_limit, side="right") - 1
        greedy_value = state_value + cum_value[break_idx] - cum_value[item]
        best_idx = greedy_value.argmax()
        if greedy_value[best_idx] > best_value:
            best_value, best_mask = greedy_value[best_idx], state_mask[best_idx] | (
                (1 << int(break_idx[best_idx])) - (1 << item)
            )
        can_improve = (
            state_value
            + np.interp(cum_cost_limit, cum_cost, cum_value)
            - cum_value[item]
        ) * (1 - slack) > best_value
        if not can_improve.any():
            break
        can_extend = can_improve & (cost[item] <= budget - state_cost)
        state_value = np.append(
            state_value[can_improve], state_value[can_extend] + value[item]
        )
        state_cost = np.append(
            state_cost[can_improve], state_cost[can_extend] + cost[item]
        )
        state_mask = np.append(
            state_mask[can_improve], state_mask[can_extend] | (1 << item)
        )
        state_scaled = np.append(
            state_scaled[can_improve],
            state_scaled[can_extend] + value[item] // scale_factor,
        )
        cost_order = np.lexsort((-state_scaled, state_cost))
        pareto_idx = cost_order[
            np.diff(np.maximum.accumulate(state_scaled[cost_order]), prepend=-1) > 0
        ]
        state_value = state_value[pareto_idx]
        state_cost = state_cost[pareto_idx]
        state_mask = state_mask[pareto_idx]
        state_scaled = state_scaled[pareto_idx]
    return order[[item for item in range(len(value)) if best_mask >> item & 1]]
