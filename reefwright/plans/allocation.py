"""Budget allocation across zones.

Maximising the weighted area under one budget and a cap per zone is a continuous knapsack problem.
Greedily funding zones by value per dollar until the budget is exhausted solves it exactly (Dantzig,
1957), so a plan needs only a distributed sort and a running sum. ``by`` lists the grouping columns
that identify a plan; if it is empty, all candidates share one budget.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    when,
)

from reefwright import defaults
from reefwright.functions.exact import ColumnOrName, as_column, to_fixed_point
from reefwright.operators.running import with_running_aggregates
from reefwright.operators.skew import with_group_aggregates
from reefwright.plans.candidates import BY_PORTFOLIO, with_default_budget

_BANDS_PER_DOUBLING = 64


def funding_sort_order() -> list[Column]:
    """Return the sort order for funding: highest value per dollar first, with ties broken by higher risk."""
    return [desc("value_per_usd"), desc("weight"), asc("reef_id")]


def with_funding_order(
    candidates: DataFrame,
    by: Sequence[str] = BY_PORTFOLIO,
    need: ColumnOrName = "full_cost",
    largest_plan: int | None = None,
) -> DataFrame:
    """Add ``funding_rank`` and ``cost_before``, the running sum of ``need`` over higher-ranked zones.

    ``largest_plan`` is an optional upper bound on the number of zones in one plan.
    """
    order = funding_sort_order()
    return with_running_aggregates(
        candidates,
        by,
        order,
        "funding_rank",
        {"cost_before": need},
        largest_group=largest_plan,
    )


def _granted_amount(need: ColumnOrName, budget: ColumnOrName) -> Column:
    """Return a zone's ``need``, capped at the budget remaining after higher-ranked zones are funded."""
    return greatest(
        least(as_column(need), as_column(budget) - col("cost_before")), lit(0)
    )


def plan_status(is_feasible: Column) -> Column:
    """Return 'Optimal' for a feasible plan and 'Infeasible' otherwise."""
    return when(is_feasible, defaults.OPTIMAL).otherwise(defaults.INFEASIBLE)


def is_budget_feasible() -> Column:
    """Return whether the budget is non-negative, so that at least the empty plan is feasible."""
    return col("budget") >= 0


def _with_spend(df: DataFrame, spend: Column, is_feasible: Column) -> DataFrame:
    allocated = df.withColumns(
        {"status": plan_status(is_feasible), "spend": when(is_feasible, spend)}
    )
    return allocated.withColumn("area", col("spend") / col("unit_cost"))


def allocate_in_order(ranked: DataFrame) -> DataFrame:
    """Add ``status``, ``spend`` and the unrounded ``area`` to candidates ranked by ``with_funding_order``."""
    return _with_spend(
        ranked, _granted_amount("full_cost", "budget"), is_budget_feasible()
    )


def allocate_budget(
    candidates: DataFrame, by: Sequence[str] = BY_PORTFOLIO
) -> DataFrame:
    """Return the allocation that maximises the weighted area. A negative budget is infeasible."""
    return allocate_in_order(with_funding_order(candidates, by))


def allocate_funds(
    candidates: DataFrame, by: Sequence[str] = BY_PORTFOLIO
) -> DataFrame:
    """Allocate funds instead of area, in descending order of risk and up to each zone's ``cap``."""
    capped = candidates.withColumn("cap", coalesce("max_funds", "full_cost")).filter(
        col("cap") >= 0
    )
    ranked = with_running_aggregates(
        capped, by, [desc("risk_score"), "reef_id"], sum_before={"cost_before": "cap"}
    )
    return ranked.withColumns(
        {
            "status": plan_status(is_budget_feasible()),
            "funds": when(is_budget_feasible(), _granted_amount("cap", "budget")),
        }
    )


def allocate_with_minimums(
    candidates: DataFrame, by: Sequence[str] = BY_PORTFOLIO
) -> DataFrame:
    """Fund each zone's committed ``min_area`` first, then allocate the remaining budget optimally.

    A plan is infeasible if its commitments exceed its budget or the area of one of its zones.
    """
    committed_cost = col("unit_cost") * col("min_area")
    extra_cost = col("full_cost") - committed_cost
    ranked = with_funding_order(
        candidates.withColumn("min_area", greatest("min_area", lit(0))), by, extra_cost
    )
    with_totals = with_group_aggregates(
        ranked,
        by,
        "reef_id",
        committed=(F.sum, committed_cost),
        least_extra=(F.min, extra_cost),
    )
    remaining_budget = col("budget") - col("committed")
    return _with_spend(
        with_totals,
        committed_cost + _granted_amount(extra_cost, remaining_budget),
        (col("least_extra") >= 0) & (remaining_budget >= 0),
    )


def sum_budgets(portfolios: DataFrame) -> Column:
    """Return the sum of all portfolio budgets as a scalar subquery, treating negative budgets as zero."""
    return (
        with_default_budget(portfolios).agg(F.sum(greatest("budget", lit(0)))).scalar()
    )


def pooled_allocation(candidates: DataFrame, fund: Column | int) -> DataFrame:
    """Allocate one shared fund across the candidates of all portfolios."""
    return allocate_in_order(
        with_funding_order(candidates, by=[]).withColumn("budget", lit(fund))
    )


def spend_one_budget(candidates: DataFrame, budget: int) -> DataFrame:
    """Allocate like ``pooled_allocation`` for materialised candidates, omitting ranks to avoid a global sort.

    Costs are summed per logarithmic band of ``value_per_usd``; a few thousand bands cover all possible ratios.
    Only the cutoff band, where the budget runs out, is sorted. Higher bands are fully funded and lower ones get zero.
    """
    band = floor(log2("value_per_usd") * _BANDS_PER_DOUBLING)
    band_totals = (
        candidates.groupBy(band)
        .agg(F.sum(col("full_cost").cast("decimal(28)")), count("*"))
        .collect()
    )
    cutoff_band = -math.inf
    n_cutoff_zones = 0
    remaining_budget = budget
    for band_id, cost, n_zones in sorted(band_totals, reverse=True):
        if cost > remaining_budget:
            cutoff_band, n_cutoff_zones = band_id, n_zones
            break
        remaining_budget -= int(cost)
    with_budget = candidates.withColumn("budget", lit(budget).cast("long"))
    full_or_zero_spend = when(band > cutoff_band, col("full_cost")).otherwise(0)
    non_cutoff_zones = _with_spend(
        with_budget.filter(band != cutoff_band),
        full_or_zero_spend,
        is_budget_feasible(),
    )
    cutoff_zones = with_funding_order(
        with_budget.filter(band == cutoff_band), by=[], largest_plan=n_cutoff_zones
    )
    return non_cutoff_zones.union(
        _with_spend(
            cutoff_zones,
            _granted_amount("full_cost", lit(remaining_budget)),
            is_budget_feasible(),
        ).select(non_cutoff_zones.columns)
    )


def allocate_nested_budgets(candidates: DataFrame, fund: Column | int) -> DataFrame:
    """Allocate one shared fund across all candidates, capping each portfolio at its own budget.

    The greedy order remains optimal under nested constraints. A zone's allocation from its portfolio alone
    is therefore an upper bound, and the fund is allocated against those capped amounts.
    """
    capped = with_funding_order(candidates).withColumn(
        "full_cost", _granted_amount("full_cost", "budget")
    )
    is_eligible = col("full_cost") > 0
    allocated = pooled_allocation(capped.filter(is_eligible), fund)
    return allocated.unionByName(
        _with_spend(capped.filter(~is_eligible), lit(0), lit(True))
    ).drop("funding_rank", "cost_before", "full_cost", "budget")


def proportional_funds(
    candidates: DataFrame, by: Sequence[str] = BY_PORTFOLIO
) -> DataFrame:
    """Allocate each budget in proportion to weight, redistributing any excess above a zone's cap (water-filling).

    Zones reach their caps in order of ``cap / weight``. For each zone, assuming that all earlier zones are
    capped gives a candidate level (funds per unit of weight) for the rest. A wrong assumption can only
    underestimate the level, so the true level is the maximum of the candidates.
    """
    zones = candidates.filter(is_budget_feasible()).withColumns(
        {"cap": col("full_cost"), "shares": to_fixed_point("weight")}
    )
    order = [desc(col("cap") / col("shares")), "reef_id"]
    # Zones are sorted in reverse fill order, so the running sums cover the zones still below their caps.
    with_running_sums = with_running_aggregates(
        zones, by, order, sum_before={"later_caps": "cap", "later_shares": "shares"}
    )
    with_totals = with_group_aggregates(
        with_running_sums, by, "reef_id", all_caps=(F.sum, "cap")
    )
    capped_total = col("all_caps") - col("later_caps") - col("cap")
    candidate_level = (col("budget") - capped_total) / (
        col("later_shares") + col("shares")
    )
    with_level = with_group_aggregates(
        with_totals, by, "reef_id", level=(F.max, candidate_level)
    )
    capped_share = least("cap", col("level") * col("shares"))
    funds = when(col("budget") >= col("all_caps"), col("cap")).otherwise(capped_share)
    return with_level.select(*candidates.columns, "cap", funds.alias("funds"))
