"""Conversion of allocations into rounded plan lines and summaries for reporting."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when, zeroifnull

from reefwright.functions.exact import (
    ColumnOrName,
    divide_half_even,
    exact_sum,
    from_fixed_point,
    to_fixed_point,
)
from reefwright.operators.running import with_running_aggregates
from reefwright.operators.skew import with_group_aggregates
from reefwright.plans.allocation import is_budget_feasible, plan_status
from reefwright.plans.candidates import BY_PORTFOLIO

PLAN_LINE_SCHEMA = (
    "reef_id string, name string, area_restored double, cost_used double, "
    "risk_score double, impact double, budget_pct double"
)
SUMMARY_SCHEMA = (
    "timestamp string, budget bigint, total_cost double, budget_used_pct double, "
    "total_impact double, status string, n_zones bigint"
)


def _percentage(amount_col: str, of: ColumnOrName) -> Column:
    """Return an amount as a percentage of ``of``, rounded half-even to one decimal place, or 0 if ``of`` is zero."""
    return from_fixed_point(
        zeroifnull(
            divide_half_even(
                1000 * to_fixed_point(amount_col, 2), to_fixed_point(of, 2)
            )
        ),
        1,
    )


def with_line_costs(allocation: DataFrame) -> DataFrame:
    """Return the rows of feasible plans with ``area_restored, cost_used, impact`` and ``budget_pct`` added.

    The area is rounded to 0.01 km^2 before its cost is computed, so a plan can slightly exceed its
    budget. Impact uses the actual risk score, not the objective weight.
    """
    area_hundredths = col("area_hundredths")
    return (
        allocation.filter(col("spend").isNotNull())
        .withColumn(
            "area_hundredths",
            divide_half_even(to_fixed_point("spend", 2), col("unit_cost")),
        )
        .withColumns(
            {
                "area_restored": from_fixed_point(area_hundredths, 2),
                "cost_used": from_fixed_point(area_hundredths * col("unit_cost"), 2),
                "impact": from_fixed_point(
                    divide_half_even(
                        area_hundredths * to_fixed_point("risk_score"), 100
                    )
                ),
            }
        )
        .withColumn("budget_pct", _percentage("cost_used", of="budget"))
        .drop("area_hundredths")
    )


def is_funded() -> Column:
    """Return whether a plan line restores any area after rounding."""
    return col("area_restored") > 0


def rank_by_impact(
    plan_lines: DataFrame, by: Sequence[str] = BY_PORTFOLIO
) -> DataFrame:
    """Add ``impact_rank``, each line's rank within its plan by descending impact."""
    return with_running_aggregates(
        plan_lines, by, [desc("impact"), "reef_id"], rank="impact_rank"
    )


def compute_spend_share(
    plan_lines: DataFrame, by: Sequence[str] = BY_PORTFOLIO
) -> DataFrame:
    """Return the funded lines with ``spend_pct``, each line's percentage of its plan's actual spend."""
    funded_lines = with_group_aggregates(
        plan_lines.filter(is_funded()),
        by,
        "reef_id",
        cents=(F.sum, to_fixed_point("cost_used", 2)),
    )
    return funded_lines.withColumn(
        "spend_pct", _percentage("cost_used", of=from_fixed_point("cents", 2))
    ).drop("cents")


def filter_unfunded_zones(plan_lines: DataFrame) -> DataFrame:
    """Return the plan lines that restore no area after rounding."""
    return plan_lines.filter(~is_funded())


def aggregate_plan_totals(
    plan_lines: DataFrame, by: Sequence[str] = BY_PORTFOLIO
) -> DataFrame:
    """Sum the rounded cost and impact of each plan's lines and count its funded zones."""
    return plan_lines.groupBy(*by).agg(
        exact_sum("cost_used", 2).alias("total_cost"),
        exact_sum("impact").alias("total_impact"),
        count_if(is_funded()).alias("n_zones"),
    )


def build_plan_summaries(totals: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build plan summaries from totals that include a ``budget`` column.

    Null totals mean that nothing was funded and are reported as zero. Infeasible plans have null metrics.
    """
    metrics = {
        "total_cost": zeroifnull("total_cost"),
        "budget_used_pct": _percentage("total_cost", of="budget"),
        "total_impact": zeroifnull("total_impact"),
        "n_zones": zeroifnull("n_zones"),
    }
    return totals.withColumns(
        {
            **{
                name: when(is_budget_feasible(), value)
                for name, value in metrics.items()
            },
            "status": plan_status(is_budget_feasible()),
            "timestamp": lit((as_of or datetime.now(timezone.utc)).isoformat()),
        }
    )
