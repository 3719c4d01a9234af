"""The planning job: allocate a single budget across all zones in the stored snapshot."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reefwright import defaults
from reefwright.jobs.scoring import read_snapshot, write_snapshot
from reefwright.plans.allocation import spend_one_budget
from reefwright.plans.candidates import (
    REJECTED_ZONES_SCHEMA,
    accepted,
    rejected,
    validate_snapshot,
)
from reefwright.plans.costing import (
    PLAN_LINE_SCHEMA,
    SUMMARY_SCHEMA,
    with_line_costs,
    aggregate_plan_totals,
    build_plan_summaries,
)
from reefwright.sources.scratch import checkpoint
from reefwright.sources.stored import StoredTable, replace_atomically


class InfeasiblePlan(ValueError):
    """Raised when no plan satisfies the budget constraint."""


class Plan(NamedTuple):
    """The DataFrames of a plan that has not been written yet."""

    lines: DataFrame
    rejected: DataFrame
    summary: DataFrame


class StoredPlan:
    """A plan's output directory: ``lines`` and ``rejected`` zones as Parquet, and ``summary`` as JSON."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = StoredTable(spark, path, PLAN_LINE_SCHEMA, part="lines")
        self.rejected = StoredTable(spark, path, REJECTED_ZONES_SCHEMA, part="rejected")
        self.summary = StoredTable(spark, path, SUMMARY_SCHEMA, "json", part="summary")

    def replace(self, plan: Plan) -> None:
        """Overwrite all three tables atomically. If any write fails, none is replaced."""
        replace_atomically(
            {
                self.lines: plan.lines,
                self.rejected: plan.rejected,
                self.summary: plan.summary,
            }
        )


def build_plan(
    snapshot: DataFrame, params: DataFrame, budget: int, as_of: datetime | None = None
) -> Plan:
    """Allocate a budget across a snapshot's zones. Raises ``InfeasiblePlan`` only for a negative budget."""
    if budget < 0:
        raise InfeasiblePlan(
            f"the plan for a budget of {budget} USD is {defaults.INFEASIBLE}"
        )
    validated = checkpoint(validate_snapshot(snapshot, params))
    lines = with_line_costs(spend_one_budget(accepted(validated), budget))
    summary = build_plan_summaries(
        aggregate_plan_totals(lines, by=[]).withColumn(
            "budget", lit(budget).cast("long")
        ),
        as_of,
    )
    return Plan(lines, rejected(validated), summary)


def plan_budget(
    snapshot_path: str,
    params: DataFrame,
    plan_path: str,
    budget: int = defaults.BUDGET,
    fallback: DataFrame | None = None,
    as_of: datetime | None = None,
) -> StoredPlan:
    """Build a plan from the stored snapshot, or from ``fallback`` if there is none, and overwrite the stored plan.

    If planning or writing fails, the stored plan is left unchanged.
    """
    stored_plan = StoredPlan(params.sparkSession, plan_path)
    stored_plan.replace(
        build_plan(
            read_snapshot(params.sparkSession, snapshot_path, fallback),
            params,
            budget,
            as_of,
        )
    )
    return stored_plan


def refresh_results(
    readings: DataFrame,
    params: DataFrame,
    snapshot_path: str,
    plan_path: str,
    budget: int = defaults.BUDGET,
) -> StoredPlan:
    """Rebuild the snapshot from ``readings``, then rebuild the plan and its summary from the new snapshot."""
    write_snapshot(readings, snapshot_path)
    return plan_budget(snapshot_path, params, plan_path, budget)
