"""Persist the plans of all portfolios: plan lines as Parquet, summaries as JSON."""

from datetime import datetime

from pyspark.sql import DataFrame

from reefwright.plans.candidates import with_default_budget
from reefwright.plans.costing import (
    PLAN_LINE_SCHEMA,
    SUMMARY_SCHEMA,
    aggregate_plan_totals,
    rank_by_impact,
    build_plan_summaries,
)
from reefwright.schemas import column_names
from reefwright.sources.stored import StoredTable

PORTFOLIO_PLANS_SCHEMA = f"portfolio_id bigint, {PLAN_LINE_SCHEMA}, impact_rank bigint"
PORTFOLIO_SUMMARIES_SCHEMA = f"portfolio_id bigint, {SUMMARY_SCHEMA}"


def write_plans(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the plan lines, ranked by impact, and read it back."""
    table = StoredTable(lines.sparkSession, path, PORTFOLIO_PLANS_SCHEMA)
    table.replace(
        rank_by_impact(lines.select("portfolio_id", *column_names(PLAN_LINE_SCHEMA)))
    )
    return table.read()


def write_summaries(
    lines: DataFrame, portfolios: DataFrame, path: str, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with one summary per portfolio, even if it has no lines, and read it back."""
    table = StoredTable(lines.sparkSession, path, PORTFOLIO_SUMMARIES_SCHEMA, "json")
    table.replace(
        build_plan_summaries(
            with_default_budget(portfolios).join(
                aggregate_plan_totals(lines), "portfolio_id", "left"
            ),
            as_of,
        )
    )
    return table.read()
