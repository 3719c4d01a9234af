"""Portfolio planning queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit

from reefwright.ingest.messages import decode_messages
from reefwright.plans import (
    allocation,
    candidates,
    costing,
    history,
    proposals,
    stored,
    two_limits,
    whole_zones,
)
from reefwright.risk.snapshot import zone_risk, compute_zone_scores
from reefwright.sources.scratch import new_scratch_path
from reefwright.sources.tables import Tables


def _load_plannable_zones(tables: Tables) -> DataFrame:
    return candidates.get_plannable_zones(
        tables["reef_zones"], tables["zone_params"], tables["portfolios"]
    )


def _load_candidates(tables: Tables, *extra_cols: str) -> DataFrame:
    """Load candidates from the archive. Optional columns are dropped unless requested, as plans checkpoint their input."""
    cols_to_drop = {"name", "min_area", "max_funds"}.difference(extra_cols)
    return candidates.plan_candidates(
        compute_zone_scores(tables["reef_readings"]),
        _load_plannable_zones(tables).drop(*cols_to_drop),
    )


def _load_validated_snapshot(tables: Tables) -> DataFrame:
    return candidates.validate_snapshot(
        zone_risk(tables["reef_readings"]), tables["zone_params"]
    )


def _build_plan_lines(tables: Tables, *extra_cols: str) -> DataFrame:
    return costing.with_line_costs(
        allocation.allocate_budget(_load_candidates(tables, *extra_cols))
    )


def plan_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's candidate zones with their risk score, weight, unit cost and maximum area."""
    return _load_candidates(Tables(spark, data_dir), "name").select(
        "portfolio_id",
        "reef_id",
        "name",
        "risk_score",
        "weight",
        "unit_cost",
        "max_area",
    )


def funding_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each portfolio's zones by weight-to-cost ratio, with the cumulative cost of all higher-ranked zones."""
    return allocation.with_funding_order(
        _load_candidates(Tables(spark, data_dir))
    ).select(
        "portfolio_id",
        "reef_id",
        "funding_rank",
        "weight",
        "unit_cost",
        "full_cost",
        "cost_before",
    )


def allocate_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each portfolio's budget across its zones to maximise the risk-weighted area."""
    plans = allocation.allocate_budget(_load_candidates(Tables(spark, data_dir)))
    return plans.select("portfolio_id", "reef_id", "status", "spend", "area")


def cost_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each portfolio's costed plan lines, ranked by impact, to Parquet and read them back."""
    return stored.write_plans(
        _build_plan_lines(Tables(spark, data_dir), "name"),
        new_scratch_path(spark, "plans"),
    )


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each portfolio's spend, impact, funded zones and status to JSON and read them back."""
    tables = Tables(spark, data_dir)
    return stored.write_summaries(
        _build_plan_lines(tables),
        tables["portfolios"],
        new_scratch_path(spark, "summaries"),
    )


def spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funded zones, with each one's share of its portfolio's budget and total spend."""
    return costing.compute_spend_share(
        _build_plan_lines(Tables(spark, data_dir), "name")
    ).select(
        "portfolio_id",
        "reef_id",
        "name",
        "area_restored",
        "cost_used",
        "budget_pct",
        "impact",
        "spend_pct",
    )


def unfunded_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones left unfunded by their portfolio's plan, with their risk scores."""
    lines = _build_plan_lines(Tables(spark, data_dir), "name")
    return costing.filter_unfunded_zones(lines).select(
        "portfolio_id", "reef_id", "name", "risk_score"
    )


def allocate_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each portfolio's budget in descending order of risk, up to each zone's funding cap."""
    plans = allocation.allocate_funds(
        _load_candidates(Tables(spark, data_dir), "max_funds")
    )
    return plans.select(
        "portfolio_id", "reef_id", "risk_score", "cap", "status", "funds"
    )


def allocate_with_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal allocation subject to committed minimum areas, or status 'Infeasible' if none exists."""
    plans = allocation.allocate_with_minimums(
        _load_candidates(Tables(spark, data_dir), "min_area")
    )
    return plans.select(
        "portfolio_id", "reef_id", "min_area", "status", "spend", "area"
    )


def pooled_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the combined budget of all portfolios as a single pool."""
    tables = Tables(spark, data_dir)
    plan = allocation.pooled_allocation(
        _load_candidates(tables), allocation.sum_budgets(tables["portfolios"])
    )
    return plan.select("reef_id", "portfolio_id", "funding_rank", "spend", "area")


def nested_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a central fund of half the combined budget, capping each portfolio at its own budget."""
    tables = Tables(spark, data_dir)
    central_budget = call_function(
        "div", allocation.sum_budgets(tables["portfolios"]), lit(2)
    )
    return allocation.allocate_nested_budgets(
        _load_candidates(tables), central_budget
    ).select("reef_id", "portfolio_id", "spend", "area")


def proportional_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each budget in proportion to risk, to avoid concentrating it in a single zone."""
    plans = allocation.proportional_funds(_load_candidates(Tables(spark, data_dir)))
    return plans.select("portfolio_id", "reef_id", "cap", "funds")


def allocate_two_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's optimal plan subject to both its budget and a crew capacity limit on total area."""
    return two_limits.allocate_two_limits(_load_candidates(Tables(spark, data_dir)))


def whole_zone_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the zones to restore in full within each budget, with no partial restoration allowed."""
    return whole_zones.select_whole_zones(_load_candidates(Tables(spark, data_dir)))


def rejected_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that fail the planning job's validation, with their rejection reason and risk score."""
    return candidates.rejected(_load_validated_snapshot(Tables(spark, data_dir)))


def constraint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's budget constraint and area caps as a sparse table, for audits and other solvers."""
    return proposals.build_constraint_table(_load_candidates(Tables(spark, data_dir)))


def audit_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each proposed plan against its portfolio's budget, candidate zones and area caps."""
    tables = Tables(spark, data_dir)
    return proposals.audit_plans(
        tables["plan_proposals"], _load_candidates(tables), tables["portfolios"]
    ).drop("objective")


def rank_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each portfolio's feasible proposals and compare them with the optimal plan."""
    tables = Tables(spark, data_dir)
    return proposals.rank_proposals(
        tables["plan_proposals"], _load_candidates(tables), tables["portfolios"]
    )


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how each zone's funding changes when the topic's readings are added to the archive's."""
    tables = Tables(spark, data_dir)
    return history.compute_plan_changes(
        tables["reef_readings"],
        decode_messages(tables.topic.read()),
        _load_plannable_zones(tables),
    )


def replay_daily_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each portfolio's point-in-time plan for every archived day, using only readings up to that day."""
    tables = Tables(spark, data_dir)
    return history.replay_daily_plans(
        tables["reef_readings"], _load_plannable_zones(tables)
    )


def plan_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month's plan against the next month's risk scores."""
    tables = Tables(spark, data_dir)
    return history.plan_backtest(tables["reef_readings"], _load_plannable_zones(tables))
