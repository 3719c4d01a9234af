"""Preparation of the planner's input: zones with a risk score, a unit cost and a budget.

A *candidates* DataFrame has the columns ``reef_id, name, risk_score, weight, unit_cost, max_area, full_cost,
value_per_usd`` and ``budget``, plus the grouping columns that identify each row's plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reefwright import defaults
from reefwright.functions.exact import to_fixed_point
from reefwright.functions.thermal import objective_weight
from reefwright.ingest.catalogue import join_zone_params, has_valid_params
from reefwright.operators.skew import salted_join
from reefwright.schemas import column_names

BY_PORTFOLIO = ("portfolio_id",)

REJECTED_ZONES_SCHEMA = "reef_id string, reason string, risk_score double, n_snapshot_rows bigint, unit_cost bigint, max_area bigint"


def with_default_budget(portfolios: DataFrame) -> DataFrame:
    """Fill null portfolio budgets with the default budget."""
    return portfolios.fillna({"budget": defaults.BUDGET})


def get_plannable_zones(
    zones: DataFrame, params: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Return the catalogue zones that have valid parameters and a known portfolio, with the portfolio's budget."""
    portfolio_zones = zones.select("reef_id", "name", "portfolio_id")
    with_budget = salted_join(
        portfolio_zones, with_default_budget(portfolios), BY_PORTFOLIO, "reef_id"
    )
    return join_zone_params(with_budget, params).filter(has_valid_params())


def with_value_metrics(
    zones: DataFrame, zero_risk_weight: float = defaults.ZERO_RISK_WEIGHT
) -> DataFrame:
    """Add ``weight``, ``full_cost`` and ``value_per_usd`` to zones that have a risk score and a unit cost.

    The ratio is a single division of fixed-point integers, so equal ratios produce identical doubles.
    """
    weight = objective_weight("risk_score", zero_risk_weight)
    return zones.withColumn("weight", weight).withColumns(
        {
            "full_cost": col("unit_cost") * col("max_area"),
            "value_per_usd": to_fixed_point("weight") / to_fixed_point("unit_cost"),
        }
    )


def plan_candidates(scores: DataFrame, plannable_zones: DataFrame) -> DataFrame:
    """Return each portfolio's candidates: its plannable zones that have a ``risk_score``."""
    return with_value_metrics(plannable_zones.join(scores, "reef_id"))


def validate_snapshot(snapshot: DataFrame, params: DataFrame) -> DataFrame:
    """Return one row per snapshot zone, with its parameters and a rejection ``reason`` (null if valid).

    A zone with multiple snapshot rows is rejected, because it would be funded once per row.
    """
    zones = snapshot.groupBy("reef_id").agg(
        count("*").alias("n_snapshot_rows"),
        F.min("name").alias("name"),
        F.max("avg_risk_score").alias("risk_score"),
    )
    reason = when(col("n_snapshot_rows") > 1, "several_identities").when(
        ~has_valid_params(), "bad_params"
    )
    return join_zone_params(
        zones, params.select("reef_id", "unit_cost", "max_area")
    ).withColumn("reason", reason)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the zones that passed snapshot validation, as candidates."""
    return with_value_metrics(
        validated.filter(col("reason").isNull()).drop("reason", "n_snapshot_rows")
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the zones that failed snapshot validation, each with the maximum risk score of its rows."""
    return validated.filter(col("reason").isNotNull()).select(
        column_names(REJECTED_ZONES_SCHEMA)
    )
