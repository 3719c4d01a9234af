"""Export the planning constraints as a table, and validate and rank proposed plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from reefwright.functions.exact import from_fixed_point, to_fixed_point
from reefwright.operators.running import with_running_aggregates
from reefwright.operators.skew import salted_join
from reefwright.plans.allocation import allocate_budget, is_budget_feasible
from reefwright.plans.candidates import BY_PORTFOLIO, with_default_budget
from reefwright.sources.scratch import checkpoint

_PROPOSAL_KEYS = ("proposal_id", "portfolio_id")


def build_constraint_table(candidates: DataFrame) -> DataFrame:
    """Return each portfolio's linear constraints on zone areas in sparse form, with one row per non-zero term."""
    constraints = [
        (lit("budget"), col("unit_cost"), col("budget")),
        (concat(lit("cap:"), "reef_id"), lit(1), col("max_area")),
    ]
    terms = [
        struct(
            rule_id.alias("rule_id"),
            coef.cast("double").alias("coef"),
            rhs.cast("double").alias("rhs"),
        )
        for rule_id, coef, rhs in constraints
    ]
    return candidates.select("portfolio_id", "reef_id", inline(array(*terms))).select(
        "portfolio_id", "rule_id", "reef_id", "coef", lit("<=").alias("sense"), "rhs"
    )


def audit_plans(
    proposals: DataFrame, candidates: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Compute each proposal's total cost, ``objective`` and number of constraint violations.

    Exceeding the budget counts as one violation, as does each zone whose area is negative, above
    its cap, or non-zero when the zone is not one of the portfolio's candidates.
    """
    area_hundredths = col("hundredths")
    areas = proposals.groupBy(*_PROPOSAL_KEYS, "reef_id").agg(
        F.sum(to_fixed_point("area", 2)).alias("hundredths")
    )
    zone_params = candidates.select(
        "portfolio_id", "reef_id", "unit_cost", "max_area", "weight"
    )
    is_out_of_range = col("reef_id").isNotNull() & ~area_hundredths.between(
        0, to_fixed_point(zeroifnull("max_area"), 2)
    )
    totals = (
        salted_join(
            checkpoint(areas),
            zone_params,
            ["portfolio_id", "reef_id"],
            "proposal_id",
            "left",
        )
        .groupBy(*_PROPOSAL_KEYS)
        .agg(
            from_fixed_point(
                zeroifnull(F.sum(area_hundredths * col("unit_cost"))), 2
            ).alias("total_cost"),
            from_fixed_point(
                zeroifnull(F.sum(area_hundredths * to_fixed_point("weight"))), 6
            ).alias("objective"),
            count_if(is_out_of_range).alias("n_bad_zones"),
        )
    )
    n_violations = col("n_bad_zones") + (col("total_cost") > col("budget")).cast("long")
    return salted_join(
        checkpoint(totals), with_default_budget(portfolios), BY_PORTFOLIO, "proposal_id"
    ).select(
        *_PROPOSAL_KEYS,
        "total_cost",
        "objective",
        n_violations.alias("n_violations"),
        (n_violations == 0).alias("feasible"),
    )


def rank_proposals(
    proposals: DataFrame, candidates: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Rank each portfolio's feasible proposals by descending objective, with each one's ratio to the optimum."""
    optimal_plans = allocate_budget(candidates.filter(is_budget_feasible()))
    best_objectives = optimal_plans.groupBy(*BY_PORTFOLIO).agg(
        F.sum(col("weight") * col("area")).alias("best_objective")
    )
    feasible_proposals = checkpoint(
        audit_plans(proposals, optimal_plans, portfolios)
        .filter("feasible")
        .select(*_PROPOSAL_KEYS, "objective")
    )
    joined = salted_join(
        feasible_proposals, best_objectives, BY_PORTFOLIO, "proposal_id", "left"
    )
    return with_running_aggregates(
        joined, BY_PORTFOLIO, [desc("objective"), "proposal_id"], rank="proposal_rank"
    ).select(
        *_PROPOSAL_KEYS,
        "objective",
        zeroifnull("best_objective").alias("best_objective"),
        try_divide("objective", "best_objective").alias("efficiency"),
        "proposal_rank",
    )
