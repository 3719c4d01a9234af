"""Plan comparisons over time. Each comparison computes all of its plans in one pass, keyed by period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from reefwright.functions.exact import exact_mean, fixed_point_mean
from reefwright.functions.thermal import risk_score
from reefwright.functions.utc import utc_month
from reefwright.ingest.messages import drop_missing_keys
from reefwright.plans.allocation import (
    with_funding_order,
    is_budget_feasible,
    allocate_in_order,
)
from reefwright.plans.candidates import plan_candidates
from reefwright.risk.daily import (
    aggregate_daily_totals,
    with_event_day,
    get_date_range,
    zone_day_window,
)
from reefwright.risk.snapshot import compute_zone_scores
from reefwright.sources.scratch import written_table

_SCORE_TOTAL_COLUMNS = ("score_units", "score_outsize", "n_readings")


def _allocate_per_period(
    period_col: str, scores: DataFrame, plannable_zones: DataFrame
) -> DataFrame:
    zones = plannable_zones.filter(is_budget_feasible()).select(
        "reef_id", "portfolio_id", "budget", "unit_cost", "max_area"
    )
    zones = written_table(zones)
    max_zone_count = (
        zones.groupBy("portfolio_id").count().agg(F.max("count")).first()[0]
    )
    return allocate_in_order(
        with_funding_order(
            plan_candidates(scores, zones),
            [period_col, "portfolio_id"],
            largest_plan=max_zone_count,
        )
    )


def compute_plan_changes(
    old_readings: DataFrame, new_readings: DataFrame, plannable_zones: DataFrame
) -> DataFrame:
    """Compare each zone's risk score and spend before and after adding the new readings to the old ones."""
    old_scores, new_scores = (
        drop_missing_keys(readings).select(
            "reef_id", risk_score().alias("score"), lit(is_old).alias("is_old")
        )
        for readings, is_old in ((old_readings, True), (new_readings, False))
    )
    scores = (
        old_scores.union(new_scores)
        .groupBy("reef_id")
        .agg(
            exact_mean(when(col("is_old"), col("score"))).alias("before"),
            exact_mean("score").alias("after"),
        )
        .unpivot("reef_id", ["before", "after"], "stage", "risk_score")
        .dropna()
    )

    def value_at_stage(stage: str, col_name: str) -> Column:
        return F.max(when(col("stage") == stage, col(col_name)))

    before = col("spend_before")
    after = col("spend_after")
    change = (
        when(before == after, "same")
        .when(before == 0, "funded")
        .when(after == 0, "dropped")
        .otherwise("resized")
    )
    return (
        _allocate_per_period("stage", scores, plannable_zones)
        .groupBy("reef_id", "portfolio_id")
        .agg(
            value_at_stage("before", "risk_score").alias("risk_before"),
            value_at_stage("after", "risk_score").alias("risk_after"),
            zeroifnull(value_at_stage("before", "spend")).alias("spend_before"),
            value_at_stage("after", "spend").alias("spend_after"),
        )
        .withColumn("change", change)
    )


def compute_cumulative_scores(readings: DataFrame) -> DataFrame:
    """Return each zone's cumulative mean score per ``day``, forward-filled from its first reading to the archive's end."""
    last_day = lit(get_date_range(readings)[1]).cast("date")
    cumulative_window = zone_day_window().rowsBetween(Window.unboundedPreceding, 0)
    score_intervals = aggregate_daily_totals(readings).select(
        "reef_id",
        "day",
        fixed_point_mean(
            *[
                F.sum(col_name).over(cumulative_window)
                for col_name in _SCORE_TOTAL_COLUMNS
            ]
        ).alias("risk_score"),
        coalesce(lead("day").over(zone_day_window()) - 1, last_day).alias(
            "stands_until"
        ),
    )
    return score_intervals.select(
        "reef_id", explode(sequence("day", "stands_until")).alias("day"), "risk_score"
    )


def replay_daily_plans(readings: DataFrame, plannable_zones: DataFrame) -> DataFrame:
    """Summarise each portfolio's point-in-time plan as of the end of each archived day."""
    return (
        _allocate_per_period(
            "day", compute_cumulative_scores(readings), plannable_zones
        )
        .groupBy("day", "portfolio_id")
        .agg(
            count("*").alias("n_candidates"),
            count_if(col("spend") > 0).alias("n_funded"),
            F.sum("spend").alias("total_spend"),
            F.sum(col("area") * col("risk_score")).alias("total_impact"),
            F.max(when(col("funding_rank") == 1, col("reef_id"))).alias("top_reef_id"),
        )
    )


def plan_backtest(readings: DataFrame, plannable_zones: DataFrame) -> DataFrame:
    """Compare each monthly plan's impact under its own and the next month's risk, and count zones that stay funded."""
    last_month = trunc(lit(get_date_range(readings)[1]).cast("date"), "month")
    plans = _allocate_per_period(
        "month",
        compute_zone_scores(
            with_event_day(readings), utc_month("event_time").alias("month")
        ),
        plannable_zones,
    )
    next_row = lead(struct("month", "risk_score", "spend")).over(
        Window.partitionBy("reef_id").orderBy("month")
    )
    is_funded = col("spend") > 0
    return (
        plans.withColumn(
            "next", when(next_row["month"] == add_months("month", 1), next_row)
        )
        .filter(col("month") < last_month)
        .groupBy("month", "portfolio_id")
        .agg(
            F.sum(col("area") * col("risk_score")).alias("planned_impact"),
            F.sum(col("area") * zeroifnull("next.risk_score")).alias("realised_impact"),
            count_if(is_funded).alias("n_funded"),
            count_if(is_funded & (col("next.spend") > 0)).alias("n_kept"),
        )
    )
