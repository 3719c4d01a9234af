"""Tables and summary metrics for the status dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    row_number,
    when,
)

from reefwright import schemas
from reefwright.functions.exact import from_fixed_point, to_fixed_point
from reefwright.functions.thermal import (
    is_at_risk,
    exceeds_bleaching_threshold,
    risk_label,
    short_name,
)
from reefwright.functions.utc import utc_month
from reefwright.operators.running import with_running_aggregates
from reefwright.risk.snapshot import compute_zone_scores


def _risk_sort_order() -> list[Column]:
    return [desc("avg_risk_score"), *map(asc_nulls_last, schemas.ZONE_IDENTITY_COLUMNS)]


def build_status_report(snapshot: DataFrame) -> DataFrame:
    """Return every snapshot row with its label, threshold flags and ``risk_rank`` (1 is the highest risk)."""
    ranked = with_running_aggregates(
        snapshot, by=[], order=_risk_sort_order(), rank="risk_rank"
    )
    return ranked.select(
        "risk_rank",
        "reef_id",
        "name",
        short_name("name").alias("short_name"),
        "avg_sst",
        "avg_risk_score",
        "avg_bleaching_risk",
        risk_label("avg_risk_score").alias("status"),
        is_at_risk("avg_risk_score").alias("at_risk"),
        exceeds_bleaching_threshold("avg_sst").alias("above_bleaching"),
    )


def rank_zones(snapshot: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` snapshot rows by risk. Each task keeps only its local top ``k``."""
    sort_order = _risk_sort_order()
    rank = row_number().over(Window.orderBy(*sort_order)).cast("long")
    return (
        snapshot.orderBy(*sort_order)
        .limit(k)
        .select(rank.alias("risk_rank"), *snapshot.columns)
    )


def risk_overview(snapshot: DataFrame) -> DataFrame:
    """Return one row of summary metrics, weighting snapshot rows equally regardless of reading count."""
    return snapshot.agg(
        count("*").alias("n_zones"),
        from_fixed_point(avg(to_fixed_point("avg_sst"))).alias("mean_sst"),
        count_if(is_at_risk("avg_risk_score")).alias("n_at_risk"),
        F.max("avg_risk_score").alias("max_risk_score"),
    )


def portfolio_risk_rollup(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly zone risk by portfolio and month, with subtotals for each and a grand total.

    Rolling up months within each zone first leaves one row per zone in every group, so zones can be
    counted without a distinct aggregate.
    """
    monthly_scores = compute_zone_scores(
        readings.dropna(subset="event_time"), utc_month("event_time").alias("month")
    )
    zone_keys = ["portfolio_id", "reef_id"]
    zone_rollup = (
        monthly_scores.join(zones.select(zone_keys).dropna(), "reef_id")
        .groupingSets([[*zone_keys, "month"], zone_keys], *zone_keys, "month")
        .agg(
            count("*").alias("n_months"),
            F.sum(to_fixed_point("risk_score")).alias("risk_units"),
            F.max("risk_score").alias("max_risk"),
        )
    )
    has_portfolio = col("portfolio_id").isNotNull()
    has_month = col("month").isNotNull()
    level = (
        when(has_portfolio & has_month, "portfolio_month")
        .when(has_portfolio, "portfolio")
        .when(has_month, "month")
        .otherwise("all")
    )
    return (
        zone_rollup.groupingSets(
            [["portfolio_id", "month"], ["month"]], "portfolio_id", "month"
        )
        .agg(
            count("*").alias("n_zones"),
            count_if(is_at_risk("max_risk")).alias("n_at_risk"),
            from_fixed_point(F.sum("risk_units") / F.sum("n_months")).alias(
                "mean_risk"
            ),
            F.max("max_risk").alias("max_risk"),
        )
        .select(level.alias("level"), "*")
    )
