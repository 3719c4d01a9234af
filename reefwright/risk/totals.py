"""Exact, mergeable totals of readings. Partial totals can be combined and used to derive overall means."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from reefwright import defaults
from reefwright.functions.exact import fixed_point_mean, fixed_point_sums
from reefwright.functions.thermal import exceeds_bleaching_threshold, risk_score
from reefwright.schemas import column_names

TOTALS_SCHEMA = (
    "n_readings bigint, n_above bigint, n_sst bigint, max_sst double, n_bleaching bigint, sst_units bigint, "
    "sst_outsize double, bleaching_units bigint, bleaching_outsize double, score_units bigint, score_outsize double"
)


def reading_total_aggs(threshold: float = defaults.BLEACHING_SST) -> list[Column]:
    """Return aggregate expressions for reading totals; ``n_above`` counts temperatures above ``threshold``."""
    measures = {
        "sst": "sst_celsius",
        "bleaching": "bleaching_risk",
        "score": risk_score(),
    }
    return [
        count("*").alias("n_readings"),
        count_if(exceeds_bleaching_threshold("sst_celsius", threshold)).alias(
            "n_above"
        ),
        count("sst_celsius").alias("n_sst"),
        F.max("sst_celsius").alias("max_sst"),
        count("bleaching_risk").alias("n_bleaching"),
        *[
            total.alias(f"{name}_{suffix}")
            for name, value in measures.items()
            for suffix, total in zip(("units", "outsize"), fixed_point_sums(value))
        ],
    ]


def merge_total_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial totals."""
    return [
        (F.max if name == "max_sst" else F.sum)(name).alias(name)
        for name in column_names(TOTALS_SCHEMA)
    ]


def with_means(totals: DataFrame) -> DataFrame:
    """Add the mean SST, bleaching risk and risk score, rounded half-up to four decimal places."""
    return totals.withColumns(
        {
            "avg_sst": fixed_point_mean("sst_units", "sst_outsize", "n_sst"),
            "avg_bleaching_risk": fixed_point_mean(
                "bleaching_units", "bleaching_outsize", "n_bleaching"
            ),
            "avg_risk_score": fixed_point_mean(
                "score_units", "score_outsize", "n_readings"
            ),
        }
    )
