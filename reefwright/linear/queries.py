"""Linear programming queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from reefwright.linear import audit, solve, standard_form
from reefwright.sources.tables import Tables


def _load_problems_and_constraints(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables["lp_problems"], tables["lp_constraints"]


def audit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate solution satisfies its problem's constraints and bounds."""
    return audit.audit_points(
        Tables(spark, data_dir)["lp_points"],
        *_load_problems_and_constraints(spark, data_dir)
    )


def standardize_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid problem to standard form for use with an external solver."""
    return standard_form.standardize_problems(
        *_load_problems_and_constraints(spark, data_dir)
    )


def solve_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve every problem, with any number of sign-constrained or free variables."""
    return solve.solve_problems(*_load_problems_and_constraints(spark, data_dir))
