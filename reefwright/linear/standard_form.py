"""Convert linear programs to standard form: minimisation, equality constraints and non-negative right-hand sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    transform,
    when,
    zip_with,
)

from reefwright.linear.problems import (
    AT_LEAST,
    AT_MOST,
    FREE,
    NON_NEGATIVE,
    NON_POSITIVE,
    VALID,
    with_shape,
)
from reefwright.operators.running import with_running_aggregates
from reefwright.operators.skew import salted_join
from reefwright.sources.scratch import checkpoint, written_table


def standardize_problems(problems: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return each valid problem's constraints and objective in standard form, over non-negative variables.

    The objective row has a null ``row_no``. An inequality's slack variable is stored outside ``coefs`` so that
    the table does not grow quadratically with the number of constraints in a problem. ``slack_no`` is its
    one-based index within the problem, and ``slack_coef`` is its coefficient.
    """
    distinct_constraints = checkpoint(constraints.distinct())
    bounds = coalesce("bounds", array_repeat(lit(NON_NEGATIVE), "n_vars"))
    valid_problems = written_table(
        with_shape(problems, distinct_constraints)
        .filter(col("shape") == VALID)
        .withColumn("bounds", bounds)
    )

    sign = when(col("rhs") < 0, -1.0).otherwise(1.0)
    equalities = salted_join(
        distinct_constraints,
        valid_problems.select("problem_id", "bounds"),
        ["problem_id"],
        "row_no",
    ).select(
        "problem_id",
        "row_no",
        _to_non_negative_variables("coefs", sign),
        when(col("sense") == AT_MOST, sign)
        .when(col("sense") == AT_LEAST, -sign)
        .alias("slack_coef"),
        F.abs("rhs").alias("rhs"),
    )
    has_slack = col("slack_coef").isNotNull()
    with_slack_counts = with_running_aggregates(
        equalities,
        ["problem_id"],
        ["row_no"],
        sum_before={"earlier": has_slack.cast("int")},
    )
    slack_no = when(has_slack, col("earlier") + 1).cast("int").alias("slack_no")
    objective_sign = when(col("is_max"), -1.0).otherwise(1.0)
    objectives = valid_problems.select(
        "problem_id", _to_non_negative_variables("objective", objective_sign)
    )
    return with_slack_counts.select(
        "problem_id", "row_no", "coefs", slack_no, "slack_coef", "rhs"
    ).unionByName(objectives, allowMissingColumns=True)


def _to_non_negative_variables(coefs_col: str, sign: Column) -> Column:
    """Rewrite coefficients over non-negative variables and multiply them by ``sign``.

    A non-positive variable is negated. A free variable is split into ``x+ - x-``, with ``x-`` appended at the end.
    """
    base_coefs = zip_with(
        coefs_col,
        "bounds",
        lambda coef, bound: when(bound == NON_POSITIVE, -coef).otherwise(coef),
    )
    split_coefs = array_compact(
        zip_with(coefs_col, "bounds", lambda coef, bound: when(bound == FREE, -coef))
    )
    return transform(
        concat(base_coefs, split_coefs), lambda coef: sign * coef + 0.0
    ).alias("coefs")
