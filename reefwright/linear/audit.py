"""Check candidate points against the constraints of their linear programs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    size,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from reefwright.linear.problems import (
    AT_LEAST,
    AT_MOST,
    NON_NEGATIVE,
    NON_POSITIVE,
    TOLERANCE,
    VALID,
    dot,
    has_null,
    with_shape,
)
from reefwright.operators.skew import salted_join, tiled_join

CONSTRAINTS_PER_BLOCK = 256

# Number of points and number of constraint blocks of one problem that are joined in a single task.
TILE_SHAPE = (2048, 8)


def audit_points(
    points: DataFrame, problems: DataFrame, constraints: DataFrame
) -> DataFrame:
    """Count each point's constraint violations and check its bounds; null if the point or its problem is malformed.

    Constraints are grouped into blocks of bounded size and the join yields one row per point and block,
    so a problem with many points and many constraints is parallelized along both dimensions.
    """
    blocks = constraints.groupBy(
        "problem_id", floor(col("row_no") / CONSTRAINTS_PER_BLOCK).alias("block")
    ).agg(collect_set(struct("row_no", "coefs", "sense", "rhs")).alias("rules"))
    violations = (
        tiled_join(points, blocks, ["problem_id"], ("point_id", "block"), TILE_SHAPE)
        .groupBy("point_id")
        .agg(F.sum(size(F.filter("rules", _is_violated))).alias("n_broken"))
    )
    valid_problems = (
        with_shape(problems, constraints)
        .filter(col("shape") == VALID)
        .select("problem_id", "n_vars", "bounds")
    )
    is_valid_point = (size("coords") == col("n_vars")) & ~has_null("coords")
    in_bounds = ~array_contains(
        zip_with("coords", coalesce("bounds", array()), _is_out_of_bounds), True
    )
    n_violations = when(col("in_bounds").isNotNull(), zeroifnull("n_broken"))
    return (
        salted_join(points, valid_problems, ["problem_id"], "point_id", "left")
        .select(
            "point_id", "problem_id", when(is_valid_point, in_bounds).alias("in_bounds")
        )
        .join(violations, "point_id", "left")
        .select(
            "point_id",
            "problem_id",
            n_violations.alias("n_violations"),
            (n_violations == 0).alias("feasible"),
            "in_bounds",
        )
    )


def _is_violated(rule: Column) -> Column:
    residual = dot(rule["coefs"], "coords") - rule["rhs"]
    sense = rule["sense"]
    return (
        when(sense == AT_MOST, residual)
        .when(sense == AT_LEAST, -residual)
        .otherwise(F.abs(residual))
        > TOLERANCE
    )


def _is_out_of_bounds(value: Column, bound: Column) -> Column:
    bound = coalesce(bound, lit(NON_NEGATIVE))
    return ((bound == NON_NEGATIVE) & (value < -TOLERANCE)) | (
        (bound == NON_POSITIVE) & (value > TOLERANCE)
    )
