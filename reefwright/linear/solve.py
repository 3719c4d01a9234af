"""Solve a table of general linear programs, each with any number of constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    greatest,
    lit,
    pandas_udf,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from reefwright import defaults
from reefwright.functions.exact import snap_to_zero
from reefwright.linear import simplex
from reefwright.linear.problems import (
    FREE,
    NON_POSITIVE,
    TOLERANCE,
    VALID,
    dot,
    gains,
    is_leading,
    upper_rules,
    with_leading_rules,
)
from reefwright.operators.skew import salted_join, repartition_by_keys
from reefwright.sources.scratch import checkpoint, written_table

# Maximum number of constraints in a problem's initial working set, and the maximum added per iteration.
WORKING_RULES = 256


def solve_problems(problems: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return each problem's status and, if it has an optimum, the objective value and an optimal point.

    Uses constraint generation. An optimum is determined by no more constraints than there are variables, so a
    task solves only a working set of them. Spark checks the solution against the remaining constraints and adds
    the most violated ones until none is violated. A typical problem fits into its initial working set.
    """
    working_sets = with_leading_rules(problems, constraints, WORKING_RULES)
    solutions = _solve_working_set(working_sets)
    remaining_constraints = constraints.where(~is_leading(WORKING_RULES))
    if not remaining_constraints.isEmpty():
        solutions = _solve_with_constraint_generation(
            solutions, checkpoint(upper_rules(remaining_constraints).distinct())
        )
    x = when(col("status") == defaults.OPTIMAL, col("x"))
    return solutions.select(
        "problem_id",
        "status",
        snap_to_zero(dot("objective", x)).alias("f_value"),
        x.alias("x"),
    )


def _solve_with_constraint_generation(
    solutions: DataFrame, remaining_constraints: DataFrame
) -> DataFrame:
    """Re-solve problems with larger working sets until no solution violates a remaining constraint."""
    converged = []
    while True:
        solutions = checkpoint(solutions)
        unconverged = written_table(
            _add_violated_constraints(solutions, remaining_constraints)
        )
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged, solutions)
        converged.append(solutions.join(unconverged, "problem_id", "anti"))
        solutions = _solve_working_set(unconverged)


def _solve_working_set(working_sets: DataFrame) -> DataFrame:
    """Solve each working set and add ``status``, ``x`` and ``ray``. Invalid problems get placeholder UDF inputs."""
    is_valid = col("shape") == VALID
    signs = transform(
        "bounds",
        lambda bound: when(bound == FREE, 0)
        .when(bound == NON_POSITIVE, -1)
        .otherwise(1),
    )
    solution = pandas_udf(simplex.maximise, simplex.SOLUTION_SCHEMA)(
        when(is_valid, gains()).otherwise(lit([0.0])),
        when(is_valid, flatten("rules")).otherwise(array()),
        when(is_valid, coalesce(signs, array_repeat(lit(1), "n_vars"))).otherwise(
            lit([1])
        ),
    )
    status = when(is_valid, col("solution.status")).otherwise(defaults.INVALID)
    solved = repartition_by_keys(working_sets, "problem_id").withColumn(
        "solution", solution
    )
    return solved.select(
        *working_sets.columns, status.alias("status"), "solution.x", "solution.ray"
    )


def _add_violated_constraints(
    solutions: DataFrame, remaining_constraints: DataFrame
) -> DataFrame:
    """Return the problems whose point or ray violates remaining constraints, with those added to the working set.

    Constraints are hashed into buckets and the most violated one in each is taken, which avoids a per-problem sort.
    """
    unverified = solutions.where(
        col("has_more") & col("status").isin(defaults.OPTIMAL, defaults.UNBOUNDED)
    )
    coefs = F.slice("rule", 1, size("x"))
    rhs = element_at("rule", -1)
    norm = sqrt(dot(coefs, coefs)) + 1e-300
    violation_metrics = {
        "blocking": dot("rule", "ray") / norm - TOLERANCE * sqrt(dot("ray", "ray")),
        "excess": (dot("rule", "x") - rhs - TOLERANCE * (1 + F.abs(rhs))) / norm,
    }
    violated_constraints = (
        salted_join(
            remaining_constraints,
            unverified.select("problem_id", "x", "ray"),
            ["problem_id"],
            "rule",
        )
        .withColumns(violation_metrics)
        .where(greatest(*violation_metrics) > 0)
        .groupBy("problem_id", pmod(xxhash64("rule"), WORKING_RULES))
        .agg(F.max(struct(*violation_metrics, "rule"))["rule"].alias("rule"))
        .groupBy("problem_id")
        .agg(sort_array(collect_list("rule")).alias("broken"))
    )
    return (
        unverified.join(violated_constraints, "problem_id")
        .where(size(array_except("broken", "rules")) > 0)
        .withColumn("rules", array_union("rules", "broken"))
        .drop("broken", "status", "x", "ray")
    )
