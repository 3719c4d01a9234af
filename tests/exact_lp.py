"""A brute-force solver for tiny linear programs, using exact rational arithmetic."""

from fractions import Fraction
from itertools import combinations


def _solve_linear_system(rows):
    """Solve an augmented matrix by Gauss-Jordan elimination. Return None if there is no unique solution."""
    rows = [list(row) for row in rows]
    for column in range(len(rows)):
        pivot = next((i for i in range(column, len(rows)) if rows[i][column]), None)
        if pivot is None:
            return None
        rows[column], rows[pivot] = rows[pivot], rows[column]
        pivot_row = [value / rows[column][column] for value in rows[column]]
        rows = [
            (
                pivot_row
                if i == column
                else [a - row[column] * b for a, b in zip(row, pivot_row)]
            )
            for i, row in enumerate(rows)
        ]
    return [row[-1] for row in rows]


def _dot(left, right):
    return sum(a * b for a, b in zip(left, right))


def max_vertex_objective(objective, constraints):
    """Return the maximum objective value over the vertices of ``coefs . x <= rhs``, or None if there are none."""
    constraints = [
        [Fraction(value) for value in constraint] for constraint in constraints
    ]
    points = filter(
        None, map(_solve_linear_system, combinations(constraints, len(objective)))
    )
    vertices = [
        point
        for point in points
        if all(_dot(constraint, point) <= constraint[-1] for constraint in constraints)
    ]
    return max(
        (_dot(map(Fraction, objective), vertex) for vertex in vertices), default=None
    )


def make_bound_constraint(n_vars, var_index, sign, rhs):
    """Build the constraint ``sign * x[var_index] <= rhs``."""
    return [*(sign * (i == var_index) for i in range(n_vars)), rhs]


def solve(objective, constraints):
    """Return the status and maximum objective value. An LP is unbounded if widening a huge bounding box improves it."""
    n_vars = len(objective)
    inner_optimum, outer_optimum = (
        max_vertex_objective(
            objective,
            [
                *constraints,
                *(
                    make_bound_constraint(n_vars, i, sign, bound)
                    for i in range(n_vars)
                    for sign in (1, -1)
                ),
            ],
        )
        for bound in (10**6, 10**7)
    )
    if inner_optimum is None:
        return "Infeasible", None
    return (
        ("Unbounded", None)
        if outer_optimum > inner_optimum
        else ("Optimal", inner_optimum)
    )
