"""Tests for LP standard form, with helpers for checking vertices using exact rational arithmetic."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from reefwright import schemas
from reefwright.linear.standard_form import standardize_problems
from tests.support import frame, collect_sorted_tuples

MULTIPLE_OPTIMA_STATUS = "Optimal (infinite solutions)"
TOLERANCE = Fraction(1, 10**9)

NEAR_COINCIDENT_CONSTRAINTS = [
    (1, 0, "<=", 1),
    (0, 1, "<=", 1),
    (0, 1, "<=", 1.0000000008),
]


def make_redundant_constraints(count):
    return [(k + 1, 1, "<=", 10 * (k + 2)) for k in range(count)]


def make_problem_tables(spark, cases):
    """Build problem and constraint DataFrames from (objective to maximise, constraints[, first row_no]) cases."""
    constraints = [
        (i, row_no, constraint[:2], *constraint[2:])
        for i, (_, case_constraints, *first_row_no) in enumerate(cases)
        for row_no, constraint in enumerate(case_constraints, *first_row_no)
    ]
    problems = [(i, True, case[0], None) for i, case in enumerate(cases)]
    return frame(spark, schemas.PROBLEMS, problems), frame(
        spark, schemas.CONSTRAINTS, constraints
    )


def compute_exact_vertices(objective, constraints):
    """Map each rounded feasible vertex to its exact objective values by intersecting all pairs of boundary lines."""
    signs = {"<=": [1], ">=": [-1], "=": [1, -1]}
    lines = [
        [sign * Fraction(str(v)) for v in (a1, a2, b)]
        for a1, a2, sense, b in constraints
        for sign in signs[sense]
    ]
    c1, c2 = (Fraction(str(coef)) for coef in objective)
    values_by_vertex = {}
    for (p1, p2, p), (q1, q2, q) in combinations(
        [*lines, (Fraction(1), 0, 0), (0, Fraction(1), 0)], 2
    ):
        if abs(determinant := p1 * q2 - p2 * q1) >= TOLERANCE:
            point = (p * q2 - p2 * q) / determinant, (p1 * q - p * q1) / determinant
            x1, x2 = (max(x, 0) for x in point)
            if min(point) >= -TOLERANCE and all(
                a1 * x1 + a2 * x2 <= b + TOLERANCE for a1, a2, b in lines
            ):
                values_by_vertex.setdefault(
                    (float(round(x1, 9)), float(round(x2, 9))), []
                ).append(c1 * x1 + c2 * x2)
    return values_by_vertex


BAND = [(1, -1, "<=", 1), (1, -1, ">=", -1)]
TRIANGLE = [(1, 1, "<=", 1)]


def test_standard_form(spark):
    problems_df = frame(
        spark, schemas.PROBLEMS, [(1, True, [3, 2, 0], ["free", "<=0", ">=0"])]
    )
    constraints = [
        (1, 5, [1, 1, 0], "<=", -4),
        (1, 6, [1, 0, 2], "=", -0.0),
        *[(1, 9, [0, 1, 1], "<=", 6)] * 2,
    ]
    standard_form_df = standardize_problems(
        problems_df, frame(spark, schemas.CONSTRAINTS, constraints)
    )
    rows = collect_sorted_tuples(
        standard_form_df, "row_no", "coefs", "slack_no", "slack_coef", "rhs"
    )
    assert rows == [
        (None, [-3, 2, 0, 3], None, None, None),
        (5, [-1, 1, 0, 1], 1, -1, 4),
        (6, [1, 0, 2, -1], None, None, 0),
        (9, [0, -1, 1, 0], 2, 1, 6),
    ]
    assert "-0.0" not in repr(rows)
