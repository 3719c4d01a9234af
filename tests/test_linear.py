"""Test the linear programming solver against worked examples, exact brute force and duality certificates."""

import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from reefwright.linear import queries, simplex, solve, sql
from reefwright.sources.tables import Tables
from tests import awkward_data, exact_lp
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

MULTIPLE_OPTIMA_STATUS = "Optimal (infinite solutions)"

# Each case is (is_max, objective, constraints, vertices, (status, optimal x1, optimal x2, objective value)).
TRADE_OFF_CASES = [
    (
        True,
        (3, 2),
        [(1, 1, "<=", 4), (1, 3, "<=", 6)],
        [(0, 0), (0, 2), (3, 1), (4, 0)],
        ("Optimal", 4, 0, 12),
    ),
    (
        True,
        (1, -1),
        [
            (3, 1, ">=", 5),
            (1, 2, ">=", 4),
            (1, -1, "<=", 1),
            (1, 0, "<=", 5),
            (0, 1, "<=", 5),
        ],
        [(0, 5), (1.2, 1.4), (2, 1), (5, 4), (5, 5)],
        (MULTIPLE_OPTIMA_STATUS, 2, 1, 1),
    ),
    (
        False,
        (-3, -2),
        [(1, 1, ">=", 2), (1, 3, "<=", 6)],
        [(0, 2), (2, 0), (6, 0)],
        ("Optimal", 6, 0, -18),
    ),
    (
        True,
        (3, 2),
        [(1, 1, "<=", 4), (1, -1, ">=", 1), (1, 2, "=", 6)],
        [],
        ("Infeasible", None, None, None),
    ),
    (
        True,
        (1, 1),
        [(1, 1, ">=", 2)],
        [(0, 2), (2, 0)],
        ("Unbounded", None, None, None),
    ),
    (
        True,
        (3, 2),
        [(1, 1, "<=", 4), (1, 0, "<=", 4)],
        [(0, 0), (0, 4), (4, 0)],
        ("Optimal", 4, 0, 12),
    ),
    (None, (1, 0), [(1, 0, ">=", 1)], [(1, 0)], (MULTIPLE_OPTIMA_STATUS, 1, 0, 1)),
    (
        True,
        (1, 2),
        [(1, 1, "=", 4), (0, 1, "<=", 3)],
        [(1, 3), (4, 0)],
        ("Optimal", 1, 3, 7),
    ),
    (False, (1, 1), [], [(0, 0)], ("Optimal", 0, 0, 0)),
    (False, (1, 1), [(0, 0, ">=", 1)], [], ("Infeasible", None, None, None)),
]


@pytest.fixture(scope="module")
def large_problems_dir(spark, tmp_path_factory):
    """Write two-variable problems with many constraints: non-redundant, concurrent, parallel or mostly redundant."""
    rng = random.Random(0)
    normals = [
        (round(64 * math.cos(i / 10)), round(64 * math.sin(i / 10))) for i in range(63)
    ]
    disc_constraints = [((a, b), "<=", 640 + 12 * a + 8 * b) for a, b in normals]
    constraint_sets = [
        disc_constraints,
        [*disc_constraints, ((1, -1), "=", 3)],
        [*disc_constraints, ((1, 1), ">=", 100)],
        [*disc_constraints, ((1, 0), "=", 9), *[((0, 0), "<=", i) for i in range(30)]],
        [((2 * i, -1), "<=", i * i) for i in range(40)],
        [((a, b), "<=", 3 * a + 2 * b) for a, b in normals],
        [
            ((k, 2 * k), "<=", 7 * k + i % 5)
            for i, k in enumerate([1, 2, 3, 4, 5, 6, 7] * 6)
        ],
        [
            ((rng.randint(-9, 9), rng.randint(-9, 9)), "<=", rng.randint(20, 90))
            for _ in range(70)
        ],
    ]
    tables = {
        "lp_problems": [
            (i, True, [1.0, 2.0], None) for i in range(len(constraint_sets))
        ],
        "lp_constraints": [
            (i, row_no, *row)
            for i, constraints in enumerate(constraint_sets)
            for row_no, row in enumerate(constraints)
        ],
        "lp_points": [
            (i, rng.choice([0, 0, 0, 1, 7]), [rng.randint(0, 25), rng.randint(0, 25)])
            for i in range(100)
        ],
    }
    return awkward_data.write(tmp_path_factory.mktemp("large-problems"), tables)


def collect_solved_problems(spark, data_path):
    """Yield each valid problem's solution, its objective to maximise, and its constraints and bounds in <= form."""
    tables = Tables(spark, data_path)
    validation_statuses = {
        row["problem_id"]: row["status"]
        for row in run_sql(sql.VALIDATE_PROBLEMS, data_path).to_pylist()
    }
    solutions = collect_dicts(
        queries.solve_problems(spark, data_path).join(
            tables["lp_problems"], "problem_id"
        )
    )
    constraint_rows = collect_dicts(tables["lp_constraints"].distinct())
    assert sorted(solution["problem_id"] for solution in solutions) == sorted(
        validation_statuses
    )
    for solution in solutions:
        if solution["status"] != "Optimal":
            assert solution["f_value"] is None and solution["x"] is None
        assert (solution["status"] == "Invalid") == (
            validation_statuses[solution["problem_id"]] != "ok"
        )
        if solution["status"] == "Invalid":
            continue
        n_vars, direction = len(solution["objective"]), 1 if solution["is_max"] else -1
        constraints = [
            [sign * value for value in (*row["coefs"], row["rhs"])]
            for row in constraint_rows
            if row["problem_id"] == solution["problem_id"]
            for sign in {"<=": [1], ">=": [-1], "=": [1, -1]}[row["sense"]]
        ]
        for var_index, bound in enumerate(solution["bounds"] or [">=0"] * n_vars):
            if bound != "free":
                constraints.append(
                    exact_lp.make_bound_constraint(
                        n_vars, var_index, -1 if bound == ">=0" else 1, 0
                    )
                )
        if solution["status"] == "Optimal":
            assert all(
                np.dot(row[:-1], solution["x"]) <= row[-1] + 1e-8 * (1 + abs(row[-1]))
                for row in constraints
            )
            assert np.dot(solution["objective"], solution["x"]) == pytest.approx(
                solution["f_value"], abs=1e-7
            )
            solution["gain"] = direction * solution["f_value"]
        yield solution, [
            direction * coef for coef in solution["objective"]
        ], constraints


@pytest.mark.parametrize("working_rules", [256, 2])
def test_solutions_match_exact_brute_force(
    spark, awkward_dir, monkeypatch, working_rules
):
    monkeypatch.setattr(solve, "WORKING_RULES", working_rules)
    seen_statuses = set()
    for solution, objective, constraints in collect_solved_problems(spark, awkward_dir):
        status, optimum = exact_lp.solve(objective, constraints)
        assert (solution["status"], solution.get("gain")) == (
            status,
            optimum if optimum is None else pytest.approx(float(optimum)),
        )
        seen_statuses.add(status)
    assert seen_statuses == {"Optimal", "Infeasible", "Unbounded"}


def test_small_working_set_matches_best_vertex(spark, large_problems_dir, monkeypatch):
    monkeypatch.setattr(solve, "WORKING_RULES", 4)
    expected_sql = f"SELECT problem_id, split_part(status, ' ', 1) AS status, f_value FROM ({sql.BEST_VERTEX})"
    assert_same_rows(
        queries.solve_problems(spark, large_problems_dir).drop("x"),
        run_sql(expected_sql, large_problems_dir),
    )


def run_simplex(objective, constraints, sign):
    arrays = (
        np.array(objective, float),
        np.array(constraints, float).ravel(),
        np.full(len(objective), sign),
    )
    return simplex.maximise(*(pd.Series([array]) for array in arrays)).iloc[0]


def test_sample_solutions_have_valid_certificates(spark):
    """The solver under test also produces the certificates, but each one is verified independently with NumPy."""
    for solution, objective, constraints in collect_solved_problems(
        spark, data_dir("sf0.01")
    ):
        constraints = np.array([*constraints, [0] * (len(objective) + 1)], float)
        coefs = constraints[:, :-1]
        rhs = constraints[:, -1]
        if solution["status"] == "Unbounded":
            primal = run_simplex(objective, constraints, sign=0)
            assert (coefs @ primal.x <= rhs + 1e-7).all() and (
                coefs @ primal.ray <= 1e-9
            ).all()
            assert np.dot(objective, primal.ray) > 1e-7
            continue
        dual_rhs = np.array(objective) * (solution["status"] == "Optimal")
        dual_constraints = np.column_stack([coefs.T, dual_rhs])
        dual = run_simplex(-rhs, [*dual_constraints, *-dual_constraints], sign=1)
        multipliers = dual.x if solution["status"] == "Optimal" else dual.ray
        assert (multipliers >= -1e-9).all() and multipliers @ coefs == pytest.approx(
            dual_rhs, abs=1e-7
        )
        if solution["status"] == "Optimal":
            assert multipliers @ rhs == pytest.approx(
                solution["gain"], rel=1e-9, abs=1e-7
            )
        else:
            assert multipliers @ rhs < -1e-7


def test_simplex_does_not_cycle_on_degenerate_problem():
    constraints = [[0.25, -8, -1, 9, 0], [0.5, -12, -0.5, 3, 0], [0, 0, 1, 0, 1]]
    solution = run_simplex([0.75, -20, 0.5, -6], constraints, sign=1)
    assert solution.status == "Optimal" and solution.x == pytest.approx([1, 0, 1, 0])


def test_simplex_handles_badly_scaled_coefficients():
    solution = run_simplex(
        [1e-6, 0.026],
        [[1e-4, 16_000, 500_000], [0, 1, 150], [1, 0, 1e9], [-1e-3, 0, -1e-4]],
        sign=1,
    )
    assert solution.status == "Optimal" and solution.x == pytest.approx([1e9, 25])


def test_simplex_peak_memory_does_not_scale_with_batch_size(monkeypatch):
    monkeypatch.setattr(simplex, "CELLS_AT_ONCE", 2**15)
    problem = (
        np.ones(20),
        np.random.default_rng(0).uniform(1, 2, 60 * 21),
        np.ones(20),
    )
    peak_bytes = []
    for batch_size in (50, 500):
        tracemalloc.start()
        assert set(
            simplex.maximise(
                *(pd.Series([array] * batch_size) for array in problem)
            ).status
        ) == {"Optimal"}
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_simplex_raises_when_pivot_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(simplex, "PIVOTS_PER_LINE", 0)
    with pytest.raises(ArithmeticError):
        run_simplex([1, 1], [[1, 0, 1], [0, 1, 1]], sign=1)
