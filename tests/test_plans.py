"""Tests that compare budget allocation plans with worked examples and brute-force solutions."""

import random
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from reefwright.plans import queries, sql, two_limits
from reefwright.plans.allocation import (
    allocate_budget,
    allocate_with_minimums,
    with_funding_order,
    allocate_nested_budgets,
    pooled_allocation,
    spend_one_budget,
)
from reefwright.plans.candidates import with_value_metrics
from reefwright.plans.costing import (
    with_line_costs,
    aggregate_plan_totals,
    compute_spend_share,
    build_plan_summaries,
)
from reefwright.plans.whole_zones import solve_knapsack, select_whole_zones
from tests import exact_lp
from tests.support import frame, collect_dicts, collect_sorted_tuples, parse_utc

ZONE_SCHEMA = "reef_id string, unit_cost bigint, max_area bigint, risk_score double"

FIVE_ZONES = [
    ("north", 15_000, 350, 0.02),
    ("south", 12_000, 280, 0.0),
    ("offshore", 18_000, 120, 0.0),
    ("gulf", 20_000, 90, 0.0),
    ("islands", 16_000, 150, 0.026),
]


def make_candidates_df(spark, portfolios):
    """Build a candidates DataFrame from a list of (budget, zones) tuples."""
    rows = [
        (portfolio_id, budget, *zone)
        for portfolio_id, (budget, zones) in enumerate(portfolios)
        for zone in zones
    ]
    return with_value_metrics(
        frame(spark, f"portfolio_id bigint, budget bigint, {ZONE_SCHEMA}", rows)
    )


def generate_portfolios(seed, sizes):
    rng, portfolios = random.Random(seed), []
    for portfolio_id, size in enumerate(sizes):
        zones = []
        for i in range(size):
            unit_cost = rng.choice([16_000, 1000 * rng.randint(5, 40)])
            risk = rng.choice(
                [0.0, 0.2, unit_cost / 100_000, rng.randint(1, 9000) / 10_000]
            )
            zones.append(
                (
                    f"{portfolio_id}-{i}",
                    unit_cost,
                    rng.choice([0, 1, 10, rng.randint(2, 60)]),
                    risk,
                )
            )
        total_cost = sum(zone[1] * zone[2] for zone in zones)
        portfolios.append(
            (int(total_cost * rng.choice([0, 0.05, 0.3, 0.3, 0.6, 0.6, 1, 5])), zones)
        )
    return portfolios


def collect_by_portfolio(df):
    return [
        list(group)
        for _, group in groupby(
            collect_dicts(df.orderBy("portfolio_id")), lambda row: row["portfolio_id"]
        )
    ]


def make_box_constraints(zones):
    n_vars = len(zones)
    upper_bounds = [
        exact_lp.make_bound_constraint(n_vars, i, 1, zone["max_area"])
        for i, zone in enumerate(zones)
    ]
    return upper_bounds + [
        exact_lp.make_bound_constraint(n_vars, i, -1, 0) for i in range(n_vars)
    ]


def get_column_array(zones, name):
    return np.array([zone[name] for zone in zones])


def test_plans_match_worked_examples(spark):
    expected = {
        0: ({}, 0.0, 0.0, 0.0),
        10_000: ({"islands": 0.62}, 9_920.0, 99.2, 0.0161),
        500_000: ({"islands": 31.25}, 500_000.0, 100.0, 0.8125),
        2_500_000: ({"islands": 150, "north": 6.67}, 2_500_050.0, 100.0, 4.0334),
        10_000_000: (
            {"islands": 150, "north": 350, "south": 195.83},
            9_999_960.0,
            100.0,
            10.9,
        ),
        15_000_000: (
            {zone[0]: zone[2] for zone in FIVE_ZONES},
            14_970_000.0,
            99.8,
            10.9,
        ),
    }
    lines_df = with_line_costs(
        allocate_budget(
            make_candidates_df(spark, [(budget, FIVE_ZONES) for budget in expected])
        )
    )
    funded = collect_sorted_tuples(
        lines_df.filter("area_restored > 0"), "budget", "reef_id", "area_restored"
    )
    for summary in collect_dicts(
        build_plan_summaries(
            aggregate_plan_totals(lines_df, ["budget"]),
            as_of=parse_utc("2025-05-01T06:00"),
        )
    ):
        areas = {
            zone: area for budget, zone, area in funded if budget == summary["budget"]
        }
        metrics = [
            summary[name] for name in ("total_cost", "budget_used_pct", "total_impact")
        ]
        assert (areas, *metrics) == expected.pop(summary["budget"])
        assert (summary["status"], summary["n_zones"]) == ("Optimal", len(areas))
        assert summary["timestamp"] == "2025-05-01T06:00:00+00:00"
    assert not expected


def test_minimum_areas_are_funded_first_or_plan_is_infeasible(spark):
    zones_df = make_candidates_df(
        spark,
        [
            (500_000, FIVE_ZONES),
            (100_000, FIVE_ZONES),
            (10**9, [("gulf", 20_000, 9, 0.0)]),
        ],
    )
    plans_df = allocate_with_minimums(
        zones_df.withColumn("min_area", when(col("reef_id") == "gulf", 10))
    )
    assert collect_sorted_tuples(
        plans_df.filter("area > 0"), "portfolio_id", "reef_id", "area"
    ) == [(0, "gulf", 10), (0, "islands", 18.75)]
    assert set(
        collect_sorted_tuples(
            plans_df.filter("portfolio_id > 0"), "status", "spend", "area"
        )
    ) == {("Infeasible", None, None)}


@pytest.mark.usefixtures("like_a_cluster")
def test_single_plan_does_not_require_portfolio_id(spark):
    zones_df = make_candidates_df(spark, [(500_000, FIVE_ZONES)]).drop("portfolio_id")
    plan_df = allocate_with_minimums(
        zones_df.withColumn("min_area", when(col("reef_id") == "gulf", 10)), by=[]
    )
    assert collect_sorted_tuples(
        compute_spend_share(with_line_costs(plan_df), by=[]), "reef_id", "spend_pct"
    ) == [("gulf", 40), ("islands", 60)]


def test_equal_ratios_tie_exactly_and_zero_risk_outranks_tiny_risk(spark):
    zones = [
        ("a", 10_000, 1, 0.02),
        ("c", 15_000, 1, 0.03),
        ("b", 15_000, 1, 0.03),
        ("d", 9000, 1, 0.0005),
        ("e", 9000, 1, 0.0),
    ]
    ranked = collect_sorted_tuples(
        with_funding_order(make_candidates_df(spark, [(0, zones)])),
        "funding_rank",
        "reef_id",
    )
    assert "".join(zone for _, zone in ranked) == "bcaed"


@pytest.mark.usefixtures("like_a_cluster")
def test_greedy_allocation_matches_lp_optimum(spark):
    for zones in collect_by_portfolio(
        allocate_budget(
            make_candidates_df(spark, generate_portfolios(0, [1, 2, 3, 4] * 10))
        )
    ):
        budget_constraint = [
            *get_column_array(zones, "unit_cost").tolist(),
            zones[0]["budget"],
        ]
        optimum = exact_lp.max_vertex_objective(
            get_column_array(zones, "weight").tolist(),
            [budget_constraint, *make_box_constraints(zones)],
        )
        assert get_column_array(zones, "weight") @ get_column_array(
            zones, "area"
        ) == pytest.approx(float(optimum))
        assert get_column_array(zones, "spend").sum() == min(
            zones[0]["budget"], get_column_array(zones, "full_cost").sum()
        )
        assert sum(0 < zone["area"] < zone["max_area"] for zone in zones) <= 1


@pytest.mark.usefixtures("like_a_cluster")
def test_nested_budgets_match_sequential_greedy_allocation(spark):
    portfolios = generate_portfolios(1, [30, 5, 5, 8, 1])
    candidates_df = make_candidates_df(spark, portfolios)
    portfolio_budgets = [budget for budget, _ in portfolios]
    total_budget = remaining_budget = sum(portfolio_budgets) // 3
    expected = []
    for zone in sorted(
        collect_dicts(candidates_df),
        key=lambda zone: (-zone["value_per_usd"], -zone["weight"], zone["reef_id"]),
    ):
        spend = min(
            zone["full_cost"], portfolio_budgets[zone["portfolio_id"]], remaining_budget
        )
        portfolio_budgets[zone["portfolio_id"]] -= spend
        remaining_budget -= spend
        expected.append((zone["reef_id"], spend))
    assert collect_sorted_tuples(
        allocate_nested_budgets(candidates_df, total_budget), "reef_id", "spend"
    ) == sorted(expected)


def assert_within_both_limits(zones):
    area = get_column_array(zones, "area")
    assert ((0 <= area) & (area <= get_column_array(zones, "max_area"))).all()
    assert area @ get_column_array(zones, "unit_cost") <= zones[0]["budget"] * (
        1 + 1e-9
    )
    assert area.sum() <= zones[0]["budget"] / 16_000 * (1 + 1e-9)
    assert get_column_array(zones, "objective") == pytest.approx(
        area @ get_column_array(zones, "weight")
    )


def collect_two_limit_plans(candidates_df):
    plans_df = two_limits.allocate_two_limits(candidates_df)
    assert plans_df.count() == candidates_df.filter("budget >= 0").count()
    return collect_by_portfolio(
        plans_df.join(candidates_df, ["portfolio_id", "reef_id"])
    )


def test_two_limit_allocation_matches_lp_optimum(spark):
    for zones in collect_two_limit_plans(
        make_candidates_df(
            spark, [*generate_portfolios(2, [1, 2, 3, 4] * 15), (-1, FIVE_ZONES)]
        )
    ):
        budget = zones[0]["budget"]
        constraints = [
            [*get_column_array(zones, "unit_cost").tolist(), budget],
            [*[1] * len(zones), Fraction(budget, 16_000)],
        ]
        optimum = exact_lp.max_vertex_objective(
            get_column_array(zones, "weight").tolist(),
            constraints + make_box_constraints(zones),
        )
        assert_within_both_limits(zones)
        assert zones[0]["objective"] == pytest.approx(float(optimum), rel=1e-8)


def compute_dual_bound(zones):
    """Return an upper bound on the objective under both constraints.

    Minimises the Lagrangian dual over the shadow price of crew capacity using ternary search.
    """
    weight, cost, max_area = (
        get_column_array(zones, name) for name in ("weight", "unit_cost", "max_area")
    )
    budget = zones[0]["budget"]

    def evaluate_dual(crew_price):
        budget_prices = np.append(np.maximum((weight - crew_price) / cost, 0), 0)
        profits = (
            np.maximum(weight - crew_price - np.outer(budget_prices, cost), 0)
            @ max_area
        )
        return (profits + budget_prices * budget).min() + crew_price * budget / 16_000

    low, high = 0.0, weight.max()
    for _ in range(90):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (low, right) if evaluate_dual(left) < evaluate_dual(right) else (left, high)
        )
    return evaluate_dual(low)


@pytest.mark.usefixtures("like_a_cluster")
def test_two_limit_allocation_refines_bundles_for_large_portfolios(spark, monkeypatch):
    original_solve_bundles = two_limits._solve_bundles
    max_bundle_counts = []

    def solve_bundles_spy(zones_df):
        bundle_counts_df = zones_df.groupBy("portfolio_id").agg(
            count_distinct("bundle").alias("n")
        )
        max_bundle_counts.append(bundle_counts_df.agg(F.max("n")).first()[0])
        return original_solve_bundles(zones_df)

    monkeypatch.setattr(two_limits, "_solve_bundles", solve_bundles_spy)
    monkeypatch.setattr(two_limits, "GRID_BANDS", 3)
    for zones in collect_two_limit_plans(
        make_candidates_df(
            spark, generate_portfolios(3, [200, 60, 60, 40, 40, 40, 40, 5])
        )
    ):
        assert_within_both_limits(zones)
        assert zones[0]["objective"] == pytest.approx(
            compute_dual_bound(zones), rel=1e-8, abs=1e-10
        )
    assert len(max_bundle_counts) > 2
    assert all(
        count <= 16 + 7 * step + step * (step - 1) / 2
        for step, count in enumerate(max_bundle_counts)
    )


@pytest.mark.parametrize("budget", [-1, 0, 90, 2000, 10**15])
def test_bucketed_allocation_matches_global_sort(spark, budget):
    candidates_df = make_candidates_df(spark, generate_portfolios(4, [300]))
    bucketed_df, sorted_df = (
        allocate(candidates_df, budget)
        for allocate in (spend_one_budget, pooled_allocation)
    )
    assert collect_sorted_tuples(
        bucketed_df, "reef_id", "status", "spend"
    ) == collect_sorted_tuples(sorted_df, "reef_id", "status", "spend")


def load_candidates(spark, folder):
    budgets_df = spark.read.parquet(f"{folder}/portfolios.parquet").fillna(
        {"budget": 500_000}
    )
    return with_value_metrics(
        queries.plan_candidates(spark, folder).join(budgets_df, "portfolio_id")
    )


def test_two_limit_query_is_feasible_and_optimal(spark, folder):
    plans_df = queries.allocate_two_limits(spark, folder)
    for zones in collect_by_portfolio(
        plans_df.join(load_candidates(spark, folder), ["portfolio_id", "reef_id"])
    ):
        assert_within_both_limits(zones)
        assert zones[0]["objective"] == pytest.approx(
            compute_dual_bound(zones), rel=1e-8, abs=1e-10
        )


def solve_knapsack_exact(values, costs, budget):
    """Return the exact 0/1 knapsack optimum by enumerating the Pareto frontier of cost and value."""
    total_costs = np.zeros(1)
    total_values = np.zeros(1)
    for value, cost in zip(values, costs):
        total_costs = np.append(total_costs, total_costs + cost)
        total_values = np.append(total_values, total_values + value)
        order = np.lexsort((-total_values, total_costs))
        order = order[
            (np.diff(np.maximum.accumulate(total_values[order]), prepend=-1) > 0)
            & (total_costs[order] <= budget)
        ]
        total_costs = total_costs[order]
        total_values = total_values[order]
    return total_values.max()


def assert_near_optimal_selections(selection_df, candidates_df, tolerance):
    assert selection_df.count() == candidates_df.filter("budget >= 0").count()
    for zones in collect_by_portfolio(
        selection_df.join(candidates_df.select("reef_id", "budget"), "reef_id")
    ):
        values, costs, selected = (
            get_column_array(zones, name)
            for name in ("full_value", "full_cost", "selected")
        )
        remaining_budget = zones[0]["budget"] - costs[selected].sum()
        assert remaining_budget >= 0 and costs[selected].all()
        assert not ((costs > 0) & (costs <= remaining_budget) & ~selected).any()
        assert values[selected].sum() >= (1 - tolerance) * solve_knapsack_exact(
            values, costs, zones[0]["budget"]
        )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("tolerance", [0.01, 0.2])
def test_whole_zone_selection_is_within_tolerance(spark, tolerance):
    greedy_counterexample = (
        100_000,
        [("bait", 1000, 1, 0.9), ("prize", 1000, 100, 0.8)],
    )
    one_large_or_two_smaller = (
        100_000,
        [
            ("big", 1000, 51, 0.51),
            ("half", 1000, 50, 0.5),
            ("other half", 1000, 50, 0.5),
        ],
    )
    many_small_zones = (
        900_000,
        [
            ("boulder", 1000, 700, 0.3),
            *[(f"speck {i}", 1000, 1, (200 + i % 120) / 1000) for i in range(900)],
        ],
    )
    portfolios = [
        *generate_portfolios(4, [1, 3, 8, 15] * 10 + [300]),
        greedy_counterexample,
        one_large_or_two_smaller,
        many_small_zones,
        (-1, FIVE_ZONES),
    ]
    candidates_df = make_candidates_df(spark, portfolios)
    assert_near_optimal_selections(
        select_whole_zones(candidates_df, tolerance), candidates_df, tolerance
    )


def test_whole_zone_query_is_near_optimal(spark, folder):
    assert_near_optimal_selections(
        queries.whole_zone_selection(spark, folder),
        load_candidates(spark, folder),
        0.01,
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**5), st.integers(1, 1000)), min_size=1, max_size=25
    ),
    st.integers(1000, 9000),
)
def test_knapsack_solver_meets_approximation_bound(items, budget):
    values, costs = np.array(items).T
    selected = solve_knapsack(values.astype(float), costs, budget, slack=0.002)
    assert len(set(selected)) == len(selected) and costs[selected].sum() <= budget
    assert values[selected].sum() >= 0.996 * solve_knapsack_exact(values, costs, budget)
