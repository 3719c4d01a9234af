"""Tests that compare sketch-based approximations with exact results."""

import json
import random
from collections import Counter

import numpy as np
import pytest

from reefwright.quality.feed import find_heavy_hitters
from reefwright.quality.queries import approx_heavy_senders
from reefwright.risk.queries import approx_reporting_zones, approx_sst_quantiles
from reefwright.sql_parts import ARCHIVE_CTE, WEEKLY_WINDOWS_CTE, TOPIC_CTE
from tests.support import frame, collect_dicts, run_sql


def test_approx_quantiles_are_within_rank_error(spark, folder):
    exact_sql = f"""WITH {ARCHIVE_CTE}
        SELECT reef_id, list(sst_celsius) AS ssts FROM scored WHERE sst_celsius IS NOT NULL GROUP BY ALL"""
    ssts_by_zone = {
        row["reef_id"]: np.array(row["ssts"])
        for row in run_sql(exact_sql, folder).to_pylist()
    }
    for row in collect_dicts(approx_sst_quantiles(spark, folder)):
        ssts = ssts_by_zone.pop(row["reef_id"])
        assert row["n_values"] == len(ssts)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (ssts < row[name]).sum() <= (quantile + 0.002) * len(ssts) + 1
            assert (ssts <= row[name]).sum() >= (quantile - 0.002) * len(ssts) - 1
    assert not ssts_by_zone


def test_approx_distinct_zone_counts_are_within_tolerance(spark, folder):
    exact_sql = f"""WITH {ARCHIVE_CTE}, {WEEKLY_WINDOWS_CTE}
        SELECT window_start, window_end, count(*) AS n_readings, count(DISTINCT reef_id) AS approx_zones,
               count(DISTINCT reef_id) FILTER (sst_celsius > 29) AS approx_hot_zones
        FROM in_weeks GROUP BY ALL ORDER BY window_start"""
    estimates = collect_dicts(
        approx_reporting_zones(spark, folder).orderBy("window_start")
    )
    for estimate, expected in zip(
        estimates, run_sql(exact_sql, folder).to_pylist(), strict=True
    ):
        approx_counts = {
            name: pytest.approx(expected[name], rel=0.03)
            for name in ("approx_zones", "approx_hot_zones")
        }
        assert estimate == expected | approx_counts


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row["reef_id"]: row["approx_count"] for row in heavy_hitters}
    assert len(estimates) == len(heavy_hitters) and {
        row["n_total"] for row in heavy_hitters
    } == {total}
    assert all(
        zone in estimates
        for zone, count in exact_counts.items()
        if count >= 0.005 * total
    )
    assert all(
        exact_counts[zone] >= 0.004 * total
        and abs(n - exact_counts[zone]) <= 0.001 * total
        for zone, n in estimates.items()
    )


def test_finds_heavy_hitters_in_topic(spark, folder):
    senders = run_sql(f"WITH {TOPIC_CTE} SELECT reef_id FROM scored", folder)[
        "reef_id"
    ].to_pylist()
    assert_heavy_hitters(
        collect_dicts(approx_heavy_senders(spark, folder)), Counter(senders)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    counts = (
        {f"loud {n}": n for n in range(700, 1300, 20)}
        | {"": 2000}
        | {f"quiet {i}": 1 for i in range(170_000)}
    )
    messages = [
        (json.dumps({"reef_id": zone}).encode(),) for zone in Counter(counts).elements()
    ]
    random.Random(0).shuffle(messages)
    assert_heavy_hitters(
        collect_dicts(
            find_heavy_hitters(frame(spark, "value binary", messages).repartition(4))
        ),
        counts,
    )
