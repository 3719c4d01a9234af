"""Tests that compare the distributed operators with plain windows, joins and Python loops."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from reefwright.operators import proximity
from reefwright.operators.components import connected_components
from reefwright.operators.running import with_running_aggregates
from reefwright.operators.skew import salted_join, tiled_join, with_group_aggregates
from reefwright.quality.gaps import fill_gaps_from_neighbours
from reefwright.risk.hotspots import find_hotspot_clusters
from tests.support import assert_same_rows, frame, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one hot key has about 90% of the rows."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 27 + ["a", "z", None]),
            i,
            rng.choice([None, -2, 0, 5, 9]),
        )
        for i in range(3000)
    ]
    return frame(spark, "key string, id int, amount bigint", rows)


def max_partition_fraction(df):
    sizes = [
        count
        for (count,) in collect_sorted_tuples(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_plain_window(skewed, by):
    order_cols = [desc_nulls_last("amount"), "id"]
    ordered_window = Window.partitionBy(*by).orderBy(*order_cols)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "rank": row_number().over(ordered_window).cast("long"),
            "total": zeroifnull(F.sum("amount").over(preceding_window)),
            "top": F.max("id").over(preceding_window),
        }
    )
    actual_df = with_running_aggregates(
        skewed, by, order_cols, "rank", {"total": "amount"}, {"top": "id"}
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = frame(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], "id", how),
        skewed.join(lookup_df, "key", how),
    )


def test_tiled_join_matches_plain_join(skewed):
    right_df = skewed.filter("id < 20").select("key", col("id").alias("other"))
    tiled_df = tiled_join(skewed, right_df, ["key"], ("id", "other"), tile=(500, 4))
    assert_same_rows(tiled_df, skewed.join(right_df, "key"))
    assert max_partition_fraction(tiled_df) < 0.6


def test_group_aggregates_spread_hot_key_across_partitions(skewed):
    non_null_df = skewed.dropna(subset="key")
    joined_df = with_group_aggregates(
        non_null_df, ["key"], "id", total=(F.sum, "amount")
    )
    assert_same_rows(
        joined_df,
        non_null_df.withColumn(
            "total", F.sum("amount").over(Window.partitionBy("key"))
        ),
    )
    assert max_partition_fraction(joined_df) < 0.6


def group_by_label(labelled_items):
    """Group (item, label) pairs by label and return the groups as a set of frozensets."""
    groups = {}
    for item, label in labelled_items:
        groups.setdefault(label, set()).add(item)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_on_long_chain_and_star(spark, shuffled):
    nodes = list(range(3000))
    if shuffled:
        random.Random(0).shuffle(nodes)
    chain = nodes[:2000]
    star = nodes[2000:-1]
    isolated = nodes[-1]
    edges = [
        *zip(chain, chain[1:]),
        *[(node, star[-1]) for node in star],
        (isolated, isolated),
    ]
    labelled_nodes = collect_sorted_tuples(
        connected_components(frame(spark, "a bigint, b bigint", edges)),
        "node",
        "component",
    )
    assert len(labelled_nodes) == len(nodes)
    assert group_by_label(labelled_nodes) == {
        frozenset(chain),
        frozenset(star),
        frozenset([isolated]),
    }


@pytest.fixture
def crowded_zones(monkeypatch):
    """Return zones in a dense cluster, a sparse one across the date line, one shared position and a polar ring."""
    monkeypatch.setattr(proximity, "SITES_PER_BLOCK", 8)
    rng = random.Random(0)
    positions = [
        (5 + rng.uniform(0, 0.01), 40 + rng.uniform(0, 0.01)) for _ in range(90)
    ]
    positions += [
        (rng.uniform(-0.2, 0.2), (rng.uniform(179.8, 180.2) + 180) % 360 - 180)
        for _ in range(120)
    ]
    positions += (
        [(5.045, 40.0)] * 30
        + [(-89.96, lon) for lon in range(-180, 180, 40)]
        + [(60.0, 0.0)]
    )
    return {
        f"Z{i:03}": (round(lat, 4), round(float(lon), 4))
        for i, (lat, lon) in enumerate(positions)
    }


def find_haversine_neighbours(zones):
    def haversine_km(point_a, point_b):
        (lat1, lon1), (lat2, lon2) = (
            map(math.radians, position) for position in (point_a, point_b)
        )
        haversine = math.sin((lat1 - lat2) / 2) ** 2
        haversine += math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(haversine))

    return {
        zone: {other for other in zones if haversine_km(zones[zone], zones[other]) <= 5}
        for zone in zones
    }


def make_zones_df(spark, zones):
    return frame(
        spark,
        "reef_id string, lat double, lon double",
        [(zone, *position) for zone, position in zones.items()],
    )


def test_gap_filling_matches_brute_force_in_dense_areas(spark, crowded_zones):
    rng = random.Random(1)
    days = [
        date(2025, 1, 1) + timedelta(days=offset) for offset in (-30_000, 0, 1, 200)
    ]
    observed = {
        (zone, day): rng.randint(2500, 3100) / 100
        for zone in crowded_zones
        for day in days
        if rng.random() < 0.6
    }
    expected = []
    for zone, neighbours in find_haversine_neighbours(crowded_zones).items():
        for day in days:
            values = [
                observed[neighbour, day]
                for neighbour in neighbours
                if (neighbour, day) in observed
            ]
            if values and (zone, day) not in observed:
                expected.append((zone, day, sum(values) / len(values), len(values)))

    daily_df = frame(
        spark,
        "reef_id string, day date, daily_sst double",
        [(*key, sst) for key, sst in observed.items()],
    )
    assert_same_rows(
        fill_gaps_from_neighbours(daily_df, make_zones_df(spark, crowded_zones)),
        frame(
            spark,
            "reef_id string, day date, sst_celsius double, n_neighbours bigint",
            expected,
        ),
    )


def test_hotspot_clusters_match_brute_force_in_dense_areas(spark, crowded_zones):
    neighbours = find_haversine_neighbours(crowded_zones)
    min_labels = {zone: zone for zone in crowded_zones}
    while min_labels != (
        next_labels := {
            zone: min(min_labels[other] for other in neighbours[zone])
            for zone in min_labels
        }
    ):
        min_labels = next_labels

    zones_df = make_zones_df(spark, crowded_zones)
    clusters_df = find_hotspot_clusters(
        zones_df.select("reef_id", lit(0.5).alias("risk_score")), zones_df
    )
    labels = list(min_labels.values())
    expected = [
        (zone, label, labels.count(label)) for zone, label in min_labels.items()
    ]
    assert (
        collect_sorted_tuples(clusters_df, "reef_id", "cluster_id", "cluster_size")
        == expected
    )
