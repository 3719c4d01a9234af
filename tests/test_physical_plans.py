"""Tests for physical plan properties that cannot be verified from query results on small datasets."""

import pytest

from reefwright.named_queries import get_all_queries
from reefwright.operators import skew
from reefwright.operators.running import with_running_aggregates
from tests.support import as_if_large, data_dir, settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            get_all_queries()[name](spark, data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["decode_messages", "feed_health", "approx_heavy_senders", "parse_responses"],
)
def test_json_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_plan_candidates_prunes_unused_columns(plan_of):
    plan = plan_of("plan_candidates")
    assert (
        "ReadSchema: struct<reef_id:string,sst_celsius:double,bleaching_risk:double>"
        in plan
    )
    assert "partial_sum" in plan


def test_data_source_filter_is_pushed_down(plan_of):
    assert "EqualTo(data_source,NOAA_ERDDAP)" in plan_of("heat_stress")


@pytest.mark.parametrize("name", ["plan_candidates", "audit_plans", "request_grid"])
def test_unbounded_tables_avoid_forced_broadcasts_and_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_medians_are_broadcast_only_below_size_threshold(plan_of, monkeypatch):
    assert "SortMergeJoin" not in plan_of("sst_outliers")
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10)
    salted_plan = plan_of("sst_outliers")
    assert "SortMergeJoin" in salted_plan and "_salt" in salted_plan


@pytest.mark.parametrize(
    "name, shuffles",
    dict(
        score_readings=0,
        zone_risk=1,
        rank_zones=1,
        windowed_risk=2,
        hot_spells=2,
        heat_stress=2,
    ).items(),
)
def test_no_unnecessary_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count(") Exchange") == shuffles


@pytest.mark.parametrize("small_group_rows, shuffles", [(1000, 1), (50, 4)])
def test_running_aggregates_split_only_oversized_groups(
    spark, monkeypatch, capsys, small_group_rows, shuffles
):
    """Normal groups need one shuffle. A hot key adds one for its own window and two that move one row per slice."""
    df = spark.range(300, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 20) AS key"
    )
    with as_if_large(spark), monkeypatch.context() as patch:
        patch.setattr(skew, "SMALL_GROUP_ROWS", small_group_rows)
        with_running_aggregates(df, ["key"], ["id"], rank="rank").explain("formatted")
    assert capsys.readouterr().out.count(") Exchange") == shuffles
