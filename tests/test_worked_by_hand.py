"""Test reports on three synthetic zones against hand-calculated expected values."""

from datetime import date

import pytest

from reefwright.named_queries import get_all_queries
from tests import awkward_data
from tests.support import collect_sorted_tuples, parse_utc

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
JAN_30, JAN_31, FEB_1, FEB_2, FEB_3 = (
    date(2025, 1, 30),
    date(2025, 1, 31),
    *(date(2025, 2, day) for day in (1, 2, 3)),
)


def at(day, hour=6):
    return parse_utc(f"{day}T{hour:02}:00")


INPUT_TABLES = {
    "reef_zones": [(zone, zone, 1.0, 2.0, 1) for zone in "ABC"],
    "zone_params": [("A", 100, 10, None, None), ("B", 200, 10, None, None)],
    "portfolios": [(1, 2000)],
    # Risk scores are 0.6, 1, 0 and 0.48 for zone A, and 0.1, 0.2, 0.2 and 1 for zone B.
    "reef_readings": [
        ("A", "A", 1.0, 2.0, 30.0, 0.5, "NOAA_ERDDAP", at(JAN_30)),
        ("A", "A", 1.0, 2.0, 31.0, 1.0, "NOAA_ERDDAP", at(JAN_31)),
        ("A", "New A", 1.0, 2.0, 27.0, 0.0, "NOAA_ERDDAP", at(FEB_1)),
        ("A", "A", 1.0, 2.0, 29.7, 0.35, "NOAA_ERDDAP", at(FEB_3)),
        ("B", "B", 1.0, 2.0, 28.0, 0.0, "NOAA_ERDDAP", at(JAN_31)),
        ("B", "B", 1.0, 2.0, 29.0, 0.0, "NOAA_ERDDAP", at(FEB_1)),
        ("B", "B", 1.0, 2.0, 29.0, 0.0, "NOAA_ERDDAP", at(FEB_2)),
        ("B", "B", 1.0, 2.0, 33.0, 1.0, "mock", at(FEB_2, 18)),
    ],
    "reef_messages": [
        (
            1,
            at(FEB_1),
            b'{"reef_id": "A", "data_source": "mock", "timestamp": "2025-02-01T06:00:00Z"}',
        ),
        (2, at(FEB_1), b'{"reef_id": "B", "lat": "north"}'),
        (3, at(FEB_1), b"{}"),
        (
            4,
            at(FEB_2),
            b'{"reef_id": "A", "data_source": "mock", "timestamp": "2025-02-01T06:00:00Z"}',
        ),
        (5, at(FEB_2, 7), b'{"reef_id": "A", "timestamp": "2025-02-01T06:00:00Z"}'),
        (6, at(FEB_2), None),
    ],
    "plan_proposals": [
        *[(1, 1, zone, area) for zone, area in [("A", 10.0), ("B", 5.0)]],
        *[
            (2, 1, zone, area)
            for zone, area in [
                ("A", 6.0),
                ("A", 6.0),
                ("B", 5.0),
                ("C", 1.0),
                (None, 9.0),
            ]
        ],
    ],
}

EXPECTED = {
    "hot_spells": (
        "reef_id first_day last_day n_days peak_sst degree_days",
        [("A", JAN_30, JAN_31, 2, 31, 3), ("A", FEB_3, FEB_3, 1, 29.7, 0.7)],
    ),
    "heat_stress": (
        "reef_id day daily_sst n_days degree_weeks",
        [
            *[
                ("A", JAN_30, 30, 1, 1 / 7),
                ("A", JAN_31, 31, 2, 3 / 7),
                ("A", FEB_1, 27, 3, 3 / 7),
            ],
            *[
                ("A", FEB_3, 29.7, 4, 3.7 / 7),
                ("B", JAN_31, 28, 1, 0),
                ("B", FEB_1, 29, 2, 0),
                ("B", FEB_2, 29, 3, 0),
            ],
        ],
    ),
    "status_transitions": (
        "reef_id day previous_day from_status to_status risk_score escalated",
        [
            ("A", FEB_1, JAN_31, "Critical", "Normal", 0, False),
            ("A", FEB_3, FEB_1, "Normal", "High Risk", 0.48, True),
            ("B", FEB_2, FEB_1, "High Risk", "Critical", 0.6, True),
        ],
    ),
    "portfolio_risk_rollup": (
        "level portfolio_id month n_zones n_at_risk mean_risk max_risk",
        [
            ("all", None, None, 2, 2, (0.8 + 0.1 + 0.24 + 0.4667) / 4, 0.8),
            ("month", None, JANUARY, 2, 2, 0.45, 0.8),
            ("month", None, FEBRUARY, 2, 2, 0.35335, 0.4667),
            ("portfolio", 1, None, 2, 2, 0.401675, 0.8),
            ("portfolio_month", 1, JANUARY, 2, 2, 0.45, 0.8),
            ("portfolio_month", 1, FEBRUARY, 2, 2, 0.35335, 0.4667),
        ],
    ),
    "feed_health": (
        "day n_messages n_malformed n_missing_key n_resent n_zones n_mock n_undated n_late",
        [(FEB_1, 3, 1, 1, 0, 2, 1, 1, 0), (FEB_2, 3, 1, 0, 1, 1, 1, 0, 1)],
    ),
    "reporting_gaps": (
        "reef_id first_day last_day n_days kind",
        [
            ("A", FEB_2, FEB_2, 1, "inner"),
            ("B", JAN_30, JAN_30, 1, "leading"),
            ("B", FEB_3, FEB_3, 1, "trailing"),
            ("C", JAN_30, FEB_3, 5, "never"),
        ],
    ),
    "sst_outliers": (
        "reef_id event_time sst_celsius median_sst deviation",
        [("B", at(FEB_2, 18), 33, 29, 4)],
    ),
    "zone_identity_changes": (
        "reef_id version name valid_from valid_to",
        [
            ("A", 1, "A", at(JAN_30), at(FEB_1)),
            ("A", 2, "New A", at(FEB_1), at(FEB_3)),
            ("A", 3, "A", at(FEB_3), None),
            ("B", 1, "B", at(JAN_31), None),
        ],
    ),
    # A's weighted share, 2000 * 0.52 / 0.895, exceeds its cap, so the remainder is allocated to B.
    "proportional_funds": (
        "reef_id cap funds",
        [("A", 1000, 1000.0), ("B", 2000, 1000.0)],
    ),
    # The second proposal exceeds the budget, exceeds A's area and includes C, which has no readings.
    "audit_plans": (
        "proposal_id total_cost n_violations feasible",
        [(1, 2000, 0, True), (2, 2200, 3, False)],
    ),
    # January's plan funds 10 sq km of A and 5 sq km of B.
    "plan_backtest": (
        "month planned_impact realised_impact n_funded n_kept",
        [(JANUARY, 10 * 0.8 + 5 * 0.1, 10 * 0.24 + 5 * 0.4667, 2, 2)],
    ),
}


@pytest.fixture(scope="module")
def three_zones(spark, tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("three-zones"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, three_zones, name):
    columns, rows = EXPECTED[name]
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]
    assert (
        collect_sorted_tuples(
            get_all_queries()[name](spark, three_zones), *columns.split()
        )
        == expected
    )
