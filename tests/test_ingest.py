"""Tests for message serialization and the temperature service client."""

import io
import json
from collections import Counter
from datetime import date
from urllib.error import HTTPError

import pytest

from reefwright import schemas
from reefwright.ingest import queries
from reefwright.ingest.messages import decode_messages, parse_messages
from reefwright.ingest.observations import (
    build_daily_schedule,
    parse_responses,
    build_requests,
)
from reefwright.jobs.publishing import poll_zones
from reefwright.jobs.queries import publish_archive
from reefwright.sources import grid_service
from reefwright.sources.tables import Tables
from reefwright.sources.topics import FolderTopic
from tests.support import (
    assert_same_rows,
    frame,
    collect_dicts,
    collect_sorted_tuples,
    parse_utc,
)

TEST_DATE = date(2025, 5, 1)

# Synthetic payloads, many deliberately malformed, with their expected status, reef_id and sst_celsius.
PAYLOAD_CASES = [
    (b'{"reef_id":"A","sst_celsius":30.5,"x":1}', "ok", "A", 30.5),
    (b' {"sst_celsius":3e1,\n"reef_id":" \\u00e9\\""}\n', "ok", ' é"', 30.0),
    (b'{"reef_id":7,"name":[1],"timestamp":5}', "ok", "7", None),
    (b'{"reef_id":""}', "ok", "", None),
    (b'{"reef_id":"A","_corrupt":"x","_closed":false}', "ok", "A", None),
    (b'{"reef_id":"E","sst_celsius":"30.5"}', "malformed", "E", None),
    (b'{"reef_id":"E","sst_celsius":"NaN"}', "malformed", "E", None),
    (b'{"lat":{"deep":[1]},"reef_id":"E","sst_celsius":28}', "malformed", "E", 28.0),
    (b'{"lon":true}', "malformed", None, None),
    (b'{"sst_celsius":1}', "missing_key", None, 1.0),
    (b'{"reef_id":null}', "missing_key", None, None),
    (b'{"REEF_ID":"A","relay":{"reef_id":"B"}}', "missing_key", None, None),
    *[
        (payload, "malformed", None, None)
        for payload in (
            None,
            b"",
            b"null",
            b"not json",
            b'[{"reef_id":"A"}]',
            b'{"reef_id":"A","sst_celsius":30.5',
            b'{"reef_id":"A","name":"cut',
            b'{"reef_id":"A","note":[',
            b'{"reef_id":"A"} trailing',
            b'{"reef_id":"A"}}',
            b'{"reef_id":"A"},{"reef_id":"B"}',
            b'{"reef_id":"A",}',
            b'{"reef_id":"A"}],"x":[',
            b'{"reef_id":"A"}],"x":[{}',
            b'{"reef_id":"A"},{}]} junk',
            b'{"reef_id":"A","sst_celsius":30}],"_closed":true} junk',
            b'1],"_values":[{"reef_id":"A"}',
            b"{'reef_id':'A'}",
            b'{"reef_id":"A","sst_celsius":NaN}',
            b'{"reef_id":"A","name":"\xff"}',
        )
    ],
]


def test_messages_are_validated_and_decoded(spark):
    messages_df = frame(
        spark,
        "msg_id int, value binary",
        [(i, case[0]) for i, case in enumerate(PAYLOAD_CASES)],
    )
    parsed_rows = collect_sorted_tuples(
        parse_messages(messages_df),
        "msg_id",
        "value",
        "status",
        "reef_id",
        "sst_celsius",
    )
    assert [row[1:] for row in parsed_rows] == PAYLOAD_CASES
    assert decode_messages(messages_df).count() == sum(
        case[2] is not None for case in PAYLOAD_CASES
    )


def test_truncated_messages_are_malformed(spark):
    payload = b'{"via": [1, {"a": "]"}], "reef_id": "A\\"\\u00e9", "lat": [1.5], "name": {"x": ["y"]}, "lon": 1e1}'
    truncated_df = frame(
        spark, "value binary", [(payload[:length],) for length in range(len(payload))]
    )
    assert set(
        collect_sorted_tuples(parse_messages(truncated_df), "status", "reef_id")
    ) == {("malformed", None)}


def test_publish_archive_is_lossless(spark, awkward_dir):
    published_df = publish_archive(spark, awkward_dir)
    assert_same_rows(
        published_df.drop("value"), Tables(spark, awkward_dir)["reef_readings"]
    )
    for row in collect_dicts(published_df):
        payload = row.pop("value")
        event_time = row.pop("event_time")
        expected = {
            **row,
            "timestamp": event_time and event_time.isoformat(timespec="microseconds"),
        }
        assert "\n" not in payload
        assert list(json.loads(payload).items()) == list(expected.items())


def test_request_urls_use_four_decimals_and_require_coordinates(spark):
    zones_df = frame(
        spark,
        "reef_id string, lat double, lon double",
        [("a", -9.5, -0.0), ("b", None, 1.0)],
    )
    assert collect_sorted_tuples(
        build_requests(build_daily_schedule(zones_df, TEST_DATE, TEST_DATE), "base"),
        "reef_id",
        "url",
    ) == [
        (
            "a",
            "base?analysed_sst[(2025-05-01T00:00:00Z)][(-9.5000):1:(-9.5000)][(0.0000):1:(0.0000)]",
        ),
        ("b", None),
    ]
    with pytest.raises(ValueError, match="before it begins"):
        build_daily_schedule(zones_df, date(2025, 5, 2), TEST_DATE)


@pytest.fixture
def zones(spark):
    latitudes = {"a": 1.0, "twin of a": 1.0, "busy": 2.0, "slow": 3.0, "nowhere": None}
    return frame(
        spark,
        schemas.ZONES,
        [(reef_id, "name", lat, 0.0, 1) for reef_id, lat in latitudes.items()],
    )


@pytest.fixture
def service(tmp_path):
    """Return a fake transport for the temperature service and the path of its call log."""
    log_path = tmp_path / "calls.log"

    def transport(url, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(f"{timeout} {url}\n")
        if "(3.0000)" in url:
            raise TimeoutError
        return (
            503 if "(2.0000)" in url else 200
        ), '{"table": {"rows": [["t", 1, 0, 303.15]]}}'

    return transport, log_path


def test_each_distinct_request_is_fetched_once(zones, service):
    transport, log_path = service
    requests_df = build_requests(
        build_daily_schedule(zones, TEST_DATE, TEST_DATE), "base"
    )
    observations_df = parse_responses(
        grid_service.fetch_responses(requests_df, transport)
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            observations_df, "reef_id", "outcome", "sst_celsius"
        ) == [
            ("a", "ok", 30.0),
            ("busy", "http_error", None),
            ("nowhere", "no_reply", None),
            ("slow", "no_reply", None),
            ("twin of a", "ok", 30.0),
        ]
    call_counts = Counter(log_path.read_text().splitlines())
    assert list(call_counts.values()) == [1, 1, 1]
    assert all(call.startswith("10 ") for call in call_counts)


def test_polling_imputes_failed_fetches(spark, zones, service, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    now = parse_utc("2025-05-01T23:59")
    poll_zones(zones, "base", topic, now, transport=service[0])
    published_df = decode_messages(topic.read())
    assert collect_sorted_tuples(
        published_df,
        "reef_id",
        "sst_celsius",
        "bleaching_risk",
        "data_source",
        "event_time",
    ) == [
        ("a", 30.0, 0.5, "NOAA_ERDDAP", now),
        ("busy", 27.8, 0.0, "mock", now),
        ("nowhere", None, None, "mock", now),
        ("slow", 27.7, 0.0, "mock", now),
        ("twin of a", 30.0, 0.5, "NOAA_ERDDAP", now),
    ]


def test_response_with_trailing_content_has_no_value(spark):
    # The malformed responses are synthetic.
    bodies = [
        '{"table": {"rows": [["t", 1, 0, 303.15]]}}' + suffix
        for suffix in ("", '],"x":[', '],"_closed":true} junk')
    ]
    responses_df = frame(
        spark,
        schemas.RESPONSES,
        [(str(i), None, 200, body) for i, body in enumerate(bodies)],
    )
    assert collect_sorted_tuples(
        parse_responses(responses_df), "reef_id", "outcome"
    ) == [("0", "ok"), ("1", "no_value"), ("2", "no_value")]


def test_fetch_observations_returns_temperature_per_zone(
    spark, zones, service, tmp_path
):
    zones.write.parquet(f"{tmp_path}/reef_zones.parquet")
    sst_by_zone = dict(
        collect_sorted_tuples(
            queries.fetch_observations(spark, str(tmp_path), service[0]),
            "reef_id",
            "sst_celsius",
        )
    )
    assert sst_by_zone == {
        "a": 30.0,
        "twin of a": 30.0,
        "busy": None,
        "slow": None,
        "nowhere": None,
    }


def test_unreachable_service_yields_null_temperatures(spark, awkward_dir):
    spark.conf.set(queries.GRID_URL_CONFIG_KEY, "no-such-scheme://grid")
    try:
        observations_df = queries.fetch_observations(spark, awkward_dir)
    finally:
        spark.conf.unset(queries.GRID_URL_CONFIG_KEY)
    zone_ids = collect_sorted_tuples(
        Tables(spark, awkward_dir)["reef_zones"], "reef_id"
    )
    assert collect_sorted_tuples(
        observations_df, "reef_id", "outcome", "sst_celsius"
    ) == [(*zone, "no_reply", None) for zone in zone_ids]


def test_http_get_returns_status_and_body(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if url == "busy":
            raise HTTPError(url, 503, "busy", None, None)
        return FakeResponse(f"{timeout} °C".encode())

    monkeypatch.setattr(grid_service, "urlopen", fake_urlopen)
    assert grid_service.http_get("fine", 10) == (200, "10 °C")
    assert grid_service.http_get("busy", 10) == (503, None)
