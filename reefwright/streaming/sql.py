"""DuckDB batch queries that give the expected results of the streaming jobs, used in tests."""

from reefwright.sql_parts import (
    BASELINE_E2,
    CANDIDATES_CTE,
    HEAT_METRICS,
    WEEKLY_WINDOWS_CTE,
    MEAN_COLUMNS,
    MESSAGES_CTE,
    PERIOD_METRICS,
    RESPONSES_CTE,
    SNAPSHOT_CTE,
    TOPIC_CTE,
    ZONE_RISKS_CTE,
    allocation_ctes,
    label,
    scored,
)

_ON_TIME_FILTER = "received_at <= event_time + INTERVAL 24 HOURS"

_CLOSED_WEEKS_CTE = f"""{TOPIC_CTE}, {WEEKLY_WINDOWS_CTE},
counted AS (
    SELECT * FROM in_weeks
    WHERE received_at < window_end + INTERVAL 24 HOURS
        AND window_end + INTERVAL 24 HOURS <= (SELECT max(event_time) FROM scored))"""

STREAM_SCORES_WITHOUT_CLOCK = f"""
WITH {TOPIC_CTE}
SELECT msg_id, reef_id, event_time, sst_celsius, bleaching_risk, score_e4 / 1e4 AS risk_score FROM scored"""

STREAM_QUARANTINE = f"""
WITH {MESSAGES_CTE}
SELECT msg_id, received_at, status, octet_length(value)::INT AS n_bytes FROM messages WHERE status <> 'ok'"""

STREAM_DEDUP = f"""
WITH {TOPIC_CTE}
SELECT DISTINCT reef_id, event_time, sst_celsius, bleaching_risk, data_source FROM scored WHERE {_ON_TIME_FILTER}"""

STREAM_WINDOWED_RISK = f"""
WITH {_CLOSED_WEEKS_CTE} SELECT reef_id, window_start, window_end, {PERIOD_METRICS} FROM counted GROUP BY ALL"""

STREAM_THERMAL_ANOMALIES = f"""
WITH {_CLOSED_WEEKS_CTE}
SELECT reef_id, window_start, window_end, {HEAT_METRICS} FROM counted GROUP BY ALL HAVING n_above > 0"""

STREAM_ZONE_RISK = f"WITH {TOPIC_CTE}, {SNAPSHOT_CTE} SELECT * FROM snapshot"

STREAM_LATEST_STATUS = f"""
WITH {TOPIC_CTE}
SELECT reef_id, msg_id, event_time, sst_celsius, data_source, score_e4 / 1e4 AS risk_score,
       {label("score_e4")} AS status
FROM scored WHERE event_time IS NOT NULL AND sst_celsius IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reef_id ORDER BY event_time DESC, msg_id DESC) = 1"""

STREAM_HEAT_EPISODES = f"""
WITH {TOPIC_CTE},
hot AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY reef_id ORDER BY event_time) + INTERVAL 48 HOURS
        AS after_quiet
    FROM scored WHERE sst_celsius > 29 AND {_ON_TIME_FILTER}),
numbered AS (
    SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY reef_id ORDER BY event_time) AS episode FROM hot)
SELECT reef_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS n_readings,
       max(sst_celsius) AS peak_sst
FROM numbered GROUP BY reef_id, episode"""

STREAM_REPLAN = f"""
WITH {TOPIC_CTE}, {ZONE_RISKS_CTE}, {CANDIDATES_CTE}, {allocation_ctes()}
SELECT portfolio_id, reef_id, risk_score, status, spend, area FROM allocated"""

LIVE_MONITOR_JOB = f"""
WITH {RESPONSES_CTE},
polled AS (
    SELECT reef_id, name, lat, lon, event_time, celsius_e2, coalesce(celsius_e2, {BASELINE_E2}) AS sst_e2,
           sst_e2 / 1e2 AS sst_celsius,
           CASE WHEN sst_e2 IS NOT NULL THEN least(greatest(sst_e2 - 2900, 0), 200) / 2e2 END AS bleaching_risk
    FROM replies JOIN reef_zones USING (reef_id)),
{scored("polled")}
SELECT reef_id, name, lat, lon, count(*) AS n_readings, count(*) - count(celsius_e2) AS n_mock, {MEAN_COLUMNS}
FROM scored GROUP BY ALL"""
