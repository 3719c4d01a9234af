"""DuckDB SQL reference implementations of the data quality reports, used by the tests."""

from reefwright.sql_parts import (
    ARCHIVE_CTE,
    DEDUP_SORT_ORDER,
    DAILY_CTE,
    MESSAGES_CTE,
    NEIGHBOURS_CTE,
    label,
    mean_e4,
)

DEDUP_READINGS = f"""
SELECT reef_id, event_time, sst_celsius, bleaching_risk, data_source,
       count(*) OVER (PARTITION BY reef_id, event_time) AS n_copies
FROM reef_readings WHERE reef_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reef_id, event_time ORDER BY {DEDUP_SORT_ORDER}) = 1"""

MOCK_BIAS = f"""
WITH {ARCHIVE_CTE},
zones AS (
    SELECT reef_id, count(*) AS n_readings, count(*) FILTER (data_source = 'mock') AS n_mock,
           {mean_e4("score_e4")} AS all_e4,
           {mean_e4("CASE WHEN data_source = 'NOAA_ERDDAP' THEN score_e4 END")} AS measured_e4
    FROM scored GROUP BY reef_id)
SELECT reef_id, n_readings, n_mock, all_e4 / 1e4 AS risk_all, measured_e4 / 1e4 AS risk_measured,
       {label("all_e4")} <> {label("measured_e4")} AS label_differs
FROM zones"""

BLEACHING_VALUE_AUDIT = f"""
WITH {ARCHIVE_CTE}
SELECT reef_id, event_time, sst_celsius, bleaching_risk,
       CASE WHEN sst_e4 IS NOT NULL THEN least(greatest(sst_e4 - 290000, 0), 20000) / 2e4 END AS expected_risk
FROM scored WHERE bleaching_risk IS DISTINCT FROM expected_risk"""

SST_OUTLIERS = f"""
WITH {ARCHIVE_CTE},
compared AS (
    SELECT *, median(sst_e4) OVER (PARTITION BY reef_id, date_trunc('month', day)) AS median_e4
    FROM scored WHERE day IS NOT NULL AND sst_e4 IS NOT NULL)
SELECT reef_id, event_time, sst_celsius, median_e4 / 1e4 AS median_sst, (sst_e4 - median_e4) / 1e4 AS deviation
FROM compared WHERE abs(sst_e4 - median_e4) > 30000"""

ZONE_IDENTITY_CHANGES = """
WITH ticks AS (
    SELECT reef_id, event_time, name, lat, lon FROM reef_readings
    WHERE reef_id IS NOT NULL AND event_time IS NOT NULL AND name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reef_id, event_time ORDER BY name, lat, lon) = 1),
starts AS (
    SELECT * FROM ticks
    QUALIFY (name, lat, lon) IS DISTINCT FROM lag((name, lat, lon)) OVER (PARTITION BY reef_id ORDER BY event_time))
SELECT reef_id, (row_number() OVER series)::INT AS version, name, lat, lon, event_time AS valid_from,
       lead(event_time) OVER series AS valid_to
FROM starts WINDOW series AS (PARTITION BY reef_id ORDER BY event_time)"""

FEED_HEALTH = f"""
WITH {MESSAGES_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY received_at, msg_id) AS copy_no FROM messages)
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_messages,
       count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status = 'missing_key') AS n_missing_key,
       count(value) FILTER (copy_no > 1) AS n_resent, count(DISTINCT reef_id) AS n_zones,
       count(reef_id) FILTER (data_source = 'mock') AS n_mock, count(reef_id) FILTER (event_time IS NULL) AS n_undated,
       count(reef_id) FILTER (received_at > event_time + INTERVAL 24 HOURS) AS n_late
FROM numbered GROUP BY ALL"""

REPORTING_GAPS = f"""
WITH {ARCHIVE_CTE},
span AS (
    SELECT (min(event_time) AT TIME ZONE 'UTC')::DATE AS opens, (max(event_time) AT TIME ZONE 'UTC')::DATE AS closes
    FROM reef_readings),
expected AS (
    SELECT reef_id, opens, closes, unnest(generate_series(opens, closes, INTERVAL 1 DAY))::DATE AS day
    FROM reef_zones, span),
silent AS (
    SELECT *, day - (row_number() OVER (PARTITION BY reef_id ORDER BY day))::INT AS run
    FROM expected ANTI JOIN scored USING (reef_id, day))
SELECT reef_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       CASE WHEN min(day) = opens AND max(day) = closes THEN 'never' WHEN min(day) = opens THEN 'leading'
            WHEN max(day) = closes THEN 'trailing' ELSE 'inner' END AS kind
FROM silent GROUP BY reef_id, run, opens, closes"""

INTERPOLATE_GAPS = f"""
WITH {DAILY_CTE},
calendar AS (
    SELECT reef_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY reef_id)
SELECT c.reef_id, c.day, greatest(b.day - a.day - 1, 0)::INT AS gap_days,
       a.daily_sst + (b.daily_sst - a.daily_sst) * (c.day - a.day) / greatest(b.day - a.day, 1) AS sst_celsius
FROM calendar c
ASOF JOIN daily a ON a.reef_id = c.reef_id AND c.day >= a.day
ASOF JOIN daily b ON b.reef_id = c.reef_id AND c.day <= b.day"""

NEIGHBOUR_GAP_FILL = f"""
WITH {DAILY_CTE}, {NEIGHBOURS_CTE},
estimates AS (
    SELECT n.reef_id, day, avg(daily_sst) AS sst_celsius, count(*) AS n_neighbours
    FROM neighbours n JOIN daily ON daily.reef_id = n.other GROUP BY ALL)
SELECT * FROM estimates ANTI JOIN daily USING (reef_id, day)"""
