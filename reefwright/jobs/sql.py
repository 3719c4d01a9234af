"""DuckDB reference queries that give the expected output of the write jobs, for use in tests."""

from reefwright.sql_parts import (
    ARCHIVE_CTE,
    ARCHIVE_AND_TOPIC_CTE,
    BASELINE_E2,
    DEDUP_SORT_ORDER,
    MESSAGES_CTE,
    PERIOD_METRICS,
    READING_COLUMNS,
    RESPONSES_CTE,
    SNAPSHOT_CTE,
    SNAPSHOT_CANDIDATES_CTE,
    SUMMARY_METRICS,
    TOPIC_CTE,
    allocation_ctes,
    scored,
)

_PLAN_CTES = f"{SNAPSHOT_CANDIDATES_CTE}, {allocation_ctes()}"
_SELECT_PLAN_LINES = "SELECT reef_id, name, area_restored, cost_used, risk_score, impact, budget_pct FROM lines"

_DAILY_RUN_CTES = f"""{MESSAGES_CTE},
after_publishing AS (
    SELECT {READING_COLUMNS} FROM messages
    UNION ALL SELECT reef_id, name, lat, lon, {BASELINE_E2} / 1e2, 0, 'mock', NULL FROM reef_zones),
{scored("after_publishing")}, {SNAPSHOT_CTE}, {_PLAN_CTES}"""

INGEST_READINGS_JOB = f"""
WITH {RESPONSES_CTE},
dated AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM replies),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated),
observed AS (
    SELECT reef_id, day, celsius_e2 FROM dated WHERE celsius_e2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reef_id, day ORDER BY event_time DESC, celsius_e3 DESC) = 1),
filled AS (
    SELECT *, coalesce(celsius_e2, {BASELINE_E2}) AS sst_e2
    FROM (SELECT * FROM reef_zones, days) LEFT JOIN observed USING (reef_id, day))
SELECT reef_id, name, lat, lon, sst_e2 / 1e2 AS sst_celsius,
       CASE WHEN sst_e2 IS NOT NULL THEN least(greatest(sst_e2 - 2900, 0), 200) / 2e2 END AS bleaching_risk,
       CASE WHEN celsius_e2 IS NULL THEN 'mock' ELSE 'NOAA_ERDDAP' END AS data_source,
       (day + INTERVAL 6 HOURS) AT TIME ZONE 'UTC' AS event_time
FROM filled"""

VALIDATE_MESSAGES = f"WITH {MESSAGES_CTE} SELECT msg_id, status FROM messages"

SCORE_TOPIC_JOB = f"WITH {TOPIC_CTE}, {SNAPSHOT_CTE} SELECT * FROM snapshot"

PLAN_BUDGET_JOB = (
    f"WITH {ARCHIVE_CTE}, {SNAPSHOT_CTE}, {_PLAN_CTES} {_SELECT_PLAN_LINES}"
)

PLAN_FROM_FALLBACK = (
    f"WITH snapshot AS (SELECT * FROM fallback_risk), {_PLAN_CTES} {_SELECT_PLAN_LINES}"
)

DAILY_RUN_JOB = f"WITH {_DAILY_RUN_CTES} {_SELECT_PLAN_LINES}"

DAILY_RUN_RESUME = f"""
WITH {_DAILY_RUN_CTES}
SELECT (SELECT count(*) FROM after_publishing) AS n_messages, (SELECT count(*) FROM snapshot) AS n_snapshot_rows,
       budget, {SUMMARY_METRICS}
FROM (SELECT 500000::BIGINT AS budget) LEFT JOIN lines USING (budget) GROUP BY budget"""

UPSERT_ARCHIVE = f"""
WITH {ARCHIVE_AND_TOPIC_CTE}
SELECT reef_id, event_time, sst_celsius, bleaching_risk, data_source,
       CASE WHEN archived THEN 'unchanged'
           WHEN bool_or(archived) OVER copies THEN 'updated' ELSE 'inserted' END AS change
FROM scored WHERE event_time IS NOT NULL WINDOW copies AS (PARTITION BY reef_id, event_time)
QUALIFY row_number() OVER (copies ORDER BY archived, received_at DESC, msg_id DESC, {DEDUP_SORT_ORDER}) = 1"""

DAILY_RISK_TABLE = f"WITH {TOPIC_CTE} SELECT reef_id, day, {PERIOD_METRICS} FROM scored WHERE day IS NOT NULL GROUP BY ALL"

_NORMALIZED_ID = "translate(trim({}.reef_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPAIR_ARCHIVE_JOB = f"""
WITH alike AS (
    SELECT {_NORMALIZED_ID.format("z")} AS loose, min(reef_id) AS only_id FROM reef_zones z GROUP BY 1 HAVING count(*) = 1),
screened AS (
    SELECT r.*, coalesce(z.reef_id, only_id) AS zone_id,
           CASE WHEN zone_id IS NULL THEN 'unknown_zone' WHEN event_time IS NULL THEN 'undated'
                WHEN sst_celsius IS NULL OR data_source IS DISTINCT FROM 'NOAA_ERDDAP' THEN 'unmeasured'
                WHEN sst_celsius NOT BETWEEN -2 AND 40 THEN 'implausible' END AS defect
    FROM reef_readings r LEFT JOIN reef_zones z USING (reef_id) LEFT JOIN alike ON loose = {_NORMALIZED_ID.format("r")}),
judged AS (
    SELECT *, coalesce(defect, CASE row_number() OVER copies WHEN 1 THEN 'kept' ELSE 'duplicate' END) AS outcome
    FROM screened WINDOW copies AS (PARTITION BY zone_id, event_time, defect ORDER BY sst_celsius DESC))
SELECT coalesce(zone_id, j.reef_id) AS reef_id, event_time, sst_celsius, outcome, z.name, z.lat, z.lon,
       CASE WHEN outcome = 'kept' THEN least(greatest(round(sst_celsius * 100) - 2900, 0), 200) / 200 END
           AS bleaching_risk
FROM judged j LEFT JOIN reef_zones z ON z.reef_id = CASE WHEN outcome = 'kept' THEN zone_id END"""
