"""DuckDB SQL reference implementations of the risk reports, used by the tests."""

from reefwright.sql_parts import (
    ARCHIVE_CTE,
    DAILY_CTE,
    HEAT_METRICS,
    WEEKLY_WINDOWS_CTE,
    NEIGHBOURS_CTE,
    PERIOD_METRICS,
    SNAPSHOT_CTE,
    ZONE_RISKS_CTE,
    label,
    mean_e4,
)

_RISK_RANK = "row_number() OVER (ORDER BY avg_risk_score DESC, reef_id, name, lat, lon) AS risk_rank"

SCORE_READINGS_WITHOUT_CLOCK = f"""
WITH {ARCHIVE_CTE}
SELECT reef_id, event_time, sst_celsius, bleaching_risk, data_source, score_e4 / 1e4 AS risk_score FROM scored"""

PREVIEW_READINGS = f"""
WITH {ARCHIVE_CTE}
SELECT reef_id, name, sst_celsius, bleaching_risk, score_e4 / 1e4 AS risk_score, data_source FROM scored
ORDER BY event_time, reef_id, name, sst_celsius, bleaching_risk, data_source LIMIT 20"""

ZONE_RISK = f"WITH {ARCHIVE_CTE}, {SNAPSHOT_CTE} SELECT * FROM snapshot"

RANK_ZONES = f"WITH {ARCHIVE_CTE}, {SNAPSHOT_CTE} SELECT {_RISK_RANK}, * FROM snapshot QUALIFY risk_rank <= 100"

STATUS_REPORT = f"""
WITH {ARCHIVE_CTE}, {SNAPSHOT_CTE}
SELECT {_RISK_RANK}, reef_id, name, replace(name, 'Great Barrier Reef', 'GBR') AS short_name,
       avg_sst, avg_risk_score, avg_bleaching_risk, {label("round(avg_risk_score * 10000)")} AS status,
       avg_risk_score > 0.02 AS at_risk, avg_sst > 29 AS above_bleaching
FROM snapshot"""

RISK_OVERVIEW = f"""
WITH {ARCHIVE_CTE}, {SNAPSHOT_CTE}
SELECT count(*) AS n_zones, avg(avg_sst) AS mean_sst, count(*) FILTER (avg_risk_score > 0.02) AS n_at_risk,
       max(avg_risk_score) AS max_risk_score
FROM snapshot"""

PORTFOLIO_RISK_ROLLUP = f"""
WITH {ARCHIVE_CTE},
monthly AS (
    SELECT reef_id, portfolio_id, date_trunc('month', day)::DATE AS month, {mean_e4("score_e4")} / 1e4 AS risk
    FROM scored JOIN reef_zones USING (reef_id) WHERE day IS NOT NULL AND portfolio_id IS NOT NULL GROUP BY ALL)
SELECT ['portfolio_month', 'portfolio', 'month', 'all'][1 + grouping(portfolio_id, month)] AS level, portfolio_id,
       month,
       count(DISTINCT reef_id) AS n_zones, count(DISTINCT reef_id) FILTER (risk > 0.02) AS n_at_risk,
       avg(risk) AS mean_risk, max(risk) AS max_risk
FROM monthly GROUP BY CUBE (portfolio_id, month) HAVING count(*) > 0"""

WINDOWED_RISK = f"""
WITH {ARCHIVE_CTE}, {WEEKLY_WINDOWS_CTE}
SELECT reef_id, window_start, window_end, {PERIOD_METRICS} FROM in_weeks GROUP BY ALL"""

THERMAL_ANOMALIES = f"""
WITH {ARCHIVE_CTE}, {WEEKLY_WINDOWS_CTE}
SELECT reef_id, window_start, window_end, {HEAT_METRICS} FROM in_weeks GROUP BY ALL HAVING n_above > 0"""

HOT_SPELLS = f"""
WITH {DAILY_CTE},
hot AS (
    SELECT *, day - (row_number() OVER (PARTITION BY reef_id ORDER BY day))::INT AS spell
    FROM daily WHERE daily_sst > 29)
SELECT reef_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, max(daily_sst) AS peak_sst,
       sum(daily_e4 - 290000) / 1e4 AS degree_days
FROM hot GROUP BY reef_id, spell"""

HEAT_STRESS = f"""
WITH {DAILY_CTE}
SELECT reef_id, day, daily_sst, count(*) OVER recent AS n_days,
       sum(greatest(daily_e4 - 290000, 0)) OVER recent / 7e4 AS degree_weeks
FROM daily WINDOW recent AS (PARTITION BY reef_id ORDER BY day RANGE INTERVAL 83 DAYS PRECEDING)"""

STATUS_TRANSITIONS = f"""
WITH {ARCHIVE_CTE},
days AS (SELECT reef_id, day, {mean_e4("score_e4")} AS risk_e4 FROM scored WHERE day IS NOT NULL GROUP BY ALL)
SELECT reef_id, day, lag(day) OVER series AS previous_day, lag({label("risk_e4")}) OVER series AS from_status,
       {label("risk_e4")} AS to_status, risk_e4 / 1e4 AS risk_score, risk_e4 > lag(risk_e4) OVER series AS escalated
FROM days WINDOW series AS (PARTITION BY reef_id ORDER BY day) QUALIFY from_status <> to_status"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE {ARCHIVE_CTE}, {ZONE_RISKS_CTE}, {NEIGHBOURS_CTE},
at_risk AS (SELECT * FROM risks WHERE risk_e4 > 200),
links AS MATERIALIZED (
    SELECT * FROM neighbours WHERE reef_id IN (SELECT reef_id FROM at_risk) AND other IN (SELECT reef_id FROM at_risk)),
reach(reef_id, other) AS (
    SELECT * FROM links UNION SELECT reach.reef_id, links.other FROM reach JOIN links ON reach.other = links.reef_id)
SELECT reef_id, risk_e4 / 1e4 AS risk_score, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach JOIN at_risk USING (reef_id) GROUP BY ALL"""
