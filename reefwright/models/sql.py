"""DuckDB reference SQL for tests: the least-squares fits and the rows that the other models must label."""

from reefwright.sql_parts import ARCHIVE_CTE, DAILY_CTE, MEASURED_CTE


def _snap_to_zero(expr: str, alias: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-7 THEN 0 ELSE {expr} END AS {alias}"


FIT_LATITUDE_BASELINE = f"""
WITH {ARCHIVE_CTE}, {MEASURED_CTE},
samples AS (
    SELECT date_trunc('month', day)::DATE AS month, CASE WHEN lat >= 0 THEN 'north' ELSE 'south' END AS hemisphere,
           abs(lat) AS x, sst_celsius AS y
    FROM measured WHERE lat IS NOT NULL),
fits AS (
    SELECT month, hemisphere, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM samples GROUP BY ALL HAVING min(x) < max(x))
SELECT month, hemisphere, count(*) AS n_readings, {_snap_to_zero("a", "intercept")}, {_snap_to_zero("b", "slope")},
       {_snap_to_zero("sqrt(avg(pow(y - a - b * x, 2)))", "rmse")},
              {_snap_to_zero("sqrt(avg(pow(y - 28 + 0.1 * x, 2)))", "fixed_rmse")}
FROM samples JOIN fits USING (month, hemisphere) GROUP BY month, hemisphere, a, b"""

ZONE_WARMING_TREND = f"""
WITH {DAILY_CTE}, series AS (SELECT *, day - DATE '2025-01-01' AS x FROM daily)
SELECT reef_id, count(*) AS n_days, max(day) AS last_day, {_snap_to_zero("regr_slope(daily_sst, x)", "slope_per_day")},
       regr_intercept(daily_sst, x) + regr_slope(daily_sst, x) * (max(x) + 30) AS projected_sst
FROM series GROUP BY reef_id HAVING count(*) >= 14"""

FORECAST_DAYS = f"""
WITH {DAILY_CTE}
SELECT b.reef_id, b.day, a.daily_sst AS previous_sst, b.daily_sst AS actual_sst
FROM daily a JOIN daily b ON a.reef_id = b.reef_id AND a.day + 1 = b.day
WHERE b.day > (SELECT max(day) FROM daily) - 28"""

ONSET_OUTCOMES = f"""
WITH {DAILY_CTE}
SELECT a.reef_id, a.day, a.daily_sst, max(b.daily_sst) > 29 AS crossed
FROM daily a JOIN daily b ON a.reef_id = b.reef_id AND b.day BETWEEN a.day + 1 AND a.day + 7
WHERE a.daily_sst <= 29 AND (SELECT max(day) FROM daily) - a.day BETWEEN 7 AND 34 GROUP BY ALL"""

THERMAL_TRAITS = f"""
WITH {DAILY_CTE}
SELECT reef_id, avg(daily_sst) AS mean_sst, stddev_pop(daily_sst) AS sd_sst
FROM daily GROUP BY reef_id HAVING count(*) >= 14"""
