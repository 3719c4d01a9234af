"""DuckDB SQL fragments shared by the ``sql`` modules.

Those modules provide an independent reference implementation of each query, which the tests compare with Spark's
results. They use integer arithmetic and are not designed to scale. ``*_e4`` columns are scaled by 10,000.
"""


def div_half_up(dividend: str, divisor: str) -> str:
    """Return SQL for integer division, rounding ties away from zero."""
    return f"(sign({dividend}) * ((2 * abs({dividend}) + ({divisor})) // (2 * nullif({divisor}, 0))))::BIGINT"


def div_half_even(dividend: str, divisor: str) -> str:
    """Return SQL for integer division, rounding ties to even."""
    is_tie_above_even = (
        f"(2 * abs({dividend})) % (4 * nullif({divisor}, 0)) = ({divisor})"
    )
    return f"({div_half_up(dividend, divisor)} - sign({dividend}) * ({is_tie_above_even})::INT)::BIGINT"


def mean_e4(column: str) -> str:
    """Return SQL for the mean of an integer column, rounded half-up."""
    return div_half_up(f"sum({column})", f"count({column})")


def label(score_e4: str) -> str:
    """Return a CASE expression that maps a score to its risk label."""
    return f"""CASE WHEN {score_e4} >= 5000 THEN 'Critical' WHEN {score_e4} >= 1000 THEN 'High Risk'
                    WHEN {score_e4} >= 200 THEN 'Watch' WHEN {score_e4} < 200 THEN 'Normal' END"""


def scored(readings: str) -> str:
    """Return the ``scored`` CTE: ``readings`` with a non-null ``reef_id``, plus the UTC day and fixed-point measures."""
    return f"""scored AS (
    SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day,
           round(sst_celsius * 10000)::BIGINT AS sst_e4, round(bleaching_risk * 10000)::BIGINT AS bleaching_e4,
           CASE WHEN sst_e4 IS NULL OR bleaching_e4 IS NULL THEN 0
                ELSE round((least(greatest(sst_e4 - 270000, 0), 40000) + 6 * bleaching_e4) / 10)::BIGINT END AS score_e4
    FROM {readings} WHERE reef_id IS NOT NULL)"""


def _extract_json_number(field: str) -> str:
    path = f"'$.{field}'"
    return f"CASE WHEN json_type(body, {path}) IN {JSON_NUMBER_TYPES} THEN (body ->> {path})::DOUBLE END AS {field}"


def _is_mistyped(field: str) -> str:
    return f"({field} IS NULL AND coalesce(json_type(body, '$.{field}'), 'NULL') <> 'NULL')"


JSON_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"

_NUMERIC_FIELDS = ("lat", "lon", "sst_celsius", "bleaching_risk")

MESSAGES_CTE = rf"""texts AS MATERIALIZED (SELECT *, try(decode(value)) AS text FROM reef_messages),
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{{]') THEN text END AS body FROM texts),
messages AS (
    SELECT msg_id, received_at, value, (body ->> '$.reef_id') AS reef_id, (body ->> '$.name') AS name,
           {", ".join(map(_extract_json_number, _NUMERIC_FIELDS))},
           (body ->> '$.data_source') AS data_source, (body ->> '$.timestamp') AS stamp,
           CASE WHEN regexp_full_match(stamp, '[\d-]{{10}}T[\d:.]+') THEN try_cast(stamp || 'Z' AS TIMESTAMPTZ)
                WHEN regexp_full_match(stamp, '[\d-]{{10}}T[\d:.]+(Z|[+-][\d:]+)') THEN try_cast(stamp AS TIMESTAMPTZ)
           END AS event_time,
           CASE WHEN body IS NULL OR {" OR ".join(map(_is_mistyped, _NUMERIC_FIELDS))} THEN 'malformed'
                WHEN reef_id IS NULL THEN 'missing_key' ELSE 'ok' END AS status
    FROM documents)"""

ARCHIVE_CTE = scored("reef_readings")

TOPIC_CTE = f"{MESSAGES_CTE}, {scored('messages')}"

READING_COLUMNS = (
    "reef_id, name, lat, lon, sst_celsius, bleaching_risk, data_source, event_time"
)

ARCHIVE_AND_TOPIC_CTE = f"""{MESSAGES_CTE},
both_sources AS (
    SELECT {READING_COLUMNS}, true AS archived, NULL AS received_at, NULL AS msg_id FROM reef_readings
    UNION ALL SELECT {READING_COLUMNS}, false, received_at, msg_id FROM messages),
{scored("both_sources")}"""

MEAN_COLUMNS = f"""{mean_e4("sst_e4")} / 1e4 AS avg_sst, {mean_e4("bleaching_e4")} / 1e4 AS avg_bleaching_risk,
    {mean_e4("score_e4")} / 1e4 AS avg_risk_score"""

SNAPSHOT_CTE = f"snapshot AS (SELECT reef_id, name, lat, lon, {MEAN_COLUMNS} FROM scored GROUP BY ALL)"

MEASURED_CTE = """measured AS (
    SELECT * FROM scored WHERE data_source = 'NOAA_ERDDAP' AND sst_celsius BETWEEN -2 AND 40 AND day IS NOT NULL)"""

DAILY_CTE = f"""{ARCHIVE_CTE}, {MEASURED_CTE},
daily AS (
    SELECT reef_id, day, {mean_e4("sst_e4")} AS daily_e4, daily_e4 / 1e4 AS daily_sst
    FROM measured GROUP BY reef_id, day)"""

WEEKLY_WINDOWS_CTE = """in_weeks AS (
    SELECT scored.*, (day - back::INT)::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
           (day - back::INT + 7)::TIMESTAMP AT TIME ZONE 'UTC' AS window_end
    FROM scored, unnest(range(7)) AS steps(back) WHERE day IS NOT NULL)"""

PERIOD_METRICS = f"""count(*) AS n_readings, {mean_e4("sst_e4")} / 1e4 AS avg_sst, max(sst_celsius) AS max_sst,
    {mean_e4("score_e4")} / 1e4 AS avg_risk_score"""

HEAT_METRICS = """count(*) AS n_readings, count(*) FILTER (sst_celsius > 29) AS n_above,
    (max(sst_e4) - 290000) / 1e4 AS max_excess"""

NEIGHBOURS_CTE = """neighbours AS (
    SELECT a.reef_id, b.reef_id AS other FROM reef_zones a JOIN reef_zones b
    ON b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05
    WHERE pow(sin(radians(a.lat - b.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
          <= pow(sin(5 / 6371 / 2), 2))"""

ZONE_RISKS_CTE = f"risks AS (SELECT reef_id, {mean_e4('score_e4')} AS risk_e4 FROM scored GROUP BY reef_id)"

_PRICING_COLUMNS = """coalesce(p.unit_cost, 15000) AS unit_cost, coalesce(p.max_area, 100) AS max_area,
           coalesce(p.unit_cost, 15000) * coalesce(p.max_area, 100) AS full_cost,
           CASE WHEN risk_e4 > 0 THEN risk_e4 ELSE 10 END AS weight_e4,
           risk_e4 / 1e4 AS risk_score, weight_e4 / 1e4 AS weight"""

_VALID_PARAMS_FILTER = (
    "coalesce(p.unit_cost, 15000) > 0 AND coalesce(p.max_area, 100) >= 0"
)

CANDIDATES_CTE = f"""candidates AS (
    SELECT risks.*, portfolio_id, name, coalesce(budget, 500000) AS budget, min_area, max_funds, {_PRICING_COLUMNS}
    FROM risks JOIN reef_zones USING (reef_id) JOIN portfolios USING (portfolio_id)
    LEFT JOIN zone_params p USING (reef_id) WHERE {_VALID_PARAMS_FILTER})"""

SNAPSHOT_CANDIDATES_CTE = f"""risks AS (
    SELECT reef_id, name, round(avg_risk_score * 10000)::BIGINT AS risk_e4 FROM snapshot
    QUALIFY count(*) OVER (PARTITION BY reef_id) = 1),
candidates AS (
    SELECT risks.*, 0 AS portfolio_id, 500000::BIGINT AS budget, {_PRICING_COLUMNS}
    FROM risks LEFT JOIN zone_params p USING (reef_id) WHERE {_VALID_PARAMS_FILTER})"""

FUNDING_ORDER_BY = "ORDER BY weight_e4 / unit_cost DESC, weight_e4 DESC, reef_id"


def allocation_ctes(
    partition_by: str = "portfolio_id", source: str = "candidates"
) -> str:
    """Return the ``ordered``, ``allocated`` and rounded ``lines`` CTEs, with one plan per ``partition_by`` value."""
    return f"""ordered AS (
    SELECT *, row_number() OVER turn AS funding_rank, (sum(full_cost) OVER turn - full_cost)::BIGINT AS cost_before
    FROM {source} WINDOW turn AS (PARTITION BY {partition_by} {FUNDING_ORDER_BY})),
allocated AS (
    SELECT *, CASE WHEN budget >= 0 THEN 'Optimal' ELSE 'Infeasible' END AS status,
           CASE WHEN budget >= 0 THEN greatest(0, least(full_cost, budget - cost_before)) END AS spend,
           spend / unit_cost AS area, {div_half_even("100 * spend", "unit_cost")} AS area_e2
    FROM ordered),
lines AS (
    SELECT *, area_e2 * unit_cost AS cost_e2, {div_half_even("area_e2 * risk_e4", "100")} AS impact_e4,
           area_e2 / 1e2 AS area_restored, cost_e2 / 1e2 AS cost_used, impact_e4 / 1e4 AS impact,
           coalesce({div_half_even("10 * cost_e2", "budget")}, 0) / 1e1 AS budget_pct
    FROM allocated WHERE budget >= 0)"""


SUMMARY_METRICS = f"""CASE WHEN budget >= 0 THEN 'Optimal' ELSE 'Infeasible' END AS status,
    CASE WHEN budget >= 0 THEN coalesce(sum(cost_e2), 0) / 1e2 END AS total_cost,
    CASE WHEN budget >= 0 THEN coalesce({div_half_even("10 * sum(cost_e2)", "budget")}, 0) / 1e1 END AS budget_used_pct,
    CASE WHEN budget >= 0 THEN coalesce(sum(impact_e4), 0) / 1e4 END AS total_impact,
    CASE WHEN budget >= 0 THEN count(*) FILTER (area_e2 > 0) END AS n_zones"""

DEDUP_SORT_ORDER = """sst_celsius IS NULL, data_source IS DISTINCT FROM 'NOAA_ERDDAP', sst_celsius DESC,
    bleaching_risk DESC NULLS LAST, data_source NULLS LAST"""

RESPONSES_CTE = f"""bodies AS MATERIALIZED (
    SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS document FROM grid_responses),
replies AS (
    SELECT *, CASE WHEN json_type(document, '$.table.rows[0][3]') IN {JSON_NUMBER_TYPES}
                   THEN round((document ->> '$.table.rows[0][3]')::DOUBLE * 1000)::BIGINT - 273150 END AS celsius_e3,
           {div_half_even("celsius_e3", "10")} AS celsius_e2
    FROM bodies)"""

BASELINE_E2 = div_half_even("2800000 - round(abs(lat) * 10000)::BIGINT", "1000")
