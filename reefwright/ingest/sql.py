"""DuckDB SQL reference implementations of the ingestion queries, used by the tests."""

from reefwright.sql_parts import MESSAGES_CTE, READING_COLUMNS, RESPONSES_CTE

LOAD_ZONE_CATALOGUE = """
SELECT reef_id, name, lat, lon, coalesce(p.unit_cost, 15000) AS unit_cost, coalesce(p.max_area, 100) AS max_area,
       CASE WHEN z.reef_id IS NULL THEN 'uncatalogued'
            WHEN lat IS NULL OR lon IS NULL OR abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position'
            WHEN p.unit_cost <= 0 OR p.max_area < 0 THEN 'bad_params'
            WHEN p.unit_cost IS NULL OR p.max_area IS NULL THEN 'defaulted' ELSE 'ok' END AS status
FROM reef_zones z FULL JOIN zone_params p USING (reef_id)"""

REQUEST_GRID = """
SELECT reef_id, tick AT TIME ZONE 'UTC' AS event_time,
       printf('https://sst.example/grid.json?analysed_sst[(%sT00:00:00Z)][(%.4f):1:(%.4f)][(%.4f):1:(%.4f)]',
              tick::DATE::VARCHAR, lat + 0, lat + 0, lon + 0, lon + 0) AS url
FROM reef_zones, generate_series(TIMESTAMP '2025-05-01 06:00', TIMESTAMP '2025-05-14 06:00', INTERVAL 1 DAY)
    AS ticks(tick)"""

PARSE_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT reef_id, event_time, celsius_e2 / 1e2 AS sst_celsius,
       CASE WHEN status_code IS NULL THEN 'no_reply' WHEN status_code <> 200 THEN 'http_error'
            WHEN celsius_e2 IS NULL THEN 'no_value' ELSE 'ok' END AS outcome
FROM replies"""

DECODE_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT msg_id, {READING_COLUMNS}, stamp AS "timestamp" FROM messages WHERE reef_id IS NOT NULL"""
