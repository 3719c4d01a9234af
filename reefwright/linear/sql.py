"""Brute-force DuckDB SQL reference implementations of the validation checks and two-variable solvers, used in tests."""

_VALIDATION_CTES = """rules AS (SELECT DISTINCT * FROM lp_constraints),
checked AS (
    SELECT problem_id, is_max, objective, bounds, len(objective)::INT AS n_vars, count(row_no) AS n_constraints,
           CASE WHEN len(objective) = 0 OR list_count(objective) < len(objective) THEN 'bad_objective'
                WHEN len(bounds) <> len(objective) OR list_count(bounds) < len(bounds)
                     OR NOT list_has_all(['>=0', '<=0', 'free'], bounds) THEN 'bad_bounds'
                WHEN count(row_no) > count(*) FILTER (rhs IS NOT NULL AND sense IN ('<=', '>=', '=')
                     AND len(coefs) = len(objective) AND list_count(coefs) = len(coefs)) THEN 'bad_constraint'
                ELSE 'ok' END AS shape
    FROM lp_problems LEFT JOIN rules USING (problem_id) GROUP BY problem_id, is_max, objective, bounds)"""


def _violation_predicate(lhs: str, rhs: str) -> str:
    residual = f"{lhs} - {rhs}"
    return f"((sense <> '>=' AND {residual} > 1e-9) OR (sense <> '<=' AND {residual} < -1e-9))"


_VERTEX_CTES = f"""{_VALIDATION_CTES},
planar AS (
    SELECT problem_id, objective[1] AS c1, objective[2] AS c2, CASE WHEN is_max THEN 1 ELSE -1 END AS direction
    FROM checked WHERE shape = 'ok' AND n_vars = 2 AND coalesce(bounds = ['>=0', '>=0'], true)),
lines AS (
    SELECT problem_id, coefs[1] AS a1, coefs[2] AS a2, rhs AS b FROM rules SEMI JOIN planar USING (problem_id)
    UNION SELECT problem_id, 1, 0, 0 FROM planar UNION SELECT problem_id, 0, 1, 0 FROM planar),
crossings AS (
    SELECT problem_id, p.a1 * q.a2 - p.a2 * q.a1 AS det, (p.b * q.a2 - p.a2 * q.b) / det AS u,
           (p.a1 * q.b - p.b * q.a1) / det AS v
    FROM lines p JOIN lines q USING (problem_id) WHERE det >= 1e-9),
points AS (
    SELECT problem_id, greatest(u, 0) AS u, greatest(v, 0) AS v FROM crossings c WHERE c.u >= -1e-9 AND c.v >= -1e-9),
corners AS (
    SELECT problem_id, direction, round(u, 9) AS x1, round(v, 9) AS x2, min(c1 * u + c2 * v) AS f,
           max(u) AS far1, max(v) AS far2
    FROM points JOIN planar USING (problem_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM rules WHERE rules.problem_id = points.problem_id
            AND {_violation_predicate("coefs[1] * u + coefs[2] * v", "rhs")})
    GROUP BY ALL)"""

_RAY_CTES = f"""directions AS (
    SELECT problem_id, abs(a1) / (abs(a1) + abs(a2)) AS share, direction * (c1 * (1 - share) + c2 * share) AS rate
    FROM lines JOIN planar USING (problem_id)
    WHERE a1 * a2 <= 0 AND a1 <> a2 AND NOT EXISTS (
        SELECT 1 FROM rules WHERE rules.problem_id = lines.problem_id
            AND {_violation_predicate("coefs[1] * abs(a2) + coefs[2] * abs(a1)", "0")})),
rays AS (
    SELECT problem_id, max(rate) AS gain, max([share, rate]) AS steepest, min([share, rate]) AS flattest
    FROM directions GROUP BY problem_id)"""

VALIDATE_PROBLEMS = f"WITH {_VALIDATION_CTES} SELECT problem_id, n_vars, n_constraints, shape AS status FROM checked"

AUDIT_POINTS = f"""
WITH {_VALIDATION_CTES},
usable AS MATERIALIZED (
    SELECT point_id, problem_id, coords, bounds FROM lp_points JOIN checked USING (problem_id)
    WHERE shape = 'ok' AND len(coords) = n_vars AND list_count(coords) = n_vars),
terms AS (
    SELECT point_id, row_no, sense, rhs, unnest(coefs) * unnest(coords) AS term FROM usable
    LEFT JOIN rules USING (problem_id)),
sides AS (SELECT point_id, sense, rhs, sum(term) AS lhs FROM terms GROUP BY point_id, row_no, sense, rhs),
broken AS (SELECT point_id, count(*) FILTER ({_violation_predicate("lhs", "rhs")}) AS n_violations FROM sides GROUP BY point_id),
bounded AS (
    SELECT point_id, bool_and(CASE bound WHEN 'free' THEN true WHEN '<=0' THEN x <= 1e-9 ELSE x >= -1e-9 END)
        AS in_bounds
    FROM (SELECT point_id, unnest(coords) AS x, unnest(bounds) AS bound FROM usable) GROUP BY point_id)
SELECT point_id, problem_id, n_violations, n_violations = 0 AS feasible, in_bounds
FROM lp_points LEFT JOIN broken USING (point_id) LEFT JOIN bounded USING (point_id)"""

FEASIBLE_VERTICES = f"""
WITH {_VERTEX_CTES}
SELECT problem_id, (row_number() OVER (PARTITION BY problem_id ORDER BY x1, x2))::INT AS vertex_no, x1, x2,
       round(f, 9) AS f_value
FROM corners"""

BEST_VERTEX = f"""
WITH {_VERTEX_CTES},
optima AS (
    SELECT problem_id, count(*) AS n, min([x1, x2, round(f, 9)]) AS best
    FROM (SELECT * FROM corners QUALIFY direction * f >= max(direction * f) OVER (PARTITION BY problem_id) - 1e-9)
    GROUP BY problem_id),
{_RAY_CTES},
solved AS (
    SELECT problem_id, CASE WHEN gain > 1e-9 THEN NULL ELSE best END AS point,
           CASE WHEN n IS NULL THEN 'Infeasible' WHEN gain > 1e-9 THEN 'Unbounded'
                WHEN n > 1 OR gain >= -1e-9 THEN 'Optimal (infinite solutions)' ELSE 'Optimal' END AS status
    FROM planar LEFT JOIN optima USING (problem_id) LEFT JOIN rays USING (problem_id))
SELECT problem_id, status, point[1] AS x1, point[2] AS x2, point[3] AS f_value FROM solved"""

FEASIBLE_OUTLINE = f"""
WITH {_VERTEX_CTES}, {_RAY_CTES},
anchored AS (
    SELECT *, direction * f >= max(direction * f) OVER whole - 1e-9 AND coalesce(gain, 0) <= 1e-9 AS is_optimal,
           min([coalesce(steepest[1] * x1 - (1 - steepest[1]) * x2, 0), x1, x2]) OVER whole AS anchor,
           coalesce(steepest[1], 1) AS s, count(*) OVER whole AS n
    FROM corners LEFT JOIN rays USING (problem_id) WINDOW whole AS (PARTITION BY problem_id)),
ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY problem_id
        ORDER BY [dx, dy] <> [0, 0], atan2((1 - s) * dx + s * dy, s * dx - (1 - s) * dy)) AS turn
    FROM (SELECT *, x1 - anchor[2] AS dx, x2 - anchor[3] AS dy FROM anchored)),
steps AS (
    SELECT *, turn + (gain IS NOT NULL)::INT AS step, NULL::DOUBLE[] AS ray FROM ordered
    UNION ALL SELECT *, 1, steepest FROM ordered WHERE turn = 1 AND gain IS NOT NULL
    UNION ALL SELECT *, n + 2, flattest FROM ordered WHERE turn = n AND gain IS NOT NULL)
SELECT problem_id, step::INT AS outline_no, x1, x2, 1 - ray[1] AS ray_x1, ray[1] AS ray_x2, round(f, 9) AS f_value,
       is_optimal AND coalesce(abs(ray[2]), 0) <= 1e-9 AS is_optimal
FROM steps"""

BOUNDARY_LINES = f"""
WITH {_VERTEX_CTES}, {_RAY_CTES},
frames AS (
    SELECT problem_id, greatest(1.4 * max(far1), max(far1) + 1, 2) AS x1_max,
           greatest(1.4 * max(far2), max(far2) + 1, 2) AS x2_max, direction * max(direction * f) AS optimum
    FROM corners GROUP BY problem_id, direction),
drawn AS (
    SELECT problem_id, row_no, sense, coefs[1] AS a1, coefs[2] AS a2, rhs FROM rules
    UNION ALL SELECT problem_id, NULL, NULL, c1, c2, optimum
    FROM frames JOIN planar USING (problem_id) LEFT JOIN rays USING (problem_id)
    WHERE abs(c2) > 1e-9 AND coalesce(gain, 0) <= 1e-9),
placed AS (
    SELECT *, CASE WHEN abs(a2) > 1e-9 THEN [0, rhs / a2, x1_max, (rhs - a1 * x1_max) / a2]
                   WHEN abs(a1) > 1e-9 THEN [rhs / a1, 0, rhs / a1, x2_max] ELSE [0, 0, 0, x2_max] END AS raw,
           [CASE WHEN abs(x) < 1e-7 THEN 0 ELSE x END FOR x IN raw] AS ends
    FROM drawn JOIN frames USING (problem_id))
SELECT problem_id, row_no, sense, ends[1] AS x1_from, ends[2] AS x2_from, ends[3] AS x1_to, ends[4] AS x2_to,
       x1_max, x2_max
FROM placed"""

STANDARDIZE_PROBLEMS = f"""
WITH {_VALIDATION_CTES},
given AS (
    SELECT problem_id, row_no, coefs, sense, rhs, CASE WHEN rhs < 0 THEN -1 ELSE 1 END::DOUBLE AS turn FROM rules
    UNION ALL SELECT problem_id, NULL, objective, NULL, NULL, CASE WHEN is_max THEN -1 ELSE 1 END FROM checked)
SELECT problem_id, row_no,
       [turn * CASE bounds[i] WHEN '<=0' THEN -coefs[i] ELSE coefs[i] END FOR i IN range(1, n_vars + 1)]
           || [-turn * coefs[i] FOR i IN range(1, n_vars + 1) IF bounds[i] = 'free'] AS coefs,
       CASE WHEN sense <> '=' THEN count(nullif(sense, '=')) OVER (PARTITION BY problem_id ORDER BY row_no) END::INT
           AS slack_no,
       CASE sense WHEN '<=' THEN turn WHEN '>=' THEN -turn END AS slack_coef, abs(rhs) AS rhs
FROM given JOIN checked USING (problem_id) WHERE shape = 'ok'"""
