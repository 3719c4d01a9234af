"""DuckDB SQL reference implementations of the portfolio planning queries, used by the tests."""

from reefwright import sql_parts
from reefwright.sql_parts import (
    ARCHIVE_CTE,
    ARCHIVE_AND_TOPIC_CTE,
    CANDIDATES_CTE,
    SNAPSHOT_CTE,
    SNAPSHOT_CANDIDATES_CTE,
    SUMMARY_METRICS,
    ZONE_RISKS_CTE,
    allocation_ctes,
    div_half_even,
    mean_e4,
)

_CANDIDATE_CTES = f"{ARCHIVE_CTE}, {ZONE_RISKS_CTE}, {CANDIDATES_CTE}"
_PLAN_CTES = f"{_CANDIDATE_CTES}, {allocation_ctes()}"
_FUNDING_ORDER_BY = sql_parts.FUNDING_ORDER_BY
_TOTAL_BUDGET = (
    "(SELECT sum(greatest(coalesce(budget, 500000), 0)) FROM portfolios)::BIGINT"
)
_LAST_DAY = "(SELECT (max(event_time) AT TIME ZONE 'UTC')::DATE FROM reef_readings)"

_AUDIT_CTES = """areas AS (
    SELECT proposal_id, portfolio_id, reef_id, sum(area::DECIMAL(18, 2)) FILTER (reef_id IS NOT NULL) AS asked
    FROM plan_proposals GROUP BY ALL),
audited AS (
    SELECT proposal_id, portfolio_id, coalesce(sum(asked * unit_cost), 0)::DOUBLE AS total_cost,
           coalesce(sum(asked * weight_e4), 0)::DOUBLE / 1e4 AS objective,
           count(*) FILTER (asked < 0 OR asked > coalesce(max_area, 0))
             + (total_cost > coalesce(any_value(portfolios.budget), 500000))::INT AS n_violations
    FROM areas JOIN portfolios USING (portfolio_id) LEFT JOIN candidates USING (portfolio_id, reef_id)
    GROUP BY proposal_id, portfolio_id)"""

PLAN_CANDIDATES = f"""
WITH {_CANDIDATE_CTES} SELECT portfolio_id, reef_id, name, risk_score, weight, unit_cost, max_area FROM candidates"""

FUNDING_ORDER = f"""
WITH {_PLAN_CTES} SELECT portfolio_id, reef_id, funding_rank, weight, unit_cost, full_cost, cost_before FROM ordered"""

ALLOCATE_BUDGET = f"WITH {_PLAN_CTES} SELECT portfolio_id, reef_id, status, spend, area FROM allocated"

COST_PLAN = f"""
WITH {_PLAN_CTES}
SELECT portfolio_id, reef_id, name, area_restored, cost_used, risk_score, impact, budget_pct,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY impact DESC, reef_id) AS impact_rank
FROM lines"""

PLAN_SUMMARY_WITHOUT_CLOCK = f"""
WITH {_PLAN_CTES}, budgets AS (SELECT portfolio_id, coalesce(budget, 500000) AS budget FROM portfolios)
SELECT portfolio_id, budget, {SUMMARY_METRICS}
FROM budgets LEFT JOIN lines USING (portfolio_id, budget) GROUP BY portfolio_id, budget"""

SPEND_SHARE = f"""
WITH {_PLAN_CTES},
funded AS (SELECT *, sum(cost_e2) OVER (PARTITION BY portfolio_id) AS spent_e2 FROM lines WHERE area_e2 > 0)
SELECT portfolio_id, reef_id, name, area_restored, cost_used, budget_pct, impact,
       {div_half_even("1000 * cost_e2", "spent_e2")} / 1e1 AS spend_pct
FROM funded"""

UNFUNDED_ZONES = f"WITH {_PLAN_CTES} SELECT portfolio_id, reef_id, name, risk_score FROM lines WHERE area_e2 = 0"

ALLOCATE_FUNDS = f"""
WITH {_CANDIDATE_CTES}, capped AS (SELECT *, coalesce(max_funds, full_cost) AS cap FROM candidates WHERE cap >= 0)
SELECT portfolio_id, reef_id, risk_score, cap, CASE WHEN budget >= 0 THEN 'Optimal' ELSE 'Infeasible' END AS status,
       CASE WHEN budget >= 0 THEN greatest(0, least(cap, budget + cap - sum(cap) OVER turn))::BIGINT END AS funds
FROM capped WINDOW turn AS (PARTITION BY portfolio_id ORDER BY risk_e4 DESC, reef_id)"""

ALLOCATE_WITH_MINIMUMS = f"""
WITH {_CANDIDATE_CTES},
floors AS (SELECT * REPLACE (greatest(coalesce(min_area, 0), 0) AS min_area) FROM candidates),
room AS (
    SELECT *, unit_cost * (max_area - min_area) AS extra, budget - sum(unit_cost * min_area) OVER whole AS spare,
           bool_and(min_area <= max_area) OVER whole AS fits
    FROM floors WINDOW whole AS (PARTITION BY portfolio_id)),
spent AS (
    SELECT *, CASE WHEN fits AND spare >= 0
                   THEN unit_cost * min_area + greatest(0, least(extra, spare + extra - sum(extra) OVER turn))
              END::BIGINT AS spend
    FROM room WINDOW turn AS (PARTITION BY portfolio_id {_FUNDING_ORDER_BY}))
SELECT portfolio_id, reef_id, min_area, CASE WHEN spend IS NULL THEN 'Infeasible' ELSE 'Optimal' END AS status,
       spend, spend / unit_cost AS area
FROM spent"""

POOLED_ALLOCATION = f"""
WITH {_CANDIDATE_CTES},
pooled AS (SELECT * REPLACE ({_TOTAL_BUDGET} AS budget) FROM candidates), {allocation_ctes("budget", "pooled")}
SELECT reef_id, portfolio_id, funding_rank, spend, area FROM allocated"""

NESTED_ALLOCATION = f"""
WITH {_PLAN_CTES}, claims AS (SELECT * EXCLUDE (spend, area), coalesce(spend, 0) AS claim FROM allocated),
granted AS (
    SELECT *, greatest(0, least(claim, {_TOTAL_BUDGET} // 2 + claim - sum(claim) OVER ({_FUNDING_ORDER_BY})))::BIGINT AS spend
    FROM claims)
SELECT reef_id, portfolio_id, spend, spend / unit_cost AS area FROM granted"""

PROPORTIONAL_FUNDS = f"""
WITH {_CANDIDATE_CTES},
zones AS (
    SELECT a.portfolio_id, a.reef_id, a.budget, a.weight_e4, a.full_cost AS cap,
           sum(least(b.full_cost, b.weight_e4::DOUBLE * a.full_cost / a.weight_e4)) <= a.budget AS is_full
    FROM candidates a JOIN candidates b USING (portfolio_id) WHERE a.budget >= 0
    GROUP BY a.portfolio_id, a.reef_id, a.budget, a.weight_e4, a.full_cost)
SELECT portfolio_id, reef_id, cap,
       CASE WHEN is_full THEN cap
            ELSE weight_e4 * (budget - sum(cap * is_full::INT) OVER whole)
                 / sum(weight_e4 * (NOT is_full)::INT) OVER whole
       END::DOUBLE AS funds
FROM zones WINDOW whole AS (PARTITION BY portfolio_id)"""

BUDGET_SCENARIOS = f"""
WITH {_CANDIDATE_CTES}, trials AS (SELECT c.* EXCLUDE (budget), s.* FROM candidates c, scenarios s),
{allocation_ctes("scenario_id, portfolio_id", "trials")}
SELECT scenario_id, portfolio_id, budget, {SUMMARY_METRICS}
FROM (SELECT DISTINCT scenario_id, portfolio_id, budget FROM trials)
LEFT JOIN lines USING (scenario_id, portfolio_id, budget)
GROUP BY scenario_id, portfolio_id, budget"""

WORLDWIDE_BUDGET_SCENARIOS = f"""
WITH {ARCHIVE_CTE}, {SNAPSHOT_CTE}, {SNAPSHOT_CANDIDATES_CTE},
trials AS (SELECT c.* EXCLUDE (budget), s.* FROM candidates c, scenarios s), {allocation_ctes("scenario_id", "trials")}
SELECT scenario_id, budget, {SUMMARY_METRICS}
FROM scenarios LEFT JOIN lines USING (scenario_id, budget) GROUP BY scenario_id, budget"""

REJECTED_ZONES = f"""
WITH {ARCHIVE_CTE}, {SNAPSHOT_CTE},
zones AS (SELECT reef_id, max(avg_risk_score) AS risk_score, count(*) AS n_snapshot_rows FROM snapshot GROUP BY ALL)
SELECT zones.*, CASE WHEN n_snapshot_rows > 1 THEN 'several_identities' ELSE 'bad_params' END AS reason,
       coalesce(p.unit_cost, 15000) AS unit_cost, coalesce(p.max_area, 100) AS max_area
FROM zones LEFT JOIN zone_params p USING (reef_id) WHERE n_snapshot_rows > 1 OR p.unit_cost <= 0 OR p.max_area < 0"""

IMPACT_FRONTIER = f"""
WITH {_CANDIDATE_CTES},
zones AS (SELECT *, weight_e4 / (unit_cost * 10000) AS value_per_usd FROM candidates WHERE max_area > 0)
SELECT DISTINCT portfolio_id, dense_rank() OVER so_far AS step, value_per_usd, count(*) OVER so_far AS n_zones,
       (sum(full_cost) OVER so_far)::BIGINT AS budget, (sum(max_area) OVER so_far)::BIGINT AS total_area,
       sum(risk_e4 * max_area) OVER so_far / 1e4 AS total_impact
FROM zones WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY value_per_usd DESC)"""

MARGINAL_VALUE = f"""
WITH {_PLAN_CTES},
waiting AS (
    SELECT * FROM lines WHERE spend < full_cost
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY funding_rank) = 1),
idle AS (SELECT portfolio_id, (budget - sum(spend))::BIGINT AS unspent FROM lines GROUP BY portfolio_id, budget)
SELECT portfolio_id, reef_id AS next_reef_id, coalesce(weight / unit_cost, 0) AS value_per_usd,
       coalesce(full_cost - spend, 0) AS headroom, unspent
FROM idle LEFT JOIN waiting USING (portfolio_id)"""

BUDGET_FOR_TARGET = f"""
WITH {_CANDIDATE_CTES},
gains AS (SELECT *, greatest(risk_e4, 0) * max_area AS gain FROM candidates),
walked AS (SELECT *, sum(gain) OVER (PARTITION BY portfolio_id {_FUNDING_ORDER_BY}) - gain AS gain_before FROM gains),
needs AS (
    SELECT portfolio_id, target, sum(gain) / 1e4 AS max_impact, sum(gain) >= target * 10000 AS reached,
           sum(unit_cost * greatest(0, least(gain, target * 10000 - gain_before)) / weight_e4) AS money
    FROM walked, unnest([1, 10, 100, 1000]) AS targets(target) GROUP BY portfolio_id, target)
SELECT portfolio_id, target, CASE WHEN reached THEN 'Optimal' ELSE 'Infeasible' END AS status, max_impact,
       CASE WHEN reached THEN money END AS min_budget
FROM needs"""

APPROX_FUNDING_CUTOFF = f"""
WITH {_CANDIDATE_CTES},
walked AS (
    SELECT weight / unit_cost AS ratio, sum(full_cost) OVER ({_FUNDING_ORDER_BY}) AS cost,
           (sum(full_cost) OVER ())::BIGINT AS capacity
    FROM candidates)
SELECT scenario_id, budget, capacity, max(ratio) AS cutoff
FROM scenarios JOIN walked ON cost >= budget WHERE budget > 0 AND budget < capacity GROUP BY ALL"""

CONSTRAINT_TABLE = f"""
WITH {_CANDIDATE_CTES}
SELECT portfolio_id, 'budget' AS rule_id, reef_id, unit_cost::DOUBLE AS coef, '<=' AS sense, budget::DOUBLE AS rhs
FROM candidates
UNION ALL SELECT portfolio_id, 'cap:' || reef_id, reef_id, 1, '<=', max_area FROM candidates"""

AUDIT_PLANS = f"""
WITH {_CANDIDATE_CTES}, {_AUDIT_CTES}
SELECT proposal_id, portfolio_id, total_cost, n_violations, n_violations = 0 AS feasible FROM audited"""

RANK_PROPOSALS = f"""
WITH {_PLAN_CTES}, {_AUDIT_CTES},
optima AS (SELECT portfolio_id, sum(weight * area) AS best FROM allocated GROUP BY portfolio_id)
SELECT proposal_id, portfolio_id, objective, coalesce(best, 0) AS best_objective,
       objective / nullif(best, 0) AS efficiency,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY objective DESC, proposal_id) AS proposal_rank
FROM audited LEFT JOIN optima USING (portfolio_id) WHERE n_violations = 0"""

PLAN_CHANGES = f"""
WITH {ARCHIVE_AND_TOPIC_CTE},
risks AS (
    SELECT 1 AS stage, reef_id, {mean_e4("score_e4")} AS risk_e4 FROM scored WHERE archived GROUP BY reef_id
    UNION ALL SELECT 2, reef_id, {mean_e4("score_e4")} FROM scored GROUP BY reef_id),
{CANDIDATES_CTE}, {allocation_ctes("stage, portfolio_id")}
SELECT b.reef_id, b.portfolio_id, a.risk_score AS risk_before, b.risk_score AS risk_after,
       coalesce(a.spend, 0) AS spend_before, b.spend AS spend_after,
       CASE WHEN spend_before = spend_after THEN 'same' WHEN spend_before = 0 THEN 'funded'
            WHEN spend_after = 0 THEN 'dropped' ELSE 'resized' END AS change
FROM lines b LEFT JOIN lines a ON a.reef_id = b.reef_id AND a.stage = 1 WHERE b.stage = 2"""

REPLAY_DAILY_PLANS = f"""
WITH {ARCHIVE_CTE},
known AS (SELECT reef_id, score_e4, unnest(generate_series(day, {_LAST_DAY}, INTERVAL 1 DAY))::DATE AS day FROM scored),
risks AS (SELECT day, reef_id, {mean_e4("score_e4")} AS risk_e4 FROM known GROUP BY ALL),
{CANDIDATES_CTE}, {allocation_ctes("day, portfolio_id")}
SELECT day, portfolio_id, count(*) AS n_candidates, count(*) FILTER (spend > 0) AS n_funded,
       sum(spend)::BIGINT AS total_spend,
       sum(area * risk_score) AS total_impact, arg_min(reef_id, funding_rank) AS top_reef_id
FROM lines GROUP BY ALL"""

PLAN_BACKTEST = f"""
WITH {ARCHIVE_CTE},
risks AS (
    SELECT date_trunc('month', day)::DATE AS month, reef_id, {mean_e4("score_e4")} AS risk_e4
    FROM scored WHERE day IS NOT NULL GROUP BY ALL),
{CANDIDATES_CTE}, {allocation_ctes("month, portfolio_id")}
SELECT a.month, a.portfolio_id, sum(a.area * a.risk_score) AS planned_impact,
       sum(a.area * coalesce(b.risk_score, 0)) AS realised_impact,
       count(*) FILTER (a.spend > 0) AS n_funded, count(*) FILTER (a.spend > 0 AND b.spend > 0) AS n_kept
FROM lines a LEFT JOIN lines b ON b.reef_id = a.reef_id AND b.month = a.month + INTERVAL 1 MONTH
WHERE a.month < date_trunc('month', {_LAST_DAY}) GROUP BY ALL"""
