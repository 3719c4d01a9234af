"""Spark DDL schemas for the input tables and the datasets shared between jobs."""

ZONE_IDENTITY_COLUMNS = ("reef_id", "name", "lat", "lon")

_IDENTITY_FIELDS = "reef_id string, name string, lat double, lon double"
_MEASURE_FIELDS = "sst_celsius double, bleaching_risk double, data_source string"

MESSAGE_BODY = f"{_IDENTITY_FIELDS}, {_MEASURE_FIELDS}, timestamp string"
MESSAGES = "msg_id bigint, received_at timestamp, value binary"
READINGS = f"{_IDENTITY_FIELDS}, {_MEASURE_FIELDS}, event_time timestamp"
RESPONSES = "reef_id string, event_time timestamp, status_code int, body string"
SNAPSHOT = f"{_IDENTITY_FIELDS}, avg_sst double, avg_bleaching_risk double, avg_risk_score double"

ZONES = f"{_IDENTITY_FIELDS}, portfolio_id bigint"
ZONE_PARAMS = "reef_id string, unit_cost bigint, max_area bigint, min_area bigint, max_funds bigint"
PORTFOLIOS = "portfolio_id bigint, budget bigint"
SCENARIOS = "scenario_id bigint, budget bigint"
PROPOSALS = "proposal_id bigint, portfolio_id bigint, reef_id string, area double"

PROBLEMS = (
    "problem_id bigint, is_max boolean, objective array<double>, bounds array<string>"
)
CONSTRAINTS = (
    "problem_id bigint, row_no int, coefs array<double>, sense string, rhs double"
)
POINTS = "point_id bigint, problem_id bigint, coords array<double>"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [field.split()[0] for field in schema.split(",")]
