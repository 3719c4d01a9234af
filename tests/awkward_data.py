"""Small input tables full of awkward rows. Everything here, the corrupted text too, is made up for the tests."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from reefwright import schemas
from reefwright.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table, parse_utc

ARCHIVE_START = parse_utc("2025-01-20T00:00")
TOPIC_START = parse_utc("2025-04-01T00:00")

# Synthetic corrupted messages.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"ping",
    b"[1]",
    b"null",
    b"{}",
    b'{"reef_id": "Z01", "lat"',
    b"\x80\xff",
]


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write the tables to a data directory as Parquet. Omitted tables are written empty."""
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    zones = _generate_zones(rng)
    reef_ids = [zone[0] for zone in zones]
    problems, constraints = generate_linear_problems(rng, 150)
    return {
        "reef_zones": zones,
        "reef_readings": _generate_readings(rng, zones, ARCHIVE_START, 70),
        "reef_messages": _generate_messages(
            rng, _generate_readings(rng, zones, TOPIC_START - timedelta(days=2), 22)
        ),
        "grid_responses": _generate_responses(rng, reef_ids),
        "zone_params": [
            _generate_zone_params(rng, reef_id)
            for reef_id in [*reef_ids[2:], "uncatalogued"]
        ],
        "portfolios": [
            (1, 9_000_000),
            (2, None),
            (3, 0),
            (4, -1),
            (5, 10**12),
            (6, 10_000),
            (7, 5),
        ],
        "scenarios": list(enumerate([-5, 0, 80, 10_000, 10_000, 3_000_000, 10**13])),
        "fallback_risk": [
            (*zone[:4], 27.0, 0.0, rng.choice([None, 0.0, 0.0005, 0.02, 0.03, -0.1]))
            for zone in zones
        ],
        "plan_proposals": _generate_proposals(rng, zones),
        "lp_problems": problems,
        "lp_constraints": constraints,
        "lp_points": _generate_points(rng, problems),
    }


def _inject_nulls(rng: random.Random, values: tuple, null_rate: float = 0.03) -> tuple:
    return tuple(None if rng.random() < null_rate else value for value in values)


def _inject_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_zones(rng: random.Random) -> list[tuple]:
    across_date_line = [
        (-17.0, round((179.9 + 0.04 * step + 180) % 360 - 180, 4)) for step in range(12)
    ]
    around_pole = [(89.99, lon) for lon in (-120.0, 0.0, 120.0)]
    scattered = [
        (round(rng.uniform(9.9, 10.1), 4), round(rng.uniform(-0.1, 0.1), 4))
        for _ in range(14)
    ]
    positions = [
        *across_date_line,
        *around_pole,
        *scattered,
        *[(10.05, 0.0)] * 5,
        (None, 1.0),
        (0.0, None),
        (95.0, 0.0),
    ]
    names = [
        "Great Barrier Reef Cay",
        "great barrier reef",
        'Récif "Été"\nNord',
        " padded ",
        "\U0001fab8",
        "Ａ",
        None,
    ]
    return [
        (
            f"Z{index:02}",
            rng.choice(names),
            lat,
            lon,
            rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 99, None]),
        )
        for index, (lat, lon) in enumerate(positions)
    ]


def _generate_zone_params(rng: random.Random, reef_id: str) -> tuple:
    unit_cost = rng.choice(
        [10_000, 15_000, 15_000, 16_000, 16_000, 20_000, 31_001, None, 0]
    )
    max_area = rng.choice([0, 1, 7, 20, 20, 150, 150, None, -1])
    return (
        reef_id,
        unit_cost,
        max_area,
        rng.choice([None, None, -1, 0, 0, 1]),
        rng.choice([None, -1, 0, 250_000]),
    )


def _generate_readings(
    rng: random.Random, zones: list[tuple], start, n_days: int
) -> list[tuple]:
    rows = []
    for reef_id, name, lat, lon, _ in [
        *zones[:-4],
        *zones[-3:],
        *[zones[0]] * 6,
        ("z01 ", "stray", 1.0, 1.0, None),
    ]:
        mean_sst = rng.choice([25.0, 27.2, 28.0, 28.9, 29.3])
        stddev = rng.choice([0.0, 0.5, 0.5])
        for day in range(rng.choice([0, 0, 5]), n_days - rng.choice([0, 0, 9])):
            if rng.random() < 0.2:
                continue
            sst = rng.choice(
                [round(rng.gauss(mean_sst, stddev), 2)] * 60
                + [29.0, mean_sst + 3, 301.15, -245.0]
            )
            bleaching_risk = rng.choice(
                [round(min(max((sst - 29) / 2, 0), 1), 4)] * 40 + [-0.0951, 1.2503]
            )
            source = rng.choice(["NOAA_ERDDAP"] * 8 + ["mock", "Mock"])
            event_time = start + timedelta(
                days=day,
                hours=rng.choice([0, 6, 6]),
                microseconds=rng.choice([0, 0, 0, -1]),
            )
            is_renamed = reef_id == "Z03" and day // 10 % 2
            row = (
                reef_id,
                "renamed" if is_renamed else name,
                lat,
                lon,
                *_inject_nulls(rng, (sst, bleaching_risk, source, event_time)),
            )
            rows.append(_inject_nulls(rng, row) if reef_id == "Z00" else row)
    return _inject_duplicates(rng, rows)


def _generate_messages(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    messages = [
        (TOPIC_START + timedelta(days=day), value)
        for day in (0, 9)
        for value in MALFORMED_PAYLOADS
    ]
    for *fields, event_time in readings:
        body = dict(
            zip(
                schemas.column_names(schemas.MESSAGE_BODY),
                [*fields, event_time and event_time.isoformat()],
            )
        )
        edge_case_overrides = [
            {"sst_celsius": "30.5"},
            {"lat": [1]},
            {"reef_id": 7},
            {"relay": {"reef_id": "R"}},
            {"timestamp": "n/a"},
        ]
        body |= rng.choice(edge_case_overrides + [{}] * 60)
        delay = timedelta(hours=rng.choice([0] * 12 + [18, 24, 25, 48, 200]))
        messages.append(
            (
                (event_time or TOPIC_START) + delay,
                json.dumps(body, ensure_ascii=rng.random() < 0.5).encode(),
            )
        )
    rng.shuffle(messages)
    return [(msg_id, *message) for msg_id, message in enumerate(messages)]


def _generate_responses(rng: random.Random, reef_ids: list[str]) -> list[tuple]:
    sst_values = [302.155, 302.165, 301, 304.999, 28.5, "302.1", None]
    bodies = [
        json.dumps({"table": {"rows": [["t", 0, 0, sst], ["t", 0, 0, 1]]}})
        for sst in sst_values
    ]
    bodies += [
        None,
        "<html>",
        '{"table": {"rows": []}}',
        '{"table": {"rows": [["t", 0]]}}',
        bodies[0][:-2],
        bodies[0] + "x",
    ]
    times = [
        parse_utc("2025-05-01T06:00") + timedelta(days=day, hours=hours)
        for day in (0, 1, 4)
        for hours in (0, 17)
    ]
    statuses = [200] * 5 + [503, None]
    rows = [
        tuple(map(rng.choice, ([*reef_ids, "unknown"], times, statuses, bodies)))
        for _ in range(400)
    ]
    return _inject_duplicates(rng, rows)


def _generate_proposals(rng: random.Random, zones: list[tuple]) -> list[tuple]:
    rows = []
    for proposal_id in range(90):
        portfolio_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 7, 99])
        portfolio_reef_ids = [zone[0] for zone in zones if zone[4] == portfolio_id]
        for _ in range(rng.randint(1, 3)):
            area = rng.choice([0.0, 0.1, 0.2, 0.7, 1.0, 7.0, 20.0, 20.01, -0.1, None])
            rows.append(
                (
                    proposal_id // 2,
                    portfolio_id,
                    rng.choice([*portfolio_reef_ids, *portfolio_reef_ids, "Z05", None]),
                    area,
                )
            )
    return _inject_duplicates(rng, rows)


def generate_linear_problems(
    rng: random.Random, count: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate LPs with small integer coefficients, so ties, parallel constraints and degenerate vertices are common."""
    problems = [(-1, True, [], None)]
    constraints = [(-2, 0, [1.0], "<=", 1.0)]
    for problem_id in range(count):
        n_vars = rng.choice([1, 2, 2, 2, 2, 3])
        mixed_bounds = rng.choices([">=0", "<=0", "free"], k=n_vars)
        bounds = rng.choice(
            [None] * 8
            + [[">=0"] * n_vars] * 4
            + [mixed_bounds] * 6
            + [[None] * n_vars, [">= 0"] * n_vars, []]
        )
        objective = [float(rng.randint(-1, 2)) for _ in range(n_vars)]
        problems.append(
            (
                problem_id,
                rng.choice([True, False, None]),
                _inject_nulls(rng, objective, 0.01),
                bounds,
            )
        )
        first_row = rng.choice([0, 0, 0, 0, 254, -3, 10**6])
        for row_no in range(first_row, first_row + rng.randint(0, 5)):
            coefs = [
                float(rng.randint(-1, 2)) for _ in range(n_vars - (rng.random() < 0.01))
            ]
            sense_and_rhs = (
                rng.choice(["<="] * 60 + [">="] * 25 + ["="] * 10 + ["<"]),
                float(rng.randint(-1, 6)),
            )
            constraints.append(
                (
                    problem_id,
                    row_no,
                    _inject_nulls(rng, coefs, 0.005),
                    *_inject_nulls(rng, sense_and_rhs, 0.005),
                )
            )
    return problems, _inject_duplicates(rng, constraints)


def _generate_points(rng: random.Random, problems: list[tuple]) -> list[tuple]:
    values = [0.0, 1.0, 2.0, -1.0, 1 + 1e-10, 1 + 1e-7, -1e-10] * 9 + [None]
    sampled_problems = rng.choices(
        [*problems, *[problems[5]] * 40, (10**6, None, [1.0], None)], k=400
    )
    return [
        (
            point_id,
            problem[0],
            rng.choices(values, k=len(problem[2]) + (rng.random() < 0.03)),
        )
        for point_id, problem in enumerate(sampled_problems)
    ]
