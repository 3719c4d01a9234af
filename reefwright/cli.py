"""Reef heat-stress monitoring and restoration budgeting on Apache Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from reefwright import schemas
from reefwright.commands import COMMANDS, STREAMS
from reefwright.jobs.daily_run import STEPS
from reefwright.jobs.planning import InfeasiblePlan
from reefwright.jobs.scoring import UnusableSnapshot
from reefwright.named_queries import get_all_queries
from reefwright.session import get_or_create_session
from reefwright.sources.scans import scan
from reefwright.sources.stored import TableNotWritten
from reefwright.sources.topics import open_topic

_MODEL_QUERIES = [
    name
    for name, query in get_all_queries().items()
    if "model_path" in inspect.signature(query).parameters
]

# Options that take a Parquet path. The command receives the table as a DataFrame with the given schema.
_TABLE_SCHEMAS = {
    "zones": schemas.ZONES,
    "params": schemas.ZONE_PARAMS,
    "responses": schemas.RESPONSES,
    "readings": schemas.READINGS,
    "fallback": schemas.SNAPSHOT,
}

_OPTIONS = {
    "zones": {"help": "Parquet zone catalogue"},
    "params": {"help": "Parquet table of cost and area per zone"},
    "responses": {"help": "Parquet table of the temperature service's replies"},
    "readings": {"help": "Parquet archive of readings"},
    "fallback": {"help": "Parquet table of risks to use while no snapshot exists"},
    "topic": {"help": "kafka://host:port/name, or a folder"},
    "snapshot": {"help": "folder of the stored risk snapshot"},
    "output": {"help": "folder for the results"},
    "data_dir": {"help": "folder with the input tables as <table>.parquet"},
    "grid_url": {
        "help": "address of the gridded temperature service, up to the question mark"
    },
    "unit": {"help": "unit of the service's temperatures", "choices": ("K", "C")},
    "day": {"help": "UTC day as YYYY-MM-DD", "type": date.fromisoformat},
    "first_day": {"help": "first UTC day as YYYY-MM-DD", "type": date.fromisoformat},
    "last_day": {"help": "last UTC day as YYYY-MM-DD", "type": date.fromisoformat},
    "budget": {"help": "budget in USD (default %(default)s)", "type": int},
    "until": {"help": "last step to run", "choices": STEPS},
    "retries": {
        "help": "further attempts at a failed step (default %(default)s)",
        "type": int,
    },
    "retry_delay": {
        "help": "seconds between attempts (default %(default)s)",
        "type": float,
    },
    "job": {"help": "which table to keep", "choices": list(STREAMS)},
    "once": {
        "help": "stop after what has arrived, instead of running every minute",
        "action": "store_true",
    },
    "topic_ended": {
        "help": "no more messages will ever come, so close the last weeks too",
        "action": "store_true",
    },
    "polls": {
        "help": "Parquet folder in which the temperature service's replies arrive"
    },
    "model": {"help": "which model to fit", "choices": _MODEL_QUERIES},
    "name": {
        "help": "a name from the 'queries' command",
        "choices": list(get_all_queries()),
        "metavar": "NAME",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    try:
        command(**_resolve_arguments(command, arguments))
    except (InfeasiblePlan, TableNotWritten, UnusableSnapshot) as error:
        print(f"reefwright: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reefwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name == "spark":
                continue
            option_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(name)}", **_OPTIONS[name], **option_kwargs
            )
            if name == "topic":
                subparser.add_argument(
                    "--topic-options",
                    type=_read_options,
                    help="file of key=value lines for the topic",
                )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _read_options(path: str) -> dict[str, str]:
    """Read connection options from a key=value file, which keeps credentials out of process lists."""
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {key.strip(): value.strip() for key, _, value in pairs}


def _resolve_arguments(command: Callable[..., None], arguments: dict) -> dict:
    """Resolve table paths to DataFrames and topic URIs to topics. The Spark session is created only if needed."""
    resolved = dict(arguments)
    if "spark" in inspect.signature(command).parameters:
        resolved["spark"] = get_or_create_session()
    if "topic" in resolved:
        resolved["topic"] = open_topic(
            get_or_create_session(), resolved["topic"], resolved.pop("topic_options")
        )
    for name, schema in _TABLE_SCHEMAS.items():
        if resolved.get(name):
            resolved[name] = scan(get_or_create_session(), schema, resolved[name])
    return resolved
