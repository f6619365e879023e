"""Command-line interface with one command per job, for scheduled or manual runs.

Every command prints its report and exits with status 1 if a step failed.
"""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from inspect import getdoc, signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from catalake import commands
from catalake.catalog import discover_queries
from catalake.outcomes import JobResult
from catalake.serving.dashboard import PANELS
from catalake.session import get_session
from catalake.silver.listings import Batch

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    master = options.pop("master")
    max_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("catalake").setLevel(logging.INFO)

    command = commands.COMMANDS[name]
    if "spark" in signature(command).parameters:
        options["spark"] = get_session(f"catalake-{name}", master)
    try:
        result = command(**options)
    except AnalysisException as error:
        log.error("%s could not start: %s", name, error)
        return 1

    if isinstance(result, JobResult):
        result.report.show(max_rows, truncate=False)
        for failure in result.failures:
            log.error("%s failed: %s", failure.name, failure.reason)
        return 1 if result.failures else 0
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    else:
        print(result)
    return 0


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"'{text}' is not a date such as 2025-03-16"
        ) from None


def _parse_batch(text: str) -> Batch:
    return text if text in ("all", "latest") else _parse_date(text)


def _build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each command's options from its function signature."""
    date_kwargs = {"type": _parse_date, "metavar": "DATE"}
    today = datetime.now(UTC).date()
    options = {
        "input_dir": (
            "--input",
            {"required": True, "help": "folder of the input tables"},
        ),
        "lake_dir": ("--lake", {"required": True, "help": "folder of the lake"}),
        "export_dir": ("--to", {"required": True, "help": "folder for the CSV files"}),
        "output_dir": (
            "--output",
            {"help": "new folder in which to store the whole result as Parquet"},
        ),
        "day": (
            "--date",
            {**date_kwargs, "default": today, "help": "default: today in UTC"},
        ),
        "start": ("--start", {**date_kwargs, "required": True, "help": "first day"}),
        "end": (
            "--end",
            {**date_kwargs, "required": True, "help": "last day, inclusive"},
        ),
        "since": (
            "--since",
            {**date_kwargs, "help": "leave out the hits of earlier days"},
        ),
        "batch": (
            "--batch",
            {
                "type": _parse_batch,
                "default": "all",
                "help": "'all' (default), 'latest' or a date",
            },
        ),
        "restart": (
            "--restart",
            {
                "action": "store_true",
                "help": "start over instead of resuming a stopped run",
            },
        ),
        "url": ("--url", {"required": True, "help": "JDBC address of the database"}),
        "every": (
            "--every",
            {"help": "keep running at this interval, such as '5 minutes'"},
        ),
        "limit": ("--limit", {"type": int, "help": "length of a ranked list"}),
        "task": ("--task", {"help": "only models of this task"}),
    }
    choice_kwargs = {"metavar": "NAME", "help": "%(choices)s"}
    positionals = {
        "stream_name": {**choice_kwargs, "choices": commands.STREAMS},
        "panel": {**choice_kwargs, "choices": PANELS},
        "query_name": {**choice_kwargs, "choices": discover_queries()},
        "statement": {"help": "a Spark SQL statement"},
    }

    parser = argparse.ArgumentParser(prog="catalake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, spark-submit decides"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print (default: 100)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in commands.COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(command).splitlines()[0], description=getdoc(command)
        )
        for parameter in signature(command).parameters:
            if parameter in positionals:
                subparser.add_argument(parameter, **positionals[parameter])
            elif parameter != "spark":
                flag, kwargs = options[parameter]
                subparser.add_argument(flag, dest=parameter, **kwargs)
    return parser
