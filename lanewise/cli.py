"""Command-line interface: ``python -m lanewise COMMAND INPUT_DIR [OUTPUT_DIR]``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from lanewise.catalogue import commands, reports
from lanewise.operators.dashboard import BREAKDOWN_DIMENSIONS
from lanewise.operators.metrics import ALL_METRICS
from lanewise.operators.saved_views import PANELS, VIEW_METRICS
from lanewise.session import build_session
from lanewise.sources.warehouse import Warehouse


def _parse_filters(text: str) -> dict[str, Any]:
    filters = json.loads(text)
    date_range = [
        day and dt.date.fromisoformat(day) for day in filters.get("date_range") or ()
    ]
    return {**filters, "date_range": date_range}


# A command exposes an option only if its function has a parameter with the same name.
_OPTIONS = {
    "every": {
        "help": "keep running, with a micro-batch at this interval, such as '1 minute'"
    },
    "run_id": {
        "help": "the run to start or resume; by default it follows from the input files"
    },
    "cutoff": {
        "type": dt.date.fromisoformat,
        "help": "learn only from before this date",
    },
    "carriers": {"nargs": "+", "help": "the carriers that get a column"},
    "query": {
        "help": "the SQL to run; by default, GMV and fee revenue per order status"
    },
    "reuse_mart": {
        "action": "store_true",
        "help": "take the mart already in the output folder",
    },
    "filters": {
        "type": _parse_filters,
        "help": "JSON with date_range, cities, categories or carriers",
    },
    "metric": {
        "choices": list(VIEW_METRICS),
        "help": "what the series and the breakdown show",
    },
    "metrics": {
        "nargs": "+",
        "choices": ALL_METRICS,
        "help": "the metrics that get a column",
    },
    "breakdown": {"choices": BREAKDOWN_DIMENSIONS, "help": "what the breakdown is by"},
    "panels": {
        "nargs": "+",
        "choices": PANELS,
        "help": "the panels to give; by default all",
    },
    "min_orders": {
        "type": int,
        "help": "the deliveries that a group needs to be judged",
    },
    "days": {"type": int, "help": "the days within which another order is a repeat"},
    "days_per_commit": {"type": int, "help": "the days of a backlog to apply at once"},
    "reports": {
        "type": json.loads,
        "help": "JSON that maps report names to their options",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query or job, using its docstring as help text."""
    parser = argparse.ArgumentParser(
        "lanewise", description="Marketplace and delivery analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands().items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        parameters = inspect.signature(function).parameters
        subparser.add_argument(
            "input_dir", help="folder with the input tables or CSV exports"
        )
        subparser.add_argument(
            "output_dir",
            nargs=None if "output_dir" in parameters else "?",
            help="folder in which results are stored",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        if name in reports():
            subparser.add_argument(
                "--current", help="folder whose stored tables take precedence"
            )
        for option in _OPTIONS:
            if option in parameters:
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Jobs write their own tables; a query's result is published under its name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)

    spark = build_session(args.master)
    function = commands()[args.command]
    parameters = inspect.signature(function).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    current_dir = getattr(args, "current", None)
    result = function(
        spark,
        [current_dir, args.input_dir] if current_dir else args.input_dir,
        **options,
    )
    if args.output_dir and "output_dir" not in options:
        result = Warehouse(spark, args.output_dir).publish(args.command, result)
    if args.show:
        result.show(args.show, truncate=False)
