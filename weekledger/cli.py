"""Command-line interface: ``weekledger <job> --source ... [options]``, with one subcommand per job.

Options are generated from each job's keyword-only parameters, and help from the first line of its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from weekledger.jobs import JOBS
from weekledger.periods import AsOf
from weekledger.session import build_session
from weekledger.sinks.tables import write_table
from weekledger.sources.database import Database
from weekledger.sources.tables import TABLES, Source
from weekledger.streaming.batches import Pace

# Options whose argparse settings cannot be inferred from the type of their default value.
_OPTION_SPECS = {
    "recipient": {"help": "the address to record for the report's mail"},
    "first_cutoff": {
        "type": date.fromisoformat,
        "help": "default: 1 January of the last cutoff's year",
    },
    "last_cutoff": {"type": date.fromisoformat},
    "batch_ends": {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "help": "load times at which to cut batches",
    },
    "segments": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="weekledger", description="Weekly revenue reporting on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_shared_options(subparser)
        for name, default in _keyword_defaults(job).items():
            _add_job_option(subparser, name, default)
    return parser


def _keyword_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="a folder of tables, or a jdbc: URL"
    )
    parser.add_argument("--output", required=True, help="the folder to write to")
    parser.add_argument(
        "--table",
        type=_table_and_path,
        action="append",
        metavar="NAME=PATH",
        help="read this table from elsewhere, such as from another job's output",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print; default: 20",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON with user, password and the like",
    )
    parser.add_argument(
        "--jdbc-slices",
        type=int,
        default=Database.slices,
        metavar="N",
        help="connections per table",
    )


def _add_job_option(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    if isinstance(default, AsOf):
        help_text = f"the day of the run, or 'today'; data count up to the day before; default: {default.run_date}"
        parser.add_argument(
            "--run-date",
            dest=name,
            type=_as_of,
            default=default,
            metavar="DATE",
            help=help_text,
        )
    elif isinstance(default, Pace):
        parser.add_argument(
            "--every",
            help="keep running, and look for new files this often, such as '5 minutes'",
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=default.files_per_batch, metavar="N"
        )
    else:
        inferred_spec = (
            {"action": argparse.BooleanOptionalAction}
            if isinstance(default, bool)
            else {"type": type(default)}
        )
        settings = {
            "default": default,
            "help": "default: %(default)s",
            **_OPTION_SPECS.get(name, inferred_spec),
        }
        parser.add_argument(f"--{name.replace('_', '-')}", **settings)


def _as_of(text: str) -> AsOf:
    return AsOf(date.today() if text == "today" else date.fromisoformat(text))


def _table_and_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path or name not in (table.name for table in TABLES):
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of {', '.join(table.name for table in TABLES)}"
        )
    return name, path


def _build_source(args: argparse.Namespace) -> Source:
    """Build the source. JDBC credentials come from a file to keep them out of process lists and shell history."""
    if not args.source.startswith("jdbc:"):
        default_paths = {table.name: f"{args.source}/{table.name}" for table in TABLES}
        return default_paths | dict(args.table) if args.table else args.source
    if args.table:
        raise ValueError("--table needs a folder as the source")
    options = (
        json.loads(args.jdbc_options.read_text(encoding="utf-8"))
        if args.jdbc_options
        else {}
    )
    return Database(
        args.source,
        {name: str(value) for name, value in options.items()},
        args.jdbc_slices,
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. If it does not write its own output, save the result to a table named after the job."""
    args = build_parser().parse_args(argv)
    job = args.job
    options = {
        name: (
            Pace(args.every, args.files_per_batch)
            if name == "pace"
            else getattr(args, name)
        )
        for name in _keyword_defaults(job)
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("weekledger").setLevel(logging.INFO)
    spark = build_session(f"weekledger {job.__name__}", args.master)
    try:
        if "output" in inspect.signature(job).parameters:
            result_df = job(spark, _build_source(args), args.output, **options)
        else:
            result_df = write_table(
                job(spark, _build_source(args), **options), args.output, job.__name__
            )
    except (ValueError, FileNotFoundError) as error:
        print(f"weekledger: {error}", file=sys.stderr)
        return 1
    if args.show:
        result_df.show(args.show)
    return 0
