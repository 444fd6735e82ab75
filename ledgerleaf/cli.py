"""Command-line interface to publish or track a statement, run a job by name, or list jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

from ledgerleaf.jobs import discover_jobs
from ledgerleaf.plans.single_statement import StatementRequest, publish_statement
from ledgerleaf.plans.tracking import track_job
from ledgerleaf.session import build_session
from ledgerleaf.sources.clock import run_time
from ledgerleaf.sources.sinks import write_table
from ledgerleaf.sources.tables import Tables, parse_sources
from ledgerleaf.streaming.runner import Pace
from ledgerleaf.workspace import scratch_scope

_log = logging.getLogger(__name__)

# Parsers for ``--set name=value`` values, keyed by the parameter's type annotation.
_VALUE_PARSERS: dict[Any, Callable[[str], Any]] = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    Sequence[int]: lambda text: [int(part) for part in text.split(",")],
    Sequence[date]: lambda text: [date.fromisoformat(part) for part in text.split(",")],
    Pace: lambda text: Pace(interval=text),
}


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    inputs = input_parser.add_mutually_exclusive_group(required=True)
    inputs.add_argument(
        "--tables", metavar="FOLDER", help="folder holding <table>.parquet"
    )
    inputs.add_argument(
        "--sources", metavar="FILE", help="JSON file with a source for each table"
    )
    io_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    io_parser.add_argument(
        "--out", metavar="FOLDER", required=True, help="shared output folder"
    )

    parser = argparse.ArgumentParser(
        prog="ledgerleaf", description="Account statements on Spark."
    )
    commands = parser.add_subparsers(required=True)

    statement = commands.add_parser(
        "statement", parents=[io_parser], help="publish one statement"
    )
    for name in ("job_id", "nip", "account", "start_date", "end_date"):
        statement.add_argument(
            name, type=int, help="yyyyMMdd" if name.endswith("date") else None
        )
    statement.add_argument("doc_type", help="PDF or CSV")
    statement.set_defaults(command=_publish_statement)

    track = commands.add_parser(
        "track", parents=[input_parser], help="show a job's status and link"
    )
    track.add_argument("job_id", type=int)
    track.set_defaults(command=_track_job)

    run = commands.add_parser("run", parents=[io_parser], help="run a job")
    run.add_argument("job", choices=list(discover_jobs()), metavar="JOB")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--save-result",
        action="store_true",
        help="also for a job that has outputs of its own",
    )
    run.set_defaults(command=_run_job)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _tables(arguments: argparse.Namespace) -> Tables:
    return arguments.tables or parse_sources(
        Path(arguments.sources).read_text(encoding="utf-8")
    )


def _publish_statement(arguments: argparse.Namespace) -> None:
    request = StatementRequest(
        arguments.job_id,
        arguments.nip,
        arguments.account,
        arguments.start_date,
        arguments.end_date,
        arguments.doc_type,
    )
    spark = build_session(f"ledgerleaf statement {request.job_id}")
    with scratch_scope(spark):
        publish_statement(
            spark, _tables(arguments), request, arguments.out, datetime.now(UTC)
        )


def _track_job(arguments: argparse.Namespace) -> None:
    spark = build_session(f"ledgerleaf track {arguments.job_id}")
    track_job(spark, _tables(arguments), arguments.job_id).show(truncate=False)


def _parse_job_options(job: Callable, arguments: argparse.Namespace) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    defaults = {
        "out_dir": arguments.out,
        "generated_at": None,
        "now": datetime.now(UTC),
    }
    options = {name: value for name, value in defaults.items() if name in parameters}
    parsers = {
        name: _VALUE_PARSERS[param.annotation]
        for name, param in parameters.items()
        if param.annotation in _VALUE_PARSERS
    }
    for setting in arguments.set:
        name, _, text = setting.partition("=")
        if name not in parsers:
            raise ValueError(
                f"Cannot set {name!r}. This job takes: {', '.join(parsers) or 'nothing'}."
            )
        options[name] = parsers[name](text)
    return options


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = _parse_job_options(job, arguments)
    spark = build_session(f"ledgerleaf {arguments.job}")
    with scratch_scope(spark), ExitStack() as stack:
        # Micro-batch jobs timestamp each batch themselves. Other jobs use this run's timestamp.
        time_param = inspect.signature(job).parameters.get("generated_at")
        if (
            time_param
            and time_param.annotation is datetime
            and not options["generated_at"]
        ):
            run_times_dir = f"{arguments.out}/run_times/{arguments.job}"
            options["generated_at"] = stack.enter_context(
                run_time(spark, run_times_dir)
            )
        result_df = job(spark, _tables(arguments), **options)
        if arguments.save_result or "out_dir" not in options:
            write_table(result_df, arguments.out, arguments.job)
    _log.info("%s is done; its output is in %s.", arguments.job, arguments.out)


def _list_jobs(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name}\n    {text}\n" for name, text in summaries.items())
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit status is 1 for an invalid value and 2 for a usage error."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ledgerleaf").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except ValueError as error:
        print(f"Error: {error}", file=sys.stderr)
        return 1
    return 0
