"""Command-line interface to list, describe and run jobs, answer stored tool requests, and refresh tables."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from marketloom.jobs import JOBS
from marketloom.plans.refresh import SOURCES, refresh_research_tables
from marketloom.plans.tools import TOOLS, answer_tool_requests
from marketloom.runtime import build_session
from marketloom.sinks.tables import publish

_JOB_CONTEXT_PARAMETERS = ("spark", "data_dir", "output_dir")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. On invalid arguments or input, print an error and exit with status 2."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Equity research jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input", required=True, help="the folder of the input tables"
    )
    io_parser.add_argument(
        "--output", required=True, help="the folder to write tables and documents to"
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and its parameters"
    )
    describe_parser.add_argument("job", choices=JOBS, metavar="JOB")
    describe_parser.set_defaults(command=_describe)

    run_parser = subparsers.add_parser(
        "run", parents=[io_parser], help="run a job and store its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as JSON or text",
    )
    run_parser.set_defaults(command=_run)

    answer_parser = subparsers.add_parser(
        "answer",
        parents=[io_parser],
        help="answer the stored requests that are still open",
    )
    answer_parser.add_argument("--tools", nargs="+", choices=TOOLS, default=list(TOOLS))
    answer_parser.set_defaults(command=_answer)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[io_parser], help="load new records into the stored tables"
    )
    refresh_parser.add_argument(
        "--sources", nargs="+", choices=SOURCES, default=list(SOURCES)
    )
    refresh_parser.set_defaults(command=_refresh)
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    print(inspect.getdoc(job))
    for name, parameter in _get_job_parameters(job).items():
        print(f"  --set {name}={json.dumps(parameter.default, default=str)}")


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = dict(_parse_job_option(job, option) for option in arguments.set)
    spark = build_session(f"marketloom {arguments.job}")
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, arguments.input, output_dir=arguments.output, **options)
    else:
        publish(job(spark, arguments.input, **options), arguments.output, arguments.job)


def _answer(arguments: argparse.Namespace) -> None:
    spark = build_session("marketloom answer")
    report_df = answer_tool_requests(
        spark, arguments.input, arguments.output, arguments.tools
    )
    report_df.groupBy("tool", "outcome").count().orderBy("tool", "outcome").show()


def _refresh(arguments: argparse.Namespace) -> None:
    spark = build_session("marketloom refresh")
    report_df = refresh_research_tables(
        spark, arguments.input, arguments.output, arguments.sources
    ).drop("fetch_date")
    report_df.groupBy("source_table").sum().toDF(*report_df.columns).orderBy(
        "source_table"
    ).show()


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in _JOB_CONTEXT_PARAMETERS
    }


def _parse_job_option(job: Callable, option: str) -> tuple[str, object]:
    name, _, raw_value = option.partition("=")
    parameters = _get_job_parameters(job)
    if name not in parameters:
        raise ValueError(
            f"{job.__name__} has no parameter {name!r}; it takes: {', '.join(parameters) or 'none'}"
        )
    return name, _value(raw_value, parameters[name].annotation)


def _value(text: str, annotation: object) -> object:
    """Parse a parameter value as JSON, falling back to a plain string. Lists may also be comma-separated."""
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        value = text
    for item_type in (str, int):
        if Sequence[item_type] in (
            annotation,
            *get_args(annotation),
        ) and not isinstance(value, list):
            return [item_type(item) for item in text.split(",")]
    return date.fromisoformat(str(value)) if annotation is date else value
