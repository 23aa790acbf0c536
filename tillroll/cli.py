"""Run a job: ``tillroll JOB SOURCE [options]``. Use ``tillroll list`` to list the available jobs."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain
from typing import get_origin

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, lit

from tillroll.jobs import Job, jobs_by_topic, get_job_summary
from tillroll.session import build_session
from tillroll.streaming.runner import Pace

JobsByTopic = Mapping[str, Sequence[Job]]


def main(argv: Sequence[str] | None = None, topics: JobsByTopic | None = None) -> None:
    """Run a job from ``topics``, which defaults to the shop jobs."""
    topics = topics or jobs_by_topic()
    arguments = vars(_build_parser(topics).parse_args(argv))
    job = arguments.pop("job")
    if job is None:
        _print_jobs(topics)
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    save_path, save_format, num_rows = (
        arguments.pop(name) for name in ("save", "save_format", "show")
    )
    if "interval" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("interval"), arguments.pop("files_per_batch")
        )
    result = job(build_session(f"tillroll {job.__name__}"), **arguments)
    if not save_path:
        _format_float_columns(result).show(num_rows, truncate=40)
    elif save_format == "csv":
        csv_options = {
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        _format_float_columns(result).write.csv(save_path, header=True, **csv_options)
    else:
        result.write.save(save_path, save_format)


def _format_float_columns(rows: DataFrame) -> DataFrame:
    """Format double columns without scientific notation, which Spark uses from ten million (1.0E7) up."""
    pattern = lit("0.0###########")
    formatted = {
        name: call_function("format_number", name, pattern)
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    return rows.withColumns(formatted)


def _print_jobs(topics: JobsByTopic) -> None:
    for topic, jobs in topics.items():
        print(f"{topic}:")
        for job in jobs:
            print(f"  {job.__name__:<32}{get_job_summary(job)}")


def _build_parser(topics: JobsByTopic) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    subparsers.add_parser("list").set_defaults(job=None)
    for job in chain(*topics.values()):
        subparser = subparsers.add_parser(
            job.__name__,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--save-format", choices=["parquet", "json", "csv"], default="parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print if not saving",
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the job's parameters as CLI arguments, inferring types from their default values."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            is_sequence = get_origin(parameter.annotation) is Sequence
            parser.add_argument(
                parameter.name,
                nargs="+" if is_sequence else None,
                help="a folder of tables",
            )
        elif parameter.name == "output":
            parser.add_argument(
                flag, required=True, help="the folder that keeps the job's tables"
            )
        elif isinstance(default, Pace):
            parser.add_argument(
                "--interval",
                help="keep running, with a batch this often, e.g. '1 minute'",
            )
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                nargs="+",
                type=type(default[0]),
                default=default,
                help="default: %(default)s",
            )
        else:
            converter = {date: date.fromisoformat, int: int, float: float}.get(
                type(default), str
            )
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )
