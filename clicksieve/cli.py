"""Command-line interface for listing and running batch and streaming jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clicksieve import plans
from clicksieve.config import DEFAULTS, Settings
from clicksieve.plans.loading import import_exports
from clicksieve.plans.training import SAMPLE_DETECTORS
from clicksieve.schemas import ACTIVITY, ACTIVITY_PAGES, SchemaError
from clicksieve.session import build_session
from clicksieve.sources.models import load_detectors
from clicksieve.sources.output import Output
from clicksieve.streaming.expiring import ExpiringSessions
from clicksieve.streaming.ingest import EventCleaner, PageIngest
from clicksieve.streaming.queries import read_landing
from clicksieve.streaming.trackers import (
    BUCKETS,
    ScoreTracker,
    SessionTracker,
    VerdictTracker,
)

STREAMING_JOBS = {
    "pages": PageIngest,
    "events": EventCleaner,
    "sessions": SessionTracker,
    "verdicts": VerdictTracker,
    "scores": ScoreTracker,
    "expiring_sessions": ExpiringSessions,
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``plans`` functions that take ``spark, data_dir`` and return a DataFrame."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.name
                and _is_batch_job(member)
            ):
                jobs[name] = member
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (FileExistsError, FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", type=_read_settings, default=DEFAULTS, help="a TOML file"
    )
    common.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )

    parser = argparse.ArgumentParser(prog="clicksieve", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe the jobs and streams").set_defaults(
        command=_list
    )

    run = commands.add_parser("run", parents=[common], help="run a batch job")
    run.add_argument("job", choices=discover_batch_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="folder for the result and whatever else the job saves"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    run.add_argument(
        "--subscriber-id", type=int, help="whom activity_drill_down looks up"
    )
    run.add_argument("--subject-id", type=int, help="what activity_drill_down looks up")
    run.add_argument(
        "--positions", type=int, nargs="+", help="the rows of activity_preview"
    )
    run.add_argument(
        "--cut", type=datetime.fromisoformat, help="where backtest_bot_flags divides"
    )
    run.set_defaults(command=_run)

    load = commands.add_parser(
        "import", parents=[common], help="make a data folder from CSV files"
    )
    load.add_argument("--list", required=True, help="the exported subscriber list")
    load.add_argument("--log", required=True, help="the exported activity log")
    load.add_argument(
        "--data", required=True, help="folder to write the input tables to"
    )
    load.set_defaults(command=_import)

    stream = commands.add_parser(
        "stream", parents=[common], help="follow a landing folder"
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files land"
    )
    stream.add_argument(
        "--output", required=True, help="folder for tables and checkpoints"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and end"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--buckets", type=int, default=BUCKETS, help="of the trackers' tables"
    )
    stream.set_defaults(command=_stream)
    return parser


def _list(_: argparse.Namespace) -> None:
    for command, jobs in {
        "run": discover_batch_jobs(),
        "stream": STREAMING_JOBS,
    }.items():
        for name, job in jobs.items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    job = discover_batch_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    cli_args = {**vars(arguments), "output_dir": arguments.output}
    job_kwargs = {
        name: cli_args[name] for name in job_params if cli_args.get(name) is not None
    }
    result_df = job(spark, arguments.data, **job_kwargs)
    if arguments.output:
        result_df = Output(spark, arguments.output).save_table(
            f"results/{arguments.job}", result_df
        )
    else:
        logging.getLogger(__name__).warning("give --output to keep what a job saves")
    result_df.show(arguments.show, truncate=40)


def _import(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    imported_df = import_exports(spark, arguments.list, arguments.log, arguments.data)
    imported_df.selectExpr(
        "count(*) AS subscribers", "sum(log_rows) AS log_rows"
    ).show()


def _stream(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    job = _build_streaming_job(spark, arguments)
    schema = ACTIVITY_PAGES if isinstance(job, PageIngest) else ACTIVITY
    stream_df = read_landing(
        spark, arguments.landing, schema, arguments.files_per_batch
    )
    queries = job.start(stream_df, arguments.every)
    if arguments.every:
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


def _build_streaming_job(spark: SparkSession, arguments: argparse.Namespace):
    job_cls = STREAMING_JOBS[arguments.job]
    output = Output(spark, arguments.output)
    if job_cls is VerdictTracker:
        return job_cls(output, arguments.settings, buckets=arguments.buckets)
    if job_cls is ScoreTracker:
        detector = load_detectors(output.models(SAMPLE_DETECTORS))["B"]
        return job_cls(output, detector, buckets=arguments.buckets)
    return (
        job_cls(output, buckets=arguments.buckets)
        if job_cls is SessionTracker
        else job_cls(output)
    )


def _is_batch_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        not func.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_mapping(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
