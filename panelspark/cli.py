"""Command-line interface: ``python -m panelspark COMMAND ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans.all_indicators import run_all_indicators
from panelspark.plans.classification import run_classification, run_forecast
from panelspark.plans.cleaning import run_cleaning
from panelspark.plans.exploration_report import run_exploration_report
from panelspark.plans.export_chain import run_export_chain
from panelspark.plans.features import run_features
from panelspark.plans.ingest import run_ingest
from panelspark.plans.next_day import run_next_day_forecast
from panelspark.plans.profile_report import run_profile_report
from panelspark.queries.catalogue import all_queries
from panelspark.session import build_session
from panelspark.sources.exports import read_export_files, read_numbered_lines
from panelspark.sources.tables import read_observations
from panelspark.streaming.latest_features import keep_latest_mood_features
from panelspark.streaming.rollups import keep_daily_rollup
from panelspark.streaming.runner import read_parquet_stream
from panelspark.streaming.uploads import (
    keep_current_readings,
    keep_rating_pairs,
    keep_upload_profile,
)

# Command name -> (source reader, job function).
_BATCH_JOBS = {
    "ingest": (read_export_files, run_ingest),
    "chain": (read_numbered_lines, run_export_chain),
    "profile": (read_observations, run_profile_report),
    "explore": (read_observations, run_exploration_report),
    "clean": (read_observations, run_cleaning),
    "flag-all": (read_observations, run_all_indicators),
    "forecast": (read_observations, run_forecast),
    "next-day": (read_observations, run_next_day_forecast),
}
_STAGE_JOBS = {"features": run_features, "classify": run_classification}
# Job name -> (input table, streaming function that keeps the output up to date).
_STREAMING_JOBS = {
    "daily-rollup": ("observations", keep_daily_rollup),
    "latest-features": ("observations", keep_latest_mood_features),
    "current-readings": ("observation_uploads", keep_current_readings),
    "upload-profile": ("observation_uploads", keep_upload_profile),
    "rating-pairs": ("observation_uploads", keep_rating_pairs),
}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelspark")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, (read_source, job) in _BATCH_JOBS.items():
        job_parser = subparsers.add_parser(name, help=_get_docstring_summary(job))
        reads_table = read_source is read_observations
        source_help = (
            "the folder that holds observations.parquet"
            if reads_table
            else "CSV exports"
        )
        job_parser.add_argument("source", help=source_help)
        job_parser.add_argument("folder", help="where the output goes")

    for name, job in _STAGE_JOBS.items():
        job_parser = subparsers.add_parser(name, help=_get_docstring_summary(job))
        job_parser.add_argument("folder", help="the output folder of clean or chain")

    watch_parser = subparsers.add_parser(
        "watch", help="Keep a table current as Parquet files arrive."
    )
    watch_parser.add_argument("job", choices=_STREAMING_JOBS)
    watch_parser.add_argument("source", help="the folder in which the files arrive")
    watch_parser.add_argument("folder", help="where the table and the checkpoint go")
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query_parser = subparsers.add_parser(
        "query", help="Run one query and show or save its result."
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("source", help="the folder that holds the tables")
    query_parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )

    subparsers.add_parser("list", help="Say what each query returns.")
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command in _BATCH_JOBS:
        read_source, job = _BATCH_JOBS[args.command]
        return job(read_source(spark, args.source), args.folder)
    if args.command in _STAGE_JOBS:
        return _STAGE_JOBS[args.command](spark, args.folder)
    if args.command == "watch":
        table_name, job = _STREAMING_JOBS[args.job]
        return job(
            read_parquet_stream(spark, args.source, table_name), args.folder, args.every
        )
    return all_queries()[args.name](spark, args.source)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, or write it out if ``--save`` is set."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{_get_docstring_summary(query)}"
                for name, query in all_queries().items()
            )
        )
        return
    result = _run_command(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if getattr(args, "save", None):
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
