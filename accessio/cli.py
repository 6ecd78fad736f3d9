"""Command-line interface: ``python -m accessio JOB DATA_DIR [options]``.

Each public function in the job modules becomes a subcommand, with its parameters as CLI arguments.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from accessio.jobs import (
    checks,
    exchange,
    loads,
    maintenance,
    matching,
    predictions,
    previews,
    profiling,
    refresh,
    reports,
    requests,
    revisions,
    staging,
)
from accessio.runtime.scratch import scratch_scope
from accessio.runtime.session import build_session
from accessio.streaming import deliveries, monitors, specimen_calls
from accessio.streaming.inbox import Inbox

JOB_MODULES = (
    loads,
    refresh,
    staging,
    exchange,
    requests,
    revisions,
    maintenance,
    checks,
    profiling,
    reports,
    matching,
    predictions,
    previews,
)

BACKFILL_JOBS = (
    deliveries.stream_load,
    deliveries.stream_clean_staging,
    monitors.stream_daily_quality,
    monitors.stream_key_conflicts,
    specimen_calls.stream_specimen_calls,
)

STREAM_CONSUMERS = (
    deliveries.LOADER,
    deliveries.CLEANER,
    monitors.QUALITY_MONITOR,
    monitors.CONFLICT_MONITOR,
    specimen_calls.SPECIMEN_UPDATER,
)

MAX_DISPLAY_ROWS = 60
MAX_COLUMN_WIDTH = 40

Job = Callable[..., DataFrame | None]


def follow(
    spark: SparkSession,
    stream: str,
    inbox_dir: str,
    warehouse_dir: str,
    every: str | None = None,
) -> None:
    """Stream files from an inbox directory into a warehouse.

    ``stream`` is load, clean, daily_quality, key_conflicts or specimen_calls. ``every`` sets the
    trigger interval, such as "1 minute". If omitted, the query processes available files and stops.
    """
    consumers_by_name = {consumer.name: consumer for consumer in STREAM_CONSUMERS}
    if stream not in consumers_by_name:
        raise ValueError(
            f"stream must be one of {list(consumers_by_name)}, not {stream!r}"
        )
    trigger = {"processingTime": every} if every else {}
    consumers_by_name[stream].start(
        Inbox(spark, inbox_dir), warehouse_dir, **trigger
    ).awaitTermination()


def get_public_functions(*modules: ModuleType) -> list[Job]:
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


def get_all_jobs() -> list[Job]:
    return [*get_public_functions(*JOB_MODULES), *BACKFILL_JOBS, follow]


def build_parser(jobs: Sequence[Job] = ()) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="accessio", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs or get_all_jobs():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result here as Parquet"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if (default := parameter.default) is parameter.empty:
        parser.add_argument(
            parameter.name, type=int if parameter.annotation == "int" else str
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"), default=default, type=arg_type
        )


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = ()) -> None:
    """Run the job, save its result or show the first rows, and remove its scratch files."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("accessio").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if result_df is not None and save_dir:
            result_df.write.parquet(save_dir)
        elif result_df is not None:
            result_df.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)
