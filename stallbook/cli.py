"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans.compaction import compact
from stallbook.plans.views import register_views
from stallbook.registry import Job, get_all_jobs
from stallbook.sources.exports import Exports
from stallbook.sources.warehouse import Warehouse

_OPTION_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    run(build_parser(), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"stallbook {arguments.pop('command')}"
    ).getOrCreate()
    arguments.pop("run")(spark, **arguments)


def build_jobs_parser(
    jobs: Mapping[str, Job], program: str, description: str
) -> tuple[argparse.ArgumentParser, argparse.Action]:
    """Return a parser with one subcommand per job, and its subparsers so callers can add more."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        summary = getdoc(job).splitlines()[0]
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=getdoc(job)), job
        )
    return parser, subparsers


def build_parser() -> argparse.ArgumentParser:
    jobs = get_all_jobs() | {"sql": sql}
    parser, subparsers = build_jobs_parser(
        jobs, "stallbook", "Marketplace analytics on Spark."
    )
    compact_parser = subparsers.add_parser(
        "compact", help=getdoc(_compact), description=getdoc(_compact)
    )
    compact_parser.add_argument("warehouse_dir")
    compact_parser.add_argument(
        "--max-loads", type=int, default=1, help="default: %(default)s"
    )
    compact_parser.add_argument(
        "--keep-versions", type=int, default=2, help="default: %(default)s"
    )
    compact_parser.set_defaults(run=_compact)
    return parser


def sql(
    spark: SparkSession,
    source_dir: str,
    *,
    query: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the exported tables and the warehouse tables."""
    warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
    register_views(Exports(spark, source_dir), warehouse)
    return spark.sql(query)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, folder, *options = signature(job).parameters.values()
    parser.add_argument("folder", metavar=folder.name)
    for option in options:
        required = option.default is option.empty
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_OPTION_PARSERS.get(option.annotation, str),
            required=required,
            default=option.default,
            help=None if required else "default: %(default)s",
        )
    parser.add_argument(
        "--save-to", help="write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )
    parser.set_defaults(run=_run_job, job=job)


def _run_job(
    spark: SparkSession,
    job: Job,
    folder: str,
    save_to: str | None,
    show: int,
    **options,
) -> None:
    result = job(spark, folder, **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(show, truncate=False)


def _compact(
    spark: SparkSession, warehouse_dir: str, max_loads: int, keep_versions: int
) -> None:
    """Compact a warehouse's small loads and print the folders that are no longer needed."""
    warehouse = Warehouse(spark, warehouse_dir)
    compact(warehouse, max_loads)
    for folder in warehouse.stale_folders(keep_versions):
        print(folder)
