"""Command-line interface. Each query and file job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stackquarry.operators.listings import Search
from stackquarry.plans.catalog.loading import load_catalog_csv, load_file_table_csv
from stackquarry.plans.catalog.report_run import explore_catalog, infer_catalog_types
from stackquarry.plans.corpus.collecting import (
    search_repositories,
    write_download_overview,
    write_file_table,
)
from stackquarry.registry import get_all_queries
from stackquarry.runtime.session import build_session
from stackquarry.sources.file_tree import list_tree, write_tree
from stackquarry.sources.sinks import FORMATS, write_report
from stackquarry.sources.tables import read_table
from stackquarry.streaming.keyed_table import KeyedTable

_ARGUMENT_TYPES = {str: str, str | None: str, int: int, float: float}


def search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    output_name: str,
    stem: str,
    extensions: str,
    min_size: str,
    max_size: str,
) -> DataFrame:
    """List repositories that contain a matching file. Extensions are comma-separated; use * for no maximum size."""
    searches = [
        Search.from_arguments(output_name, stem, extensions, min_size, max_size)
    ]
    return search_repositories(spark, data_dir, output_dir, searches)


def merge_downloads(
    spark: SparkSession, listings: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge a comma-separated list of search result CSVs into one overview of repositories and their downloads."""
    return write_download_overview(
        listings, read_table(spark, data_dir, "source_files"), output_dir
    )


def unpack(spark: SparkSession, package: str, root: str) -> DataFrame:
    """Extract a package's text files into a new directory tree and list them."""
    write_tree(spark.read.parquet(package), root)
    return list_tree(spark, root)


def read_stream_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of the table that a streaming job maintains in its output folder."""
    return KeyedTable.open(spark, f"{output_dir}/table").read()


FILE_JOBS = (
    explore_catalog,
    infer_catalog_types,
    load_catalog_csv,
    load_file_table_csv,
    search,
    merge_downloads,
    write_file_table,
    unpack,
    read_stream_table,
)


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to all file jobs and queries."""
    parser = argparse.ArgumentParser(
        "stackquarry", description="Catalog, profile and mine infrastructure programs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs or (*FILE_JOBS, *get_all_queries().values()):
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(
                job.__name__, help=summary, description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if (arg_type := _ARGUMENT_TYPES.get(parameter.annotation)) is None:
            continue
        if parameter.default is parameter.empty:
            subparser.add_argument(name, type=arg_type)
        else:
            option = "--" + name.replace("_", "-")
            subparser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder instead",
    )
    subparser.add_argument(
        "--save-as", choices=FORMATS, default="parquet", help="default: parquet"
    )


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one command and print or save its result."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, n_rows, save_dir, file_format = (
        arguments.pop(name) for name in ("job", "show", "save", "save_as")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stackquarry").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **arguments)
    if save_dir:
        write_report(result, save_dir, file_format)
    else:
        result.show(n_rows, truncate=60)
