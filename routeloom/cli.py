"""Command-line interface: ``python -m routeloom --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from routeloom import plans
from routeloom.model import Network
from routeloom.operators import catalogue, dashboard, integrity, lookups, normalize
from routeloom.operators.adhoc import run_script, run_sql
from routeloom.scale.batches import row_counts
from routeloom.session import get_session
from routeloom.sources.archives import read_zip_files
from routeloom.sources.csv_feed import CsvFiles
from routeloom.sources.database import Database
from routeloom.sources.feed_store import FeedStore
from routeloom.sources.json_records import export_json
from routeloom.sources.warehouse import Warehouse

QUERIES = catalogue.QUESTIONS | catalogue.index_by_name(
    lookups.default_itinerary,
    integrity.check_primary_keys,
    integrity.check_unique_names,
    integrity.check_foreign_keys,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions in ``plans``, keyed by name. Each reads a data directory."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name != "inputs" and not module_info.name.endswith("_sql"):
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("routeloom").setLevel(logging.INFO)
    try:
        result_df = arguments.action(get_session(), arguments)
        if arguments.output:
            export_json(result_df, arguments.output)
        else:
            result_df.show(arguments.show, truncate=False)
    except (AnalysisException, FileExistsError, KeyError, ValueError) as error:
        raise SystemExit(f"routeloom: {str(error).splitlines()[0]}") from error


def _load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Overwrite the eight stored tables from a directory of CSV files."""
    warehouse = Warehouse(spark, arguments.tables, arguments.database)
    return warehouse.load_csv_feed(
        CsvFiles.in_folder(spark, arguments.folder), arguments.weekend
    )


def _load_archives(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load each publisher's latest valid ZIP archive, with one subdirectory per publisher."""
    store = FeedStore(spark, arguments.tables)
    store.load(read_zip_files(spark, arguments.folder))
    return store.row_counts()


def _ask(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a predefined query over the stored tables."""
    return _call_with_options(
        QUERIES[arguments.question], arguments.options, _read_network(spark, arguments)
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a SELECT over the stored tables."""
    options = dict(
        arguments.options, ignore_case_and_accents=arguments.ignore_case_and_accents
    )
    return run_sql(_read_network(spark, arguments), arguments.query, **options)


def _script(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a file of SELECTs over the stored tables, and store each result."""
    options = dict(
        arguments.options, ignore_case_and_accents=arguments.ignore_case_and_accents
    )
    script = arguments.file.read_text(encoding="utf-8-sig")
    results = run_script(
        _read_network(spark, arguments), script, arguments.target, **options
    )
    if not results:
        raise ValueError(f"{arguments.file} holds no statement")
    return row_counts({str(n): df for n, df in enumerate(results, 1)}, "statement_no")


def _answer(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Materialize the results of all catalogue queries, or only the named ones."""
    network = _read_network(spark, arguments)
    return catalogue.summarise_query_results(network, arguments.target, arguments.names)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Export the dashboard panels and API responses as JSON."""
    network = _read_network(spark, arguments)
    export_json(dashboard.dashboard_snapshot(network), f"{arguments.target}/dashboard")
    return catalogue.publish_endpoints(network, f"{arguments.target}/api")


def _to_database(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Replace the eight tables in a relational database with the stored ones."""
    return _create_database_client(spark, arguments.url, arguments).refresh_network(
        _read_network(spark, arguments)
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run one of the listed jobs over a directory of Parquet inputs."""
    return _call_with_options(
        discover_jobs()[arguments.job], arguments.options, spark, arguments.data_dir
    )


def _create_database_client(
    spark: SparkSession, url: str, arguments: argparse.Namespace
) -> Database:
    properties = (
        json.loads(arguments.properties.read_text()) if arguments.properties else None
    )
    return Database(spark, url, properties, arguments.connections)


def _read_network(spark: SparkSession, arguments: argparse.Namespace) -> Network:
    if arguments.tables.startswith("jdbc:"):
        return _create_database_client(spark, arguments.tables, arguments).network()
    if arguments.feed:
        return FeedStore(spark, arguments.tables).network(arguments.feed)
    return Warehouse(spark, arguments.tables).network()


def _call_with_options(
    function: Callable[..., DataFrame], options: list[tuple[str, str]], *args
) -> DataFrame:
    """Pass options as keyword arguments, parsed as JSON unless the parameter accepts ``str``."""
    parameters = inspect.signature(function).parameters
    kwargs = {}
    for name, raw_value in options:
        if name not in parameters:
            raise ValueError(f"{function.__name__} has no option {name}")
        annotation = parameters[name].annotation
        try:
            kwargs[name] = (
                raw_value if "str" in annotation.split(" | ") else json.loads(raw_value)
            )
        except json.JSONDecodeError as error:
            raise ValueError(f"{name} takes {annotation}, not {raw_value!r}") from error
    return function(*args, **kwargs)


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routeloom", description="Bus-schedule analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' offers.")

    def add_command(
        name: str, action: Callable, reads_tables: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output", help="write the whole result here as JSON, replacing the folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print without --output"
        )
        if reads_tables:
            subparser.add_argument(
                "tables", help="where the tables were loaded: a folder or JDBC URL"
            )
            subparser.add_argument(
                "--feed", help="the publisher, for tables made by load-archives"
            )
            subparser.add_argument(
                "--properties", type=Path, help="a JSON file with a database login"
            )
            subparser.add_argument(
                "--connections", type=int, default=8, help="most database connections"
            )
        return subparser

    load_parser = add_command("load", _load)
    load_archives_parser = add_command("load-archives", _load_archives)
    for subparser in (load_parser, load_archives_parser):
        subparser.add_argument("folder")
        subparser.add_argument("tables", help="where to store the tables")
    load_parser.add_argument(
        "--database", help="the tables' database in Spark's catalog"
    )
    load_parser.add_argument(
        "--weekend", choices=normalize.WEEKEND_RULES, default="second_row"
    )

    ask_parser = add_command("ask", _ask, reads_tables=True)
    ask_parser.add_argument("question", choices=sorted(QUERIES))
    sql_parser = add_command("sql", _sql, reads_tables=True)
    sql_parser.add_argument("query")
    script_parser = add_command("script", _script, reads_tables=True)
    script_parser.add_argument("file", type=Path)
    script_parser.add_argument("target")
    for subparser in (sql_parser, script_parser):
        subparser.add_argument("--ignore-case-and-accents", action="store_true")
    answer_parser = add_command("answer", _answer, reads_tables=True)
    answer_parser.add_argument("target")
    answer_parser.add_argument("names", nargs="*", metavar="QUESTION")
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    for subparser in (ask_parser, sql_parser, script_parser, run_parser):
        subparser.add_argument("options", nargs="*", type=_option, metavar="NAME=VALUE")

    add_command("publish", _publish, reads_tables=True).add_argument("target")
    to_database_parser = add_command("to-database", _to_database, reads_tables=True)
    to_database_parser.add_argument("url", help="the JDBC address")
    return parser
