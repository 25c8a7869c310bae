"""Load and maintain the order and patient warehouses, or run a predefined query on a folder of extracts."""

import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starloom import models, plans, streaming
from starloom.plans.dimensions import DIM_DATE, Dimensions, extend_calendar
from starloom.plans.documents import read_schemaless_collection
from starloom.plans.erasure import erase_customers
from starloom.plans.exports import load_exports
from starloom.plans.file_inspection import file_manifest
from starloom.plans.patients import build_patient_warehouse, facts_summary
from starloom.plans.samples import DIM_MEASURES, DIM_SCORES
from starloom.plans.silver import REJECTS, SILVER, silver_control_totals
from starloom.plans.silver_repair import replay_rejects
from starloom.session import session_builder
from starloom.sources.documents import find
from starloom.sources.files import list_files, stream_files
from starloom.sources.relational import Database, ExtractDatabase, JdbcDatabase
from starloom.storage.compaction import TARGET_FILE_BYTES, compact
from starloom.storage.folders import scratch_scope
from starloom.storage.inventory import inventory, find_orphaned_folders
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse
from starloom.streaming.bronze import BRONZE, INTAKE
from starloom.streaming.order_warehouse import (
    OrderSources,
    backfill_order_warehouse,
    run_order_warehouse,
    start_order_streams,
)
from starloom.streaming.runner import await_queries

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, Namespace], DataFrame | None]

_LAYERS = {"bronze": INTAKE, "silver": SILVER}


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the job packages that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _orders(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the order warehouse and report its gold product count."""
    source_tables = {
        "product_source": options.products,
        "calendar_source": options.calendar,
    }
    return run_order_warehouse(
        OrderSources.from_folders(
            options.landing,
            options.exports,
            _get_source_database(spark, options),
            **source_tables,
        ),
        options.database,
        options.location,
        fresh=options.fresh,
        keep_losses=options.keep_losses,
        on_key_findings=options.audit_keys,
    )


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Run the bronze and silver streams of an already loaded order warehouse until interrupted."""
    warehouse = Warehouse.open(spark, options.database)
    await_queries(
        *start_order_streams(
            warehouse, stream_files(spark, options.landing), options.every
        )
    )


def _patients(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the patient warehouse and report per-patient totals."""
    source = _get_source_database(spark, options)
    warehouse = build_patient_warehouse(
        source, options.database, options.location, options.scores, options.measures
    )
    return facts_summary(warehouse.read(DIM_SCORES), warehouse.read(DIM_MEASURES))


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill silver from bronze for a range of order months."""
    return backfill_order_warehouse(
        Warehouse.open(spark, options.database), options.first, options.last
    )


def _calendar(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extend the date dimension to cover every year present in bronze."""
    warehouse = Warehouse.open(spark, options.database)
    return extend_calendar(warehouse.table(DIM_DATE), warehouse.read(BRONZE))


def _replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replay rejected order lines into silver if their late-arriving dimensions are now available."""
    warehouse = Warehouse.open(spark, options.database)
    return silver_control_totals(
        replay_rejects(warehouse, Dimensions.from_warehouse(warehouse)),
        "order_year",
        "order_month",
    )


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact small files in the silver or bronze layer."""
    return compact(
        Warehouse.open(spark, options.database).table(_LAYERS[options.layer]),
        options.target_bytes,
    )


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite collections and tables from the given JSON and CSV files in a folder, and list that folder."""
    files = dict(entry.split("=", 1) for entry in options.files)
    return load_exports(Warehouse.open(spark, options.database), options.folder, files)


def _find(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query a stored collection with a filter, a projection and a sort, each given as a JSON object."""
    documents = read_schemaless_collection(
        Warehouse.open(spark, options.database), options.collection
    )
    return find(
        documents, options.filter, options.projection, list(options.sort.items())
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Erase customers from the dimension, bronze and silver, and print orphaned folders to delete manually."""
    warehouse = Warehouse.open(spark, options.database)
    erase_customers(
        warehouse, spark.read.parquet(options.customers), [INTAKE, SILVER, REJECTS]
    )
    _leftovers(spark, options)


def _inventory(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a warehouse's tables with their columns, row counts, comments and locations."""
    return inventory(Warehouse.open(spark, options.database))


def _leftovers(spark: SparkSession, options: Namespace) -> None:
    """Print orphaned folders left by old table versions and incomplete writes. Nothing is deleted."""
    for folder in find_orphaned_folders(Warehouse.open(spark, options.database)):
        print(folder)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one Spark SQL statement in a warehouse."""
    Warehouse.open(spark, options.database).use()
    return spark.sql(options.statement)


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish a warehouse table to the relational warehouse over JDBC and read it back."""
    target = _get_jdbc_database(spark, "warehouse")
    df = Warehouse.open(spark, options.database).read(TableSpec(options.table))
    target.publish(df, options.table, options.mode, options.key)
    return target.read(options.table)


# Each subcommand takes its name from the handler function and its help text from the docstring.
_WAREHOUSE_COMMANDS = (
    _orders,
    _follow,
    _patients,
    _backfill,
    _calendar,
    _replay,
    _compact,
    _load,
    _find,
    _erase,
    _inventory,
    _leftovers,
    _sql,
    _publish,
)


def _manifest(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the files under a folder with their sizes and timestamps."""
    return file_manifest(list_files(spark, options.folder))


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet extracts."""
    return options.query(spark, options.data_dir)


def _get_source_database(spark: SparkSession, options: Namespace) -> Database:
    return (
        ExtractDatabase(spark, options.extracts)
        if options.extracts
        else _get_jdbc_database(spark, "source")
    )


def _get_jdbc_database(spark: SparkSession, name: str) -> JdbcDatabase:
    if database := JdbcDatabase.from_settings(spark, name):
        return database
    raise SystemExit(f"no relational {name}: set spark.starloom.jdbc.{name}.url")


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _help_from_docstring(function: Callable) -> dict[str, str]:
    text = inspect.getdoc(function)
    return {"help": text.splitlines()[0].replace("%", "%%"), "description": text}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its first rows are shown",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for handler in (*_WAREHOUSE_COMMANDS, _manifest, _query):
        commands[handler] = subparsers.add_parser(
            handler.__name__.lstrip("_"), **_help_from_docstring(handler)
        )
        commands[handler].set_defaults(run=handler)
    _add_shared_options(commands)
    _add_command_options(commands)
    _add_query_subparsers(commands[_query])
    return parser


def _add_shared_options(commands: Mapping[Command, ArgumentParser]) -> None:
    for handler in _WAREHOUSE_COMMANDS:
        commands[handler].add_argument(
            "--database", required=True, help="the warehouse's name in the catalog"
        )
    for handler in (_orders, _patients):
        commands[handler].add_argument(
            "--location", required=True, help="the folder for a new warehouse's files"
        )
        commands[handler].add_argument(
            "--extracts",
            help="a folder of Parquet extracts in place of the JDBC source",
        )
    for handler in (_orders, _follow):
        commands[handler].add_argument(
            "--landing", required=True, help="the folder in which JSON order files land"
        )


def _add_command_options(commands: Mapping[Command, ArgumentParser]) -> None:
    orders = commands[_orders]
    orders.add_argument(
        "--exports",
        required=True,
        help="the folder that holds customers/ and addresses/",
    )
    orders.add_argument(
        "--products",
        default="products",
        help="the source's table or query for products",
    )
    orders.add_argument(
        "--calendar",
        default="calendar_days",
        help="the source's table or query for dates",
    )
    orders.add_argument(
        "--audit-keys",
        choices=["warn", "stop"],
        help="what missing or repeated dimension keys do",
    )
    orders.add_argument(
        "--fresh", action="store_true", help="drop the database and start again"
    )
    orders.add_argument(
        "--keep-losses",
        action="store_true",
        help="also store unfit values and rejected lines",
    )

    patients = commands[_patients]
    patients.add_argument(
        "--scores",
        default="cell_scores",
        help="the source's table or query for graded samples",
    )
    patients.add_argument(
        "--measures", default="cell_measures", help="the same for measured samples"
    )

    backfill = commands[_backfill]
    backfill.add_argument(
        "--first", required=True, type=_month, help="the first month, as 2024-01"
    )
    backfill.add_argument(
        "--last", required=True, type=_month, help="the last month, as 2024-12"
    )

    publish = commands[_publish]
    publish.add_argument(
        "--table", required=True, help="the table's name on both sides"
    )
    publish.add_argument(
        "--mode",
        choices=["insert", "update"],
        default="insert",
        help="replace, or append",
    )
    publish.add_argument("--key", help="the column to declare as the primary key")

    commands[_load].add_argument("folder")
    commands[_load].add_argument("files", nargs="+", metavar="NAME=FILE")
    commands[_find].add_argument("collection")
    for option in ("--filter", "--projection", "--sort"):
        commands[_find].add_argument(option, type=json.loads, default={})
    commands[_erase].add_argument(
        "customers",
        help="a Parquet table with the customer_id of each customer to erase",
    )

    commands[_follow].add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    commands[_compact].add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="the size of a file"
    )
    commands[_compact].add_argument("--layer", choices=_LAYERS, default="silver")
    commands[_sql].add_argument("statement")
    commands[_manifest].add_argument("folder")


def _add_query_subparsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(discover_queries().items()):
        query_parser = subparsers.add_parser(name, **_help_from_docstring(query))
        query_parser.add_argument(
            "data_dir", help="the folder with one <source>.parquet per source"
        )
        query_parser.set_defaults(query=query)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A new session uses the Hive metastore so that warehouses persist across runs."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession()
    if spark is None:
        builder = session_builder()
        spark = (
            builder.enableHiveSupport() if "database" in options else builder
        ).getOrCreate()
    with scratch_scope():
        result = options.run(spark, options)
        if result is None:
            return
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=60)
