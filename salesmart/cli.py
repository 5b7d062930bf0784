"""Command-line interface with a subcommand for each warehouse operation and library job."""

import argparse
import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date
from itertools import chain
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import salesmart
from salesmart.audits.gate import audit_warehouse
from salesmart.audits.logs import batch_history
from salesmart.dimensions.model import DIMENSIONS
from salesmart.facts.model import INVENTORY, SALES, STORED_FACTS
from salesmart.functions.dates import CALENDAR_END, CALENDAR_START
from salesmart.mart.adhoc import Question, adhoc_star_query
from salesmart.plans.build import publish_mart, refresh_mart
from salesmart.plans.landing import (
    land_deliveries,
    landing_overview,
    load_deliveries,
    load_landed,
)
from salesmart.plans.loads import LoadOptions, load_history, load_increment
from salesmart.quality.outcomes import QUALITY_LOG
from salesmart.quality.quarantine import REJECTED_RECORD
from salesmart.session import build_session
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import BATCH_LOG, Warehouse
from salesmart.streaming.change_log import stream_changes
from salesmart.streaming.follow import Inbox
from salesmart.streaming.history import stream_history
from salesmart.streaming.sales import (
    CHANNEL_DAILY_REVENUE,
    stream_channel_revenue,
    stream_sales_fact,
)
from salesmart.streaming.stock import STOCK_POSITIONS, stream_stock

JOB_PACKAGES = (
    "audits dimensions facts mart models patterns plans quality reports sources".split()
)

STREAMS = {
    "sales": stream_sales_fact,
    "customers": stream_history,
    "channel-revenue": stream_channel_revenue,
    "stock": stream_stock,
    "change-log": stream_changes,
}


def load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    cutover: date | None = None,
    placeholders: bool = False,
    by_day: bool | None = None,
) -> DataFrame:
    """Load new staged rows incrementally or, given a cutover date, backfill the history before it.

    Pass the warehouse directory as data_dir to load data that was landed or extracted into it.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    options = LoadOptions(placeholders=placeholders, by_day=by_day)
    if Warehouse(spark, data_dir).root.uri == warehouse.root.uri:
        load_landed(warehouse, options=options)
    elif cutover:
        load_history(warehouse, staging, cutover, options)
    else:
        load_increment(warehouse, staging, options)
    return history(spark, warehouse_dir)


def land(spark: SparkSession, inbox: str, warehouse_dir: str) -> DataFrame:
    """Land new CSV deliveries in the warehouse's staging tables and summarize the landed rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    land_deliveries(warehouse, inbox)
    return landing_overview(warehouse.snapshot())


def load_files(
    spark: SparkSession, inbox: str, warehouse_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Land and load new CSV deliveries, reading promotions, channels and flags from --lists-dir."""
    reference_data = Staging.in_folder(spark, lists_dir) if lists_dir else None
    load_deliveries(Warehouse(spark, warehouse_dir), inbox, reference_data)
    return history(spark, warehouse_dir)


def refresh(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild the stored rollups."""
    return refresh_mart(Warehouse(spark, warehouse_dir))


def audit(spark: SparkSession, warehouse_dir: str) -> None:
    """Check all warehouse invariants and fail on any violation."""
    audit_warehouse(Warehouse(spark, warehouse_dir))


def history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Show the warehouse's batch history, newest first."""
    return batch_history(Warehouse(spark, warehouse_dir)).orderBy(
        "batch_id", ascending=False
    )


def unused(spark: SparkSession, warehouse_dir: str, since_batch: int) -> None:
    """List directories referenced only by snapshots older than since_batch. Nothing is deleted."""
    for folder in Warehouse(spark, warehouse_dir).unused_folders(since_batch):
        print(folder)


def stream(
    spark: SparkSession,
    name: typing.Literal[tuple(STREAMS)],
    inbox: str,
    warehouse_dir: str,
    interval: str | None = None,
    files_per_piece: int | None = None,
) -> None:
    """Process the available Parquet files and stop, or run continuously if --interval is set."""
    source = Inbox(inbox, files_per_piece, interval)
    STREAMS[name](Warehouse(spark, warehouse_dir), source).awaitTermination()


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over a warehouse's views, rollups, dimensions, facts and logs."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = warehouse.snapshot()
    publish_mart(snapshot)
    star_tables = (model.table for model in (*DIMENSIONS, *STORED_FACTS))
    for table in (
        *star_tables,
        QUALITY_LOG,
        REJECTED_RECORD,
        CHANNEL_DAILY_REVENUE,
        STOCK_POSITIONS,
    ):
        snapshot.read(table).createOrReplaceTempView(table.name)
    warehouse.batch_log().createOrReplaceTempView(BATCH_LOG.name)
    return spark.sql(statement)


def ask(
    spark: SparkSession,
    data_dir: str,
    fact: typing.Literal["sales", "inventory"],
    measures: list[str],
    by: list[str] | None = None,
    where: str = "{}",
    first_day: date | None = None,
    last_day: date | None = None,
    as_is: bool = False,
) -> DataFrame:
    """Aggregate measures by attributes; --where is a JSON map of attributes to allowed values."""
    date_range = (first_day or CALENDAR_START, last_day or CALENDAR_END)
    query = Question(
        SALES if fact == "sales" else INVENTORY,
        measures,
        by or [],
        json.loads(where),
        date_range if first_day or last_day else None,
        as_is,
    )
    return adhoc_star_query(spark, data_dir, query)


OPERATIONS = (load, land, load_files, refresh, audit, history, unused, stream, sql, ask)


def find_jobs() -> list[Callable[..., DataFrame]]:
    """Discover the jobs in all ``JOB_PACKAGES``."""
    packages = (importlib.import_module(f"salesmart.{name}") for name in JOB_PACKAGES)
    module_infos = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in packages
    )
    modules = (
        importlib.import_module(info.name) for info in chain.from_iterable(module_infos)
    )
    return [job for module in modules for job in find_module_jobs(module)]


def find_module_jobs(module: ModuleType) -> list[Callable[..., DataFrame]]:
    """Return a module's public functions with signature ``(spark, data_dir, ...) -> DataFrame``."""
    jobs = []
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        if (
            is_local_public
            and has_job_params
            and signature.return_annotation is DataFrame
        ):
            jobs.append(function)
    return jobs


def build_parser(functions: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to all operations and jobs."""
    parser = argparse.ArgumentParser(prog="salesmart", description=salesmart.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions or (*OPERATIONS, *find_jobs()):
        description = inspect.getdoc(function).replace("%", "%%")
        subparser = subparsers.add_parser(
            function.__name__, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="else show this many rows"
        )
    return parser


def main(argv: Sequence[str] | None = None, functions: Sequence[Callable] = ()) -> None:
    """Parse ``argv`` and run the selected command from ``functions`` or the default commands."""
    arguments = vars(build_parser(functions).parse_args(argv))
    function, output_dir, num_rows = (
        arguments.pop(name) for name in ("function", "output", "rows")
    )
    result_df = function(
        SparkSession.getActiveSession() or build_session(), **arguments
    )
    if result_df is not None and output_dir:
        result_df.write.parquet(output_dir)
    elif result_df is not None:
        result_df.show(num_rows, truncate=False)


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for a parameter, skipping optional parameters of unsupported types."""
    annotation = parameter.annotation
    if type(None) in typing.get_args(annotation):
        annotation = typing.get_args(annotation)[0]
    kwargs_by_type = {
        str: {},
        int: {"type": int},
        date: {"type": date.fromisoformat},
        bool: {"action": "store_true"},
        list[str]: {"nargs": "+"},
    }
    if typing.get_origin(annotation) is typing.Literal:
        kwargs_by_type[annotation] = {"choices": typing.get_args(annotation)}
    if parameter.default is inspect.Parameter.empty:
        subparser.add_argument(parameter.name, **kwargs_by_type[annotation])
    elif annotation in kwargs_by_type:
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag, default=parameter.default, **kwargs_by_type[annotation]
        )
