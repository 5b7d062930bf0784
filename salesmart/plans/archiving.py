"""Archive old order years from the live sales fact table.

Later loads upsert rows for archived years into the archive table.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart.facts.layout import FIRST_LIVE_YEAR_PROPERTY, UNKNOWN_PERIOD
from salesmart.facts.model import ARCHIVED_SALES, SALES
from salesmart.facts.star import StoredStar
from salesmart.functions.expressions import aggregate
from salesmart.functions.measures import total
from salesmart.mart.views import publish_view
from salesmart.operators.combine import union_all
from salesmart.plans.loads import has_been_loaded, load_history, load_increment
from salesmart.quality.constraints import ConstraintViolationError
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Batch, Warehouse


def archive_sales(warehouse: Warehouse, first_live_year: int) -> Batch:
    """Move the years before ``first_live_year`` to the archive in a separate batch.

    The live partitions are dropped only after the copy's row count and checksum are verified.
    """
    with warehouse.batch("sales_archive") as batch:
        cutoff_year = max(first_live_year, batch.marks.get(FIRST_LIVE_YEAR_PROPERTY, 0))
        batch.marks[FIRST_LIVE_YEAR_PROPERTY] = cutoff_year
        live_periods = map(int, batch.partitions(SALES.table))
        if periods := [
            period
            for period in live_periods
            if UNKNOWN_PERIOD < period < cutoff_year * 10000
        ]:
            to_archive_df = batch.read(SALES.table, periods)
            batch.replace(
                ARCHIVED_SALES.table, to_archive_df.limit(0), (), kept=to_archive_df
            )
            source_checksum, archive_checksum = (
                df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
                for df in (to_archive_df, batch.written(ARCHIVED_SALES.table))
            )
            if source_checksum != archive_checksum:
                raise ConstraintViolationError(
                    "the archive differs from the sales that it should hold"
                )
            batch.drop(SALES.table, periods)
    return batch


def fact_sales_archive(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_live_year: int = 2024,
) -> DataFrame:
    """Archive old order years, run an incremental load, and return each year's location and totals.

    Runs the historical load first if the warehouse has never been loaded.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not has_been_loaded(warehouse.snapshot()):
        load_history(warehouse, staging)
    archived_df = archive_sales(warehouse, first_live_year).written(
        ARCHIVED_SALES.table
    )
    snapshot = load_increment(warehouse, staging)
    year_expr = "CAST(order_month_key DIV 100 AS int) AS order_year"
    location_dfs = (
        snapshot.read(fact.table).selectExpr(
            year_expr, f"'{name}' AS location", "net_sales_amount"
        )
        for name, fact in (("live", SALES), ("archive", ARCHIVED_SALES))
    )
    view_df = publish_view(StoredStar(snapshot), "vw_sales_detail")
    flagged_dfs = (
        archived_df.selectExpr(year_expr, "1 AS moved"),
        view_df.selectExpr("order_year", "1 AS shown"),
    )
    return aggregate(
        union_all([*location_dfs, *flagged_dfs]),
        ["order_year"],
        location="max(location)",
        rows_moved="count(moved)",
        row_count="count(location)",
        net_sales=total("net_sales_amount"),
        view_rows="count(shown)",
    )
