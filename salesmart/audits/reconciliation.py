"""Reconcile row counts and revenue across layers to detect data loss or double counting."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.facts.star import StoredStar, open_star
from salesmart.functions.expressions import aggregate, listed, literal
from salesmart.functions.measures import to_money, total
from salesmart.mart.rollups import CUSTOMER_RFM, SALES_MONTHLY, read_rollup
from salesmart.mart.views import VIEWS
from salesmart.operators.combine import union_all
from salesmart.operators.latest import latest_per_key
from salesmart.plans.loads import ensure_warehouse_loaded
from salesmart.quality.cleansing import read_valid
from salesmart.quality.feeds import EXTRACT_FEEDS, ORDER_LINES, Feed
from salesmart.quality.outcomes import profile_loads
from salesmart.quality.validation import superseded_rows
from salesmart.sources.staging import Staging
from salesmart.sources.tables import RECENCY_ORDER


def audit_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, unchanged, superseded and rejected rows of each staged load."""
    staging = Staging.in_folder(spark, data_dir)
    profile_df = profile_loads(staging, EXTRACT_FEEDS).drop("outcomes")
    outcome_dfs = (
        get_outcomes(staging, feed)
        for get_outcomes in (_classify_changes, superseded_rows)
        for feed in EXTRACT_FEEDS
    )
    return aggregate(
        union_all([profile_df, *outcome_dfs]),
        ["source_object", "load_date"],
        rows_read="sum(rows_read)",
        rows_inserted="count_if(effect = 'inserted')",
        rows_updated="count_if(effect = 'updated')",
        rows_unchanged="count_if(effect = 'unchanged')",
        rows_superseded="coalesce(sum(rows_superseded), 0)",
        rows_rejected="sum(rows_read) - sum(rows_valid)",
    )


def audit_revenue_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile net sales across clean order lines, the fact table, the view and both rollups.

    The view and the monthly rollup must match the fact table. Clean order lines also include
    superseded rows, and the customer rollup excludes sales to reserved customer members. Loads
    the warehouse first if it was never loaded.
    """
    staging = Staging.in_folder(spark, data_dir)
    star = StoredStar(ensure_warehouse_loaded(staging, warehouse_dir).snapshot())
    order_lines_df = read_valid(staging, ORDER_LINES)
    dfs_by_name = {
        "clean_order_lines": order_lines_df.selectExpr(
            "quantity * unit_price - discount_amount AS net_sales_amount"
        ),
        "fact_sales_load": star.sales("net_sales_amount"),
        "sales_detail": VIEWS["vw_sales_detail"](star),
        "sales_monthly_rollup": read_rollup(star, SALES_MONTHLY),
        "customer_rfm": read_rollup(star, CUSTOMER_RFM),
    }
    totals_df = union_all(
        df.selectExpr(
            f"'{name}' AS object_name",
            "count(*) AS row_count",
            f"{total('net_sales_amount')} AS net_sales",
        )
        for name, df in dfs_by_name.items()
    )
    fact_total_expr = (
        "max(if(object_name = 'fact_sales_load', net_sales, NULL)) OVER ()"
    )
    return totals_df.selectExpr(
        "*", f"{to_money(f'net_sales - {fact_total_expr}')} AS gap_to_fact"
    )


def audit_revenue_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly net sales by the landing batch of each order line's latest record.

    Late-arriving batches explain why a previously reported total has changed.
    """
    sales_df = open_star(spark, data_dir).sales(
        "order_year_month", "loaded_at", "load_batch_id", "net_sales_amount"
    )
    return aggregate(
        sales_df.selectExpr("*", "CAST(loaded_at AS date) AS load_date"),
        ["order_year_month", "load_date", "load_batch_id"],
        line_count="count(*)",
        net_sales=total("net_sales_amount"),
    )


def _classify_changes(staging: Staging, feed: Feed) -> DataFrame:
    """Classify the latest record per key and load date as inserted, updated or unchanged."""
    latest_df = latest_per_key(
        read_valid(staging, feed), [*feed.key, "load_date"], RECENCY_ORDER
    )
    values_expr = f"struct({listed(column for column in feed.column_names if column not in feed.key)})"
    previous_expr = (
        f"lag({values_expr}) OVER (PARTITION BY {listed(feed.key)} ORDER BY load_date)"
    )
    return latest_df.selectExpr(
        "load_date", f"{values_expr} = {previous_expr} AS is_same"
    ).selectExpr(
        f"{literal(feed.source.name)} AS source_object",
        "load_date",
        "CASE WHEN is_same THEN 'unchanged' WHEN NOT is_same THEN 'updated' ELSE 'inserted' END "
        "AS effect",
    )
