"""Inferred members for late-arriving products, which sell before they appear in the master feed."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.inferred import IS_PLACEHOLDER
from salesmart.dimensions.model import PRODUCT
from salesmart.facts.model import SALES
from salesmart.facts.star import StoredStar
from salesmart.functions.dates import LOW_DATE
from salesmart.functions.expressions import aggregate, literal
from salesmart.functions.measures import total
from salesmart.operators.sieve import Sieve
from salesmart.plans.loads import (
    LoadOptions,
    has_been_loaded,
    load_history,
    load_increment,
)
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Snapshot, Warehouse

_WITH_PLACEHOLDERS = LoadOptions(placeholders=True)


def dim_product_inferred(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a load with placeholders enabled and return the late-arriving products.

    Each row has the product's early-arriving sales totals and, if it has since arrived in the
    feed, the attributes of its first version.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return summarise_early_arriving_sales(
        load_increment(warehouse, staging, _WITH_PLACEHOLDERS)
    )


def summarise_early_arriving_sales(snapshot: Snapshot) -> DataFrame:
    """Aggregate, per product, the stored sales that predate its first version.

    Most products are valid from ``LOW_DATE``. Their sales from that date on are filtered out
    before the shuffle.
    """
    first_versions_df = PRODUCT.real_members(snapshot).where("version_number = 1")
    products_df = first_versions_df.selectExpr(
        "product_key",
        "product_id",
        f"NOT {IS_PLACEHOLDER} AS is_filled",
        f"if({IS_PLACEHOLDER}, NULL, valid_from) AS filled_date",
        "product_name",
        "category",
        "unit_cost",
    )
    late_products_df = products_df.where(
        f"NOT is_filled OR filled_date > {literal(LOW_DATE)}"
    )
    candidates_df, remaining_df = Sieve(late_products_df.select("product_key")).split(
        snapshot.read(SALES.table)
    )
    daily_sales_df = aggregate(
        candidates_df.union(
            remaining_df.where(f"sent_order_date < {literal(LOW_DATE)}")
        ),
        ["product_key", "sent_order_date"],
        lines="count(*)",
        net_sales=total("net_sales_amount"),
    )
    is_early = "NOT is_filled OR sent_order_date < filled_date"
    early_sales_df = daily_sales_df.join(products_df, "product_key").where(is_early)
    aggregations = {
        "first_order_date": "min(sent_order_date)",
        "fact_rows": "sum(lines)",
        "net_sales": total("net_sales"),
    }
    return aggregate(early_sales_df, products_df.columns, **aggregations).select(
        "product_id", *aggregations, *products_df.columns[2:]
    )


def warehouse_placeholder_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the regular loads with placeholders and return all sales with their resolved product.

    Runs the historical load first if the warehouse has never been loaded.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not has_been_loaded(warehouse.snapshot()):
        load_history(warehouse, staging, options=_WITH_PLACEHOLDERS)
    snapshot = load_increment(warehouse, staging, _WITH_PLACEHOLDERS)
    customer_columns = ["customer_id", "customer_version"]
    measure_columns = [
        "quantity",
        "unit_cost",
        "net_sales_amount",
        "gross_profit_amount",
    ]
    other_columns = ["store_id", "promotion_id", "channel_id", *measure_columns]
    sales_df = StoredStar(snapshot).sales(
        "product_key", *SALES.grain, *customer_columns, *other_columns
    )
    products_df = snapshot.read(PRODUCT.table).selectExpr(
        "product_key",
        "product_id",
        "version_number AS product_version",
        "category",
        f"(product_key > 0 AND {IS_PLACEHOLDER}) IS TRUE AS is_placeholder",
    )
    return sales_df.join(products_df, "product_key").select(
        *SALES.grain, *customer_columns, *products_df.columns[1:], *other_columns
    )
