"""Raw staging tables. Feed business columns are all strings, so bad values cannot fail landing."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.expressions import listed, literal
from salesmart.sources.tables import Table

# The first day of incremental loading. Rows that landed earlier belong to the historical load.
CUTOVER = date(2025, 7, 1)

# Added on landing. Only rows landed from files have a _source_file; the column may be absent.
AUDIT_COLUMNS = (
    "_load_batch_id bigint, _loaded_at timestamp_ntz, _source_system string, "
    "_source_row_num bigint, _source_file string"
)


def _string_table(name: str, columns: str) -> Table:
    business_schema = listed(f"{column} string" for column in columns.split())
    return Table("staging", name, f"{business_schema}, {AUDIT_COLUMNS}")


STG_STORE = _string_table(
    "stg_store",
    "store_id store_name store_type city_name state_province country_name region_name "
    "square_feet opened_date",
)
STG_CUSTOMER = _string_table(
    "stg_customer",
    "customer_id customer_name email segment_code loyalty_tier signup_date city_name "
    "state_province country_name region_name postal_code",
)
STG_PRODUCT = _string_table(
    "stg_product",
    "product_id product_name category_name subcategory_name brand_name unit_cost list_price "
    "is_active",
)
STG_ORDER_LINE = _string_table(
    "stg_sales_order_line",
    "order_number order_line_number ordered_at shipped_date customer_id store_id channel_id "
    "product_id promotion_id order_status payment_method shipping_priority is_gift quantity "
    "unit_price discount_amount tax_amount",
)
STG_INVENTORY = _string_table(
    "stg_inventory",
    "snapshot_date product_id store_id quantity_on_hand quantity_on_order reorder_point unit_cost",
)
REF_CHANNEL = _string_table("ref_channel", "channel_id channel_name channel_group")
REF_PROMOTION = Table(
    "staging",
    "ref_promotion",
    "promotion_id string, promotion_name string, promotion_type string, "
    f"discount_pct decimal(6,4), start_date date, end_date date, {AUDIT_COLUMNS}",
)
REF_ORDER_FLAG = Table(
    "staging", "ref_order_flag", "flag_name string, flag_value string"
)
PROMOTION_LISTING = Table(
    "staging",
    "promotion_listing",
    "promotion_id string, product_id string, store_id string",
)
ORDER_REP = Table(
    "staging", "order_rep", "order_number string, rep_id string, credit_weight int"
)
REJECT_CORRECTION = Table(
    "staging",
    "reject_correction",
    "correction_id bigint, load_batch_id bigint, source_file string, source_row_num bigint, "
    "column_name string, new_value string",
)


def business_columns(table: Table) -> list[str]:
    """Return the columns supplied by the source system, in feed order."""
    return [column for column in table.types if not column.startswith("_")]


@dataclass(frozen=True)
class Staging:
    """Reader for the staging tables, optionally filtered to a subset of loads."""

    spark: SparkSession
    read: Callable[[Table], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, staging_dir: str) -> "Staging":
        """Create a reader for tables stored as ``<staging_dir>/<table name>.parquet``."""

        def read(table: Table) -> DataFrame:
            return spark.read.schema(table.schema).parquet(
                f"{staging_dir}/{table.name}.parquet"
            )

        return cls(spark, read)

    def before(self, cutoff_date: date) -> "Staging":
        """Filter to rows that landed before ``cutoff_date``."""
        return self.where(
            f"_loaded_at < {literal(datetime.combine(cutoff_date, time.min))}"
        )

    def since(self, start_date: date) -> "Staging":
        """Filter to rows that landed on or after ``start_date``."""
        return self.where(
            f"_loaded_at >= {literal(datetime.combine(start_date, time.min))}"
        )

    def where(self, condition: str) -> "Staging":
        """Filter by a condition on the audit columns. Tables without them are not filtered."""

        def read(table: Table) -> DataFrame:
            rows = self.read(table)
            return rows.where(condition) if "_loaded_at" in table.types else rows

        return Staging(self.spark, read)
