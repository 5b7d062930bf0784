"""Alternative customer history models: SCD type 6 and a mini-dimension (SCD type 4)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.lookup import CURRENT_PREFIX, attribute
from salesmart.dimensions.model import ADDRESS_COLUMNS, CUSTOMER
from salesmart.facts.model import SALES
from salesmart.facts.star import open_star
from salesmart.functions.expressions import to_select_list, with_columns
from salesmart.operators.history import build_scd2
from salesmart.operators.skew import skew_join
from salesmart.session import run_concurrently
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Warehouse

CUSTOMER_PROFILE = Table(
    "warehouse",
    "dim_customer_profile",
    "profile_key bigint, loyalty_tier string, customer_segment string",
    surrogate_key="profile_key",
)
CUSTOMER_ADDRESS = Table(
    "warehouse",
    "dim_customer_address",
    "address_key bigint, customer_id string, address_version int, customer_name string, "
    "email string, city string, state_province string, country string, region string, "
    "postal_code string, signup_date date, valid_from date, valid_to date, is_current boolean, "
    "first_customer_version int, last_customer_version int",
    surrogate_key="address_key",
)
SALES_BY_PROFILE = Table(
    "warehouse",
    "fact_sales_profile",
    "order_number string, order_line_number int, order_date_key int, address_key bigint, "
    "profile_key bigint, net_sales_amount decimal(14,2)",
)

PROFILE_COLUMNS = ["loyalty_tier", "customer_segment"]


def dim_customer_type6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version with its prior and current loyalty tier and region.

    The prior value is the last one that differed, so an address change keeps the prior tier.
    """
    tracked_columns = ("loyalty_tier", "region")
    window = "OVER (PARTITION BY customer_id ORDER BY version_number)"
    versions_df = with_columns(
        open_star(spark, data_dir).members(CUSTOMER),
        **{
            f"previous_{column}": f"lag({column}) {window}"
            for column in tracked_columns
        },
    )
    type6_exprs = {}
    for column in tracked_columns:
        type6_exprs |= {
            column: column,
            f"prior_{column}": f"last(nullif(previous_{column}, {column}), true) {window}",
            CURRENT_PREFIX + column: attribute(CUSTOMER, CURRENT_PREFIX + column),
        }
    return versions_df.selectExpr(
        "customer_id",
        "version_number",
        "valid_from",
        "valid_to",
        *to_select_list(type6_exprs),
    )


def dim_customer_mini(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the rapidly changing tier and segment attributes into a profile mini-dimension.

    Customers are then versioned on address only, and each sale carries both surrogate keys. The
    three tables are rebuilt in one batch. Returns the sales joined to both dimensions.
    """
    star = open_star(spark, data_dir)
    version_columns = [*CUSTOMER.feed.column_names, "version_number", "valid_from"]
    versions_df = CUSTOMER.with_reserved(
        star.members(CUSTOMER).selectExpr(*version_columns)
    )
    profiles_df = versions_df.select(*PROFILE_COLUMNS).distinct()
    sales_df = star.sales(
        *SALES.grain,
        "customer_id",
        "customer_version",
        "customer_loyalty_tier",
        "customer_segment",
        "net_sales_amount",
    ).withColumnRenamed("customer_loyalty_tier", "loyalty_tier")
    with Warehouse(spark, warehouse_dir).batch("customer_mini_dimension") as batch:
        run_concurrently(
            spark,
            [
                partial(batch.replace, CUSTOMER_PROFILE, profiles_df),
                partial(
                    batch.replace,
                    CUSTOMER_ADDRESS,
                    _build_address_versions(versions_df),
                ),
            ],
        )
        addresses_df, profiles_df = batch.read(CUSTOMER_ADDRESS), batch.read(
            CUSTOMER_PROFILE
        )
        in_version_range = (
            "customer_version BETWEEN first_customer_version AND last_customer_version"
        )
        keyed_df = skew_join(
            sales_df, addresses_df, ["customer_id"], "inner", in_version_range
        )
        batch.replace(SALES_BY_PROFILE, keyed_df.join(profiles_df, PROFILE_COLUMNS))
    stored_sales_df = batch.read(SALES_BY_PROFILE).join(addresses_df, "address_key")
    return stored_sales_df.join(profiles_df, "profile_key").selectExpr(
        *SALES.grain,
        "customer_id",
        "address_version",
        "profile_key",
        *PROFILE_COLUMNS,
        "net_sales_amount",
    )


def _build_address_versions(versions_df: DataFrame) -> DataFrame:
    source_df = versions_df.selectExpr(
        *CUSTOMER.feed.column_names,
        "valid_from AS effective_date",
        "version_number AS first_customer_version",
        "version_number AS last_customer_version",
    )
    return build_scd2(
        source_df,
        ["customer_id"],
        order=["last_customer_version"],
        tracked=ADDRESS_COLUMNS,
        as_opened=["first_customer_version"],
    ).withColumnRenamed("version_number", "address_version")
