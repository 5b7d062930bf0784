"""Validation rules and clean table schemas for each feed.

Each rule is defined once and shared by cleansing, quarantine and the quality log. Structural
defects are errors and reject the row; defects with a safe default value only produce a warning.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from salesmart.functions.dates import LOW_DATE
from salesmart.functions.expressions import listed, literal
from salesmart.functions.parsing import (
    is_blank,
    is_truthy,
    text_or_default,
    to_amount,
    to_date,
    to_day_of_timestamp,
    to_integer,
    to_unsigned_amount,
    to_unsigned_integer,
)
from salesmart.sources import staging
from salesmart.sources.tables import LINEAGE_COLUMNS, Table

ERROR = "ERROR"
WARN = "WARN"


@dataclass(frozen=True)
class Rule:
    """A validation rule for one raw column.

    ``broken_when`` is the SQL failure condition and may also reference the feed's typed columns.
    """

    name: str
    column: str
    broken_when: str
    problem: str
    rule_type: str = "RANGE"
    severity: str = ERROR


@dataclass(frozen=True)
class CleanColumn:
    """A column of a clean table."""

    name: str
    sql_type: str
    expression: str


@dataclass(frozen=True, eq=False)
class Feed:
    """A staging table with its validation rules, in order of precedence, and its clean schema.

    ``typed`` holds the parsing expressions shared by rules and clean columns. Cleansing keeps one
    row per ``key`` and load date, unless ``keeps_repeats`` leaves deduplication to the fact load.
    ``unique_rule`` names the warning for duplicate keys within a load.
    """

    source: Table
    clean_name: str
    key: tuple[str, ...]
    rules: tuple[Rule, ...]
    columns: tuple[CleanColumn, ...]
    typed: Mapping[str, str] = field(default_factory=dict)
    keeps_repeats: bool = False
    unique_rule: str | None = None

    @property
    def rejecting_rules(self) -> list[Rule]:
        """The rules that send a row to quarantine."""
        return [rule for rule in self.rules if rule.severity == ERROR]

    @property
    def column_names(self) -> list[str]:
        """The business columns of the clean table."""
        return [column.name for column in self.columns]

    @cached_property
    def clean_table(self) -> Table:
        """The typed table that validation writes for this feed."""
        business_schema = listed(
            f"{column.name} {column.sql_type}" for column in self.columns
        )
        schema = f"{business_schema}, load_date date, source_system string, {LINEAGE_COLUMNS}"
        return Table("staging", self.clean_name, schema, is_bulky=True)


def _required_rule(name: str, column: str, severity: str = ERROR) -> Rule:
    return Rule(name, column, is_blank(column), "is blank", "NOT_NULL", severity)


def _parseable_rule(
    name: str, column: str, expected_type: str, severity: str = ERROR
) -> Rule:
    return Rule(
        name,
        column,
        f"typed_{column} IS NULL",
        f"is not {expected_type}",
        severity=severity,
    )


def _non_negative_rule(name: str, column: str) -> Rule:
    return Rule(name, column, f"typed_{column} < 0", "is negative")


def _text_column(
    name: str, source: str | None = None, blank: str = "Unknown"
) -> CleanColumn:
    return CleanColumn(name, "string", text_or_default(source or name, blank))


def _id_column(name: str) -> CleanColumn:
    return _text_column(name, blank="UNKNOWN")


def _typed_column(name: str, sql_type: str) -> CleanColumn:
    return CleanColumn(name, sql_type, f"typed_{name}")


def _count_or_zero(name: str) -> CleanColumn:
    return CleanColumn(name, "int", f"coalesce({to_unsigned_integer(name)}, 0)")


def _amount_or_zero(name: str) -> CleanColumn:
    return CleanColumn(
        name, "decimal(12,2)", f"coalesce({to_unsigned_amount(name)}, 0.00)"
    )


STORES = Feed(
    source=staging.STG_STORE,
    clean_name="clean_stores",
    key=("store_id",),
    typed={"typed_square_feet": to_unsigned_integer("square_feet")},
    rules=(
        _required_rule("store_id_not_null", "store_id"),
        _parseable_rule(
            "store_square_feet_numeric", "square_feet", "an unsigned integer", WARN
        ),
        _required_rule("store_region_not_null", "region_name", WARN),
    ),
    columns=(
        _id_column("store_id"),
        _text_column("store_name"),
        _text_column("store_type"),
        _text_column("city", "city_name"),
        _text_column("state_province"),
        _text_column("country", "country_name"),
        _text_column("region", "region_name"),
        CleanColumn("square_feet", "int", "coalesce(typed_square_feet, 0)"),
        CleanColumn(
            "opened_date",
            "date",
            f"coalesce({to_date('opened_date')}, {literal(LOW_DATE)})",
        ),
    ),
)

CUSTOMERS = Feed(
    source=staging.STG_CUSTOMER,
    clean_name="clean_customers",
    key=("customer_id",),
    typed={"typed_signup_date": to_date("signup_date")},
    rules=(
        _required_rule("customer_id_not_null", "customer_id"),
        _parseable_rule("customer_signup_date_parseable", "signup_date", "a date"),
    ),
    unique_rule="customer_id_unique",
    columns=(
        _id_column("customer_id"),
        _text_column("customer_name"),
        _text_column("email"),
        _text_column("customer_segment", "segment_code"),
        _text_column("loyalty_tier"),
        _text_column("city", "city_name"),
        _text_column("state_province"),
        _text_column("country", "country_name"),
        _text_column("region", "region_name"),
        _text_column("postal_code"),
        _typed_column("signup_date", "date"),
    ),
)

PRODUCTS = Feed(
    source=staging.STG_PRODUCT,
    clean_name="clean_products",
    key=("product_id",),
    typed={
        "typed_unit_cost": to_amount("unit_cost"),
        "typed_list_price": to_amount("list_price"),
    },
    rules=(
        _parseable_rule("product_unit_cost_numeric", "unit_cost", "a number"),
        _parseable_rule("product_list_price_numeric", "list_price", "a number"),
        _non_negative_rule("product_list_price_non_negative", "list_price"),
        _non_negative_rule("product_unit_cost_non_negative", "unit_cost"),
        _required_rule("product_id_not_null", "product_id"),
    ),
    unique_rule="product_id_unique",
    columns=(
        _id_column("product_id"),
        _text_column("product_name"),
        _text_column("category", "category_name"),
        _text_column("subcategory", "subcategory_name"),
        _text_column("brand", "brand_name"),
        _typed_column("unit_cost", "decimal(12,2)"),
        _typed_column("list_price", "decimal(12,2)"),
        CleanColumn("is_active", "boolean", is_truthy("is_active")),
    ),
)

ORDER_LINES = Feed(
    source=staging.STG_ORDER_LINE,
    clean_name="clean_order_lines",
    key=("order_number", "order_line_number", "order_date"),
    keeps_repeats=True,
    typed={
        "typed_quantity": to_integer("quantity"),
        "typed_ordered_at": to_day_of_timestamp("ordered_at"),
        "typed_unit_price": to_amount("unit_price"),
        "typed_order_line_number": to_integer("order_line_number"),
    },
    rules=(
        _parseable_rule("orderline_quantity_numeric", "quantity", "an integer"),
        Rule(
            "orderline_quantity_non_zero", "quantity", "typed_quantity = 0", "is zero"
        ),
        _parseable_rule("orderline_ordered_at_parseable", "ordered_at", "a date"),
        _parseable_rule("orderline_unit_price_numeric", "unit_price", "a number"),
        _non_negative_rule("orderline_unit_price_non_negative", "unit_price"),
        _required_rule("orderline_order_number_not_null", "order_number"),
        Rule(
            "orderline_line_number_positive",
            "order_line_number",
            "(typed_order_line_number >= 1 AND typed_order_line_number <= 32767) IS NOT TRUE",
            "is not an integer from 1 to 32767",
        ),
    ),
    columns=(
        _id_column("order_number"),
        _typed_column("order_line_number", "int"),
        CleanColumn("order_date", "date", "typed_ordered_at"),
        CleanColumn("shipped_date", "date", to_date("shipped_date")),
        CleanColumn("shipped_date_blank", "boolean", is_blank("shipped_date")),
        _id_column("customer_id"),
        _id_column("store_id"),
        _id_column("channel_id"),
        _id_column("product_id"),
        _text_column("promotion_id", blank=""),
        _text_column("order_status"),
        _text_column("payment_method"),
        _text_column("shipping_priority"),
        CleanColumn("is_gift", "boolean", is_truthy("is_gift")),
        _typed_column("quantity", "int"),
        _typed_column("unit_price", "decimal(12,2)"),
        _amount_or_zero("discount_amount"),
        _amount_or_zero("tax_amount"),
    ),
)

INVENTORY = Feed(
    source=staging.STG_INVENTORY,
    clean_name="clean_inventory",
    key=("snapshot_date", "product_id", "store_id"),
    typed={
        "typed_quantity_on_hand": to_integer("quantity_on_hand"),
        "typed_snapshot_date": to_date("snapshot_date"),
    },
    rules=(
        Rule(
            "inventory_quantity_on_hand_non_negative",
            "quantity_on_hand",
            "(typed_quantity_on_hand >= 0) IS NOT TRUE",
            "is not an integer of at least 0",
        ),
        _parseable_rule("inventory_snapshot_date_parseable", "snapshot_date", "a date"),
    ),
    columns=(
        _typed_column("snapshot_date", "date"),
        _id_column("product_id"),
        _id_column("store_id"),
        _typed_column("quantity_on_hand", "int"),
        _count_or_zero("quantity_on_order"),
        _count_or_zero("reorder_point"),
        _amount_or_zero("unit_cost"),
    ),
)

PROMOTIONS = Feed(
    source=staging.REF_PROMOTION,
    clean_name="clean_promotions",
    key=("promotion_id",),
    rules=(
        _required_rule("promotion_id_not_null", "promotion_id"),
        Rule(
            "promotion_id_not_reserved",
            "promotion_id",
            "trim(promotion_id) IN ('UNKNOWN', 'N/A')",
            "is a reserved id",
        ),
        Rule(
            "promotion_discount_pct_fraction",
            "discount_pct",
            "(discount_pct < 0 OR discount_pct > 1)",
            "is not a fraction from 0 to 1",
        ),
        _required_rule("promotion_start_date_not_null", "start_date"),
        _required_rule("promotion_end_date_not_null", "end_date"),
        Rule(
            "promotion_window_ordered",
            "end_date",
            "end_date < start_date",
            "precedes the start",
        ),
    ),
    columns=(
        _id_column("promotion_id"),
        _text_column("promotion_name"),
        _text_column("promotion_type"),
        CleanColumn("discount_pct", "decimal(6,4)", "coalesce(discount_pct, 0.0000)"),
        CleanColumn("start_date", "date", "start_date"),
        CleanColumn("end_date", "date", "end_date"),
    ),
)

CHANNELS = Feed(
    source=staging.REF_CHANNEL,
    clean_name="clean_channels",
    key=("channel_id",),
    rules=(_required_rule("channel_id_not_null", "channel_id"),),
    columns=(
        _id_column("channel_id"),
        _text_column("channel_name"),
        _text_column("channel_group"),
    ),
)

MASTER_FEEDS = (STORES, CUSTOMERS, PRODUCTS)
FACT_FEEDS = (ORDER_LINES, INVENTORY)
EXTRACT_FEEDS = (*FACT_FEEDS, *MASTER_FEEDS)
REFERENCE_FEEDS = (PROMOTIONS, CHANNELS)
