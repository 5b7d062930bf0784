"""Sales and inventory fact definitions: grain, storage layout and dimension roles."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from salesmart.dimensions import model as dimensions
from salesmart.dimensions.calendar import role_attributes
from salesmart.dimensions.lookup import CURRENT_PREFIX
from salesmart.dimensions.model import Dimension
from salesmart.functions.measures import IS_BELOW_REORDER_POINT, margin
from salesmart.quality import feeds
from salesmart.quality.feeds import Feed
from salesmart.sources.tables import LINEAGE_COLUMNS, DW_AUDIT_COLUMNS, Table

# Sales rows retain their order date and natural keys under this prefix so lookups can be repeated.
SOURCE_ID_PREFIX = "sent_"


@dataclass(frozen=True, eq=False)
class Role:
    """A dimension's role in a fact. ``attributes`` maps business names to dimension columns."""

    name: str
    dimension: Dimension
    attributes: Mapping[str, str]

    @property
    def key(self) -> str:
        """The fact's foreign key column."""
        return f"{self.name}_key"

    @property
    def is_date(self) -> bool:
        """Whether this role uses the date dimension, whose keys need no lookup."""
        return self.dimension is dimensions.DATE


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table, unique on ``grain``.

    ``day`` is the event date role; clean rows hold the date in a column named after it. ``roles``
    are in join order: dimensions that may need a shuffle come first, while rows are still narrow.
    ``amount`` is the column used to reconcile loads, and ``derived`` defines columns that are
    computed at read time instead of being stored.
    """

    table: Table
    feed: Feed
    grain: tuple[str, ...]
    day: Role
    roles: tuple[Role, ...]
    amount: str
    derived: Mapping[str, str]

    @property
    def month_key(self) -> str:
        """The partition column that holds the event's month as yyyyMM."""
        return self.table.partition_by[-2]

    @property
    def period_key(self) -> str:
        """The finest partition column: the event's day or month, depending on the layout."""
        return self.table.partition_by[-1]

    @property
    def looked_up(self) -> list[Role]:
        """The roles whose keys require a dimension lookup."""
        return [role for role in self.roles if not role.is_date]


def _build_role(name: str, dimension: Dimension, *columns: str, **aliases: str) -> Role:
    attributes = {**{column: column for column in columns}, **aliases}
    if dimension.is_versioned:
        attributes |= {
            CURRENT_PREFIX + alias: CURRENT_PREFIX + column
            for alias, column in attributes.items()
        }
    return Role(name, dimension, attributes)


ORDER_DATE = Role("order_date", dimensions.DATE, role_attributes("order"))
SHIP_DATE = Role("ship_date", dimensions.DATE, role_attributes("ship"))
SNAPSHOT_DATE = Role("snapshot_date", dimensions.DATE, role_attributes("snapshot"))
CUSTOMER = _build_role(
    "customer",
    dimensions.CUSTOMER,
    "customer_id",
    "customer_name",
    "customer_segment",
    customer_version="version_number",
    customer_loyalty_tier="loyalty_tier",
    customer_city="city",
    customer_state_province="state_province",
    customer_country="country",
    customer_region="region",
)
PRODUCT = _build_role(
    "product",
    dimensions.PRODUCT,
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    product_version="version_number",
    product_unit_cost="unit_cost",
    product_list_price="list_price",
)
STORE = _build_role(
    "store",
    dimensions.STORE,
    "store_id",
    "store_name",
    "store_type",
    store_city="city",
    store_region="region",
)
PROMOTION = _build_role(
    "promotion",
    dimensions.PROMOTION,
    "promotion_id",
    "promotion_name",
    "promotion_type",
    promotion_discount_pct="discount_pct",
)
CHANNEL = _build_role(
    "channel", dimensions.CHANNEL, "channel_id", "channel_name", "channel_group"
)
ORDER_JUNK = _build_role(
    "order_junk", dimensions.ORDER_JUNK, *dimensions.ORDER_JUNK.natural_key
)

SALES = Fact(
    table=Table(
        "warehouse",
        "fact_sales",
        "sales_key bigint, order_number string, order_line_number int, order_date_key int, "
        "ship_date_key int, customer_key bigint, product_key bigint, store_key bigint, "
        "promotion_key bigint, channel_key bigint, order_junk_key int, quantity int, "
        "unit_price decimal(12,2), unit_cost decimal(12,2), discount_amount decimal(12,2), "
        "tax_amount decimal(12,2), gross_sales_amount decimal(14,2), "
        "total_cost_amount decimal(14,2), net_sales_amount decimal(14,2), "
        f"gross_profit_amount decimal(14,2), {LINEAGE_COLUMNS}, {DW_AUDIT_COLUMNS}, "
        "sent_order_date date, sent_customer_id string, sent_product_id string, "
        "sent_store_id string, sent_promotion_id string, sent_channel_id string, "
        "sent_order_status string, sent_payment_method string, sent_shipping_priority string, "
        "sent_is_gift boolean, year_partition string, order_month_key int, order_period_key int",
        surrogate_key="sales_key",
        partition_by=("year_partition", "order_month_key", "order_period_key"),
        sort_by=("order_date_key", "order_number", "order_line_number"),
        is_bulky=True,
    ),
    feed=feeds.ORDER_LINES,
    grain=("order_number", "order_line_number", "order_date_key"),
    day=ORDER_DATE,
    roles=(
        CUSTOMER,
        PRODUCT,
        ORDER_DATE,
        SHIP_DATE,
        STORE,
        PROMOTION,
        CHANNEL,
        ORDER_JUNK,
    ),
    amount="net_sales_amount",
    derived={
        "ship_date": "if(ship_date_key = 0, NULL, ship_date)",
        "is_shipped": "ship_date_key <> 0",
        "gross_margin_pct": margin("gross_profit_amount", "net_sales_amount"),
    },
)

INVENTORY = Fact(
    table=Table(
        "warehouse",
        "fact_inventory_snapshot",
        "snapshot_date_key int, product_key bigint, store_key bigint, quantity_on_hand int, "
        "quantity_on_order int, reorder_point int, inventory_value_amount decimal(14,2), "
        f"is_stockout boolean, clean_rows bigint, {LINEAGE_COLUMNS}, {DW_AUDIT_COLUMNS}, "
        "snapshot_month_key int, snapshot_period_key int",
        partition_by=("snapshot_month_key", "snapshot_period_key"),
        sort_by=("snapshot_date_key", "product_key", "store_key"),
        is_bulky=True,
    ),
    feed=feeds.INVENTORY,
    grain=("product_key", "store_key", "snapshot_date_key"),
    day=SNAPSHOT_DATE,
    roles=(PRODUCT, SNAPSHOT_DATE, STORE),
    amount="inventory_value_amount",
    derived={"is_below_reorder_point": IS_BELOW_REORDER_POINT},
)

FACTS = (SALES, INVENTORY)

ARCHIVED_SALES = replace(SALES, table=replace(SALES.table, name="fact_sales_archive"))
STORED_FACTS = (*FACTS, ARCHIVED_SALES)

# Log of every clean position loaded into the inventory fact, with its natural keys.
POSITION_LOG = Table(
    "staging",
    "clean_inventory_log",
    f"{feeds.INVENTORY.clean_table.schema}, snapshot_date_key int, snapshot_period_key int",
    partition_by=("snapshot_period_key",),
    is_bulky=True,
)
