"""Builders for small staging inputs in tests. All names, addresses and orders are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import staging
from salesmart.sources.staging import Staging
from salesmart.sources.tables import Table, parse_column_types

FIRST_LOAD = "2025-06-30"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,4)": pa.decimal128(6, 4),
    "decimal(16,2)": pa.decimal128(16, 2),
}
_DEFAULT_ADDRESS = {
    "city_name": "Elm",
    "state_province": "Vale",
    "country_name": "Aria",
    "region_name": "East",
}
_row_numbers = count(10_000_000)

Row = tuple[Table, dict]


def line(order_number: str | None = "SO-A", loaded: str = FIRST_LOAD, **values) -> Row:
    """Build an order line from valid defaults, overridden by ``values``."""
    defaults = {
        "order_number": order_number,
        "order_line_number": "1",
        "ordered_at": "2025-03-10 09:00:00",
        "shipped_date": "2025-03-12",
        "customer_id": "C-A",
        "store_id": "S-A",
        "channel_id": "CH-A",
        "product_id": "P-A",
        "promotion_id": "",
        "order_status": "Placed",
        "payment_method": "Card",
        "shipping_priority": "Rush",
        "is_gift": "N",
        "quantity": "3",
        "unit_price": "19.99",
        "discount_amount": "5.00",
        "tax_amount": "1.00",
    }
    return _landed(staging.STG_ORDER_LINE, loaded, defaults | values)


def position(snapshot_date: str | None, loaded: str = "2025-12-31", **values) -> Row:
    """Build a valid stock position row."""
    defaults = {
        "snapshot_date": snapshot_date,
        "product_id": "P-A",
        "store_id": "S-A",
        "quantity_on_hand": "100",
        "quantity_on_order": "0",
        "reorder_point": "10",
        "unit_cost": "2.50",
    }
    return _landed(staging.STG_INVENTORY, loaded, defaults | values)


def customer(
    customer_id: str | None = "C-A", loaded: str = FIRST_LOAD, **values
) -> Row:
    """Build a valid customer row."""
    defaults = {
        "customer_id": customer_id,
        "customer_name": f"Name of {customer_id}",
        "email": f"{customer_id}@example.invalid",
        "segment_code": "Home",
        "loyalty_tier": "Silver",
        "signup_date": "2021-05-04",
        "postal_code": "1000",
    }
    return _landed(staging.STG_CUSTOMER, loaded, defaults | _DEFAULT_ADDRESS | values)


def product(product_id: str | None = "P-A", loaded: str = FIRST_LOAD, **values) -> Row:
    """Build a valid product row."""
    defaults = {
        "product_id": product_id,
        "product_name": f"Name of {product_id}",
        "category_name": "Tools",
        "subcategory_name": "Saws",
        "brand_name": "Brand",
        "unit_cost": "10.00",
        "list_price": "19.99",
        "is_active": "Y",
    }
    return _landed(staging.STG_PRODUCT, loaded, defaults | values)


def store(store_id: str | None = "S-A", loaded: str = FIRST_LOAD, **values) -> Row:
    """Build a valid store row."""
    defaults = {
        "store_id": store_id,
        "store_name": f"Name of {store_id}",
        "store_type": "Depot",
        "square_feet": "900",
        "opened_date": "2010-01-01",
    }
    return _landed(staging.STG_STORE, loaded, defaults | _DEFAULT_ADDRESS | values)


def promotion(
    promotion_id: str | None = "PR-A", loaded: str = FIRST_LOAD, **values
) -> Row:
    """Build a valid promotion row."""
    defaults = {
        "promotion_id": promotion_id,
        "promotion_name": "Spring",
        "promotion_type": "Percent",
        "discount_pct": Decimal("0.1"),
        "start_date": date(2025, 3, 8),
        "end_date": date(2025, 3, 12),
    }
    return _landed(staging.REF_PROMOTION, loaded, defaults | values)


def channel(channel_id: str | None = "CH-A", loaded: str = FIRST_LOAD, **values) -> Row:
    """Build a valid channel row."""
    defaults = {
        "channel_id": channel_id,
        "channel_name": f"Via {channel_id}",
        "channel_group": "Web",
    }
    return _landed(staging.REF_CHANNEL, loaded, defaults | values)


def flag(name: str, value: str) -> Row:
    """Build a reference row for an allowed order flag value."""
    return staging.REF_ORDER_FLAG, {"flag_name": name, "flag_value": value}


def default_master_rows() -> list[Row]:
    """Return the master data rows referenced by the default order line and stock position."""
    flags = {
        "order_status": "Placed",
        "payment_method": "Card",
        "shipping_priority": "Rush",
    }
    return [
        customer(),
        product(),
        store(),
        promotion(),
        channel(),
        *map(flag, flags, flags.values()),
    ]


def to_arrow(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Convert mappings or tuples to an Arrow table with the given DDL schema."""
    types = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in parse_column_types(schema).items()
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(to_arrow(schema, rows), schema)


def rows_for_table(table: Table, rows: Iterable[Row]) -> list[dict]:
    """Return the records that belong to the given table."""
    return [record for row_table, record in rows if row_table is table]


def stage(spark: SparkSession, *rows: Row) -> Staging:
    """Create a staging area containing only the given rows."""
    return Staging(
        spark, lambda table: make_df(spark, table.schema, rows_for_table(table, rows))
    )


def write_rows(path: Path, table: Table, rows: Iterable[Row]) -> None:
    """Write a table's rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table.schema, rows_for_table(table, rows)), path)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for several."""
    collected = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in rows.selectExpr(*columns).collect()
    ]
    try:
        return sorted(collected)
    except TypeError:
        return sorted(collected, key=repr)


def _landed(table: Table, loaded: str, business_fields: dict) -> Row:
    loaded_at = datetime.fromisoformat(loaded)
    audit_fields = {
        "_load_batch_id": loaded_at.toordinal(),
        "_loaded_at": loaded_at,
        "_source_system": "TEST",
        "_source_row_num": next(_row_numbers),
    }
    return table, audit_fields | business_fields
