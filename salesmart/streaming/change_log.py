"""Load the star schema from the source's change data capture (CDC) log instead of full extracts.

Inserts and updates go through the standard quality rules, and entries with an unknown table or
operation are quarantined. A deleted order line is removed from the fact table. A deleted customer
or product is soft-deleted: it is flagged but keeps its history, which past sales still reference.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.dimensions.model import CUSTOMER, PRODUCT
from salesmart.facts.layout import split_live_and_archived
from salesmart.facts.loading import (
    collect_distinct_days,
    load_sales,
    with_date_keys_and_partitions,
)
from salesmart.facts.model import SALES
from salesmart.facts.restating import restate_facts
from salesmart.functions.expressions import (
    listed,
    literal,
    to_select_list,
    with_columns,
)
from salesmart.operators.combine import union_all
from salesmart.operators.latest import latest_per_key
from salesmart.operators.skew import skew_join
from salesmart.quality.cleansing import clean_rows, apply_rules, get_rejected_rows
from salesmart.quality.feeds import CUSTOMERS, ORDER_LINES, PRODUCTS, Feed
from salesmart.quality.quarantine import quarantine
from salesmart.session import run_concurrently
from salesmart.sources.merging import bucket_expr, merge_into, get_affected_partitions
from salesmart.sources.staging import business_columns
from salesmart.sources.tables import LINEAGE_COLUMNS, RECENCY_ORDER, Table
from salesmart.sources.warehouse import Batch, Warehouse
from salesmart.streaming.follow import Inbox, follow
from salesmart.streaming.history import update_history

SOURCE_SYSTEM = "CHANGE_LOG"

_TABLE_NAMES = {CUSTOMERS: "customer", PRODUCTS: "product", ORDER_LINES: "order_line"}
_FIELDS = dict.fromkeys(
    name for feed in _TABLE_NAMES for name in business_columns(feed.source)
)
_IS_VALID_OPERATION = "trim(operation) IN ('I', 'U', 'D')"

# One entry per changed source row, ordered by committed_at and log_position. row_image is the full
# after-image for an insert or update; a delete only needs the key fields.
CHANGE_LOG = Table(
    "staging",
    "source_change_log",
    "log_position bigint, committed_at timestamp_ntz, table_name string, operation string, "
    f"row_image struct<{listed(f'{name}:string' for name in _FIELDS)}>",
)
_LINEAGE = {
    "source_system": literal(SOURCE_SYSTEM),
    "loaded_at": "committed_at",
    "load_batch_id": "0L",
    "source_file": "CAST(NULL AS string)",
    "source_row_num": "log_position",
}

# Deletes are stored as tombstones so that a late-arriving older update cannot reinsert a line.
DELETED_SALES = Table(
    "warehouse",
    "deleted_sales",
    "order_number string, order_line_number int, order_date_key int, "
    f"{LINEAGE_COLUMNS}, order_period_key int",
    partition_by=("order_period_key",),
    sort_by=("order_date_key",),
)
MEMBER_STATUS = Table(
    "warehouse",
    "source_member_status",
    f"dimension_name string, natural_id string, is_deleted boolean, {LINEAGE_COLUMNS}, bucket int",
    partition_by=("bucket",),
    sort_by=("natural_id",),
)


def stream_changes(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Apply incoming ``CHANGE_LOG`` entries to customers, products and the sales fact."""
    return follow(warehouse, inbox, CHANGE_LOG, CHANGE_LOG.name, apply_changes)


def apply_changes(batch: Batch, changes: DataFrame) -> None:
    """Apply a micro-batch of changes, dimensions first so that sales can join to new customers."""
    steps = [partial(_update_member_status, batch, changes)]
    for dimension in (CUSTOMER, PRODUCT):
        upserts_df = _to_staging_rows(changes, dimension.feed).where("NOT is_deleted")
        steps.append(partial(update_history, batch, upserts_df, dimension))
    lines_df = _to_staging_rows(changes, ORDER_LINES)
    upserts_df = lines_df.where("NOT is_deleted")
    rejected_df = union_all(
        [
            get_rejected_rows(ORDER_LINES, upserts_df),
            _reject_unrecognised_changes(changes),
        ]
    )
    steps.append(partial(quarantine, batch, rejected_df))
    steps.append(partial(_delete_sales, batch, lines_df.where("is_deleted")))
    run_concurrently(batch.spark, steps)
    restate_facts(batch)

    clean_df = with_date_keys_and_partitions(
        batch, SALES, clean_rows(ORDER_LINES, upserts_df)
    )
    tombstones_df = batch.read(
        DELETED_SALES, {row.period for row in collect_distinct_days(SALES, clean_df)}
    )
    load_sales(batch, _exclude_deleted_lines(clean_df, tombstones_df))


def _to_staging_rows(changes: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's log entries to its staging schema, using log order as the recency order."""
    entries_df = changes.where(
        f"trim(table_name) = '{_TABLE_NAMES[feed]}' AND {_IS_VALID_OPERATION}"
    )
    return entries_df.selectExpr(
        *(f"row_image.{column}" for column in business_columns(feed.source)),
        "trim(operation) = 'D' AS is_deleted",
        *(f"{value} AS _{name}" for name, value in _LINEAGE.items()),
    )


def _reject_unrecognised_changes(changes: DataFrame) -> DataFrame:
    is_known_table = (
        f"trim(table_name) IN ({listed(map(literal, _TABLE_NAMES.values()))})"
    )
    return changes.where(
        f"({is_known_table} AND {_IS_VALID_OPERATION}) IS NOT TRUE"
    ).selectExpr(
        f"'{CHANGE_LOG.name}' AS source_object",
        "CAST(committed_at AS date) AS load_date",
        *to_select_list(_LINEAGE),
        "'change_entry_recognised' AS reject_rule",
        f"if({is_known_table}, operation, table_name) AS bad_value",
        "'table or operation is not known' AS reject_reason",
        "to_json(row_image) AS raw_payload",
    )


def _delete_sales(batch: Batch, deletions: DataFrame) -> None:
    """Record and apply the latest delete per key, ignoring deletes with a missing or invalid key."""
    typed_df = apply_rules(
        ORDER_LINES, deletions.where("trim(order_number) <> ''")
    ).selectExpr(
        *(f"{column.expression} AS {column.name}" for column in ORDER_LINES.columns),
        *RECENCY_ORDER,
    )
    valid_df = with_date_keys_and_partitions(
        batch, SALES, typed_df.dropna(subset=list(ORDER_LINES.key))
    )
    batch.append(DELETED_SALES, latest_per_key(valid_df, SALES.grain, RECENCY_ORDER))
    for fact, tombstones_df in split_live_and_archived(
        batch, batch.written(DELETED_SALES)
    ).items():
        if periods := get_affected_partitions(batch, fact.table, tombstones_df):
            remaining_df = _exclude_deleted_lines(
                batch.read(fact.table, periods), tombstones_df
            )
            batch.replace(
                fact.table, fact.table.empty(batch.spark), periods, kept=remaining_df
            )


def _exclude_deleted_lines(lines_df: DataFrame, deletions: DataFrame) -> DataFrame:
    recency_expr = f"struct({listed(RECENCY_ORDER)})"
    deletions = deletions.selectExpr(*SALES.grain, f"{recency_expr} AS deletion")
    return skew_join(
        lines_df, deletions, SALES.grain, "left_anti", f"deletion > {recency_expr}"
    )


def _update_member_status(batch: Batch, changes: DataFrame) -> None:
    status_df = union_all(
        _to_staging_rows(changes, dimension.feed).selectExpr(
            f"'{dimension.table.name}' AS dimension_name",
            f"trim({dimension.natural_key[0]}) AS natural_id",
            "is_deleted",
            *(f"_{column} AS {column}" for column in RECENCY_ORDER),
        )
        for dimension in (CUSTOMER, PRODUCT)
    )
    updates_df = with_columns(
        status_df.where("natural_id <> ''"), bucket=bucket_expr("natural_id")
    )
    merge_keys = ["dimension_name", "natural_id"]
    merge_into(
        batch,
        MEMBER_STATUS,
        latest_per_key(updates_df, merge_keys, RECENCY_ORDER),
        updates_df,
        merge_keys,
    )
