"""Replay quarantined order lines from their stored payloads, without re-extracting the source."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.expressions import (
    aggregate,
    listed,
    literal,
    to_select_list,
    with_columns,
)
from salesmart.functions.measures import NET_SALES
from salesmart.operators.latest import latest_per_key
from salesmart.quality.cleansing import apply_rules, get_rejected_rows, get_valid_rows
from salesmart.quality.feeds import ORDER_LINES
from salesmart.quality.quarantine import REJECTED_RECORD, quarantine_feeds
from salesmart.session import materialize, run_concurrently
from salesmart.sources.staging import REJECT_CORRECTION, Staging, business_columns
from salesmart.sources.tables import RECENCY_ORDER
from salesmart.sources.warehouse import Batch, Warehouse

# The quarantine is append-only. Each replay splits all of its order lines into these two tables.
RECOVERED_LINES = replace(ORDER_LINES.clean_table, name="recovered_order_lines")
STILL_REJECTED = replace(REJECTED_RECORD, name="still_rejected_order_lines")

_FIELDS = business_columns(ORDER_LINES.source)
_ROW_ID = (
    "struct(load_batch_id, coalesce(source_file, '') AS file, source_row_num) AS row_id"
)


def apply_corrections(
    quarantined_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Deduplicate quarantined order lines and apply the latest correction to each column.

    A null correction overwrites the original value. The result uses the staging schema, plus
    ``first_rule`` and ``columns_corrected``.
    """
    valid_corrections_df = corrections_df.where(
        f"column_name IN ({listed(map(literal, _FIELDS))})"
    )
    latest_corrections_df = latest_per_key(
        valid_corrections_df.selectExpr(
            _ROW_ID, "column_name", "new_value", "correction_id"
        ),
        ["row_id", "column_name"],
        ["correction_id"],
    )
    row_corrections_df = aggregate(
        latest_corrections_df,
        ["row_id"],
        fixes="map_from_entries(collect_list(struct(column_name, new_value)))",
    )
    lines_df = quarantined_df.where(f"source_object = '{ORDER_LINES.source.name}'")
    payload_schema = listed(f"{column} string" for column in _FIELDS)
    corrected_exprs = {
        column: f"if(map_contains_key(fixes, '{column}'), fixes['{column}'], raw.{column})"
        for column in _FIELDS
    }
    return (
        latest_per_key(lines_df.selectExpr("*", _ROW_ID), ["row_id"], ["batch_id"])
        .selectExpr("*", f"from_json(raw_payload, '{payload_schema}') AS raw")
        .join(row_corrections_df, "row_id", "left")
        .selectExpr(
            *to_select_list(corrected_exprs),
            *(f"{column} AS _{column}" for column in ("source_system", *RECENCY_ORDER)),
            "reject_rule AS first_rule",
            "coalesce(array_size(map_keys(fixes)), 0) AS columns_corrected",
        )
    )


def replay_quarantine(batch: Batch, corrections_df: DataFrame) -> DataFrame:
    """Revalidate the corrected lines, write the recovered and rejected ones, and return them all.

    Recovered lines keep their original load timestamp, so they never overwrite a newer record.
    """
    corrected_df = materialize(
        apply_corrections(batch.read(REJECTED_RECORD), corrections_df), "corrected"
    )
    rejected_df = with_columns(
        get_rejected_rows(ORDER_LINES, corrected_df),
        batch_id=literal(batch.batch_id),
        rejected_at=literal(batch.started_at),
    )
    recovered_count, rejected_count = run_concurrently(
        batch.spark,
        [
            partial(
                batch.replace,
                RECOVERED_LINES,
                get_valid_rows(ORDER_LINES, corrected_df),
            ),
            partial(batch.replace, STILL_REJECTED, rejected_df),
        ],
    )
    batch.count(
        rows_read=recovered_count + rejected_count, rows_rejected=rejected_count
    )
    return corrected_df


def quarantine_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply manual corrections to quarantined order lines and return each line's validation result.

    If the warehouse has no quarantine table, it is first populated from the staged order lines.
    The next load merges the recovered lines into the sales fact table.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.snapshot().holds(REJECTED_RECORD):
        with warehouse.batch("quarantine") as batch:
            quarantine_feeds(batch, staging, [ORDER_LINES])
    with warehouse.batch("quarantine_replay") as batch:
        corrected_df = replay_quarantine(batch, staging.read(REJECT_CORRECTION))
    typed_exprs = {
        column.name: f"if(reject_rule IS NULL, {column.expression}, NULL)"
        for column in ORDER_LINES.columns
    }
    return with_columns(
        apply_rules(ORDER_LINES, corrected_df), **typed_exprs
    ).selectExpr(
        "load_batch_id",
        "source_row_num",
        "first_rule",
        "columns_corrected",
        "reject_rule",
        "order_number",
        "order_line_number",
        "order_date",
        "quantity",
        "unit_price",
        f"{NET_SALES} AS net_sales_amount",
    )
