"""Quarantine tables that store every rejected row with its reject reason and raw payload."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.expressions import aggregate, literal, with_columns
from salesmart.operators.combine import union_all
from salesmart.quality.cleansing import apply_rules, get_rejected_rows
from salesmart.quality.feeds import EXTRACT_FEEDS, FACT_FEEDS, MASTER_FEEDS, Feed
from salesmart.sources.staging import Staging
from salesmart.sources.tables import LINEAGE_COLUMNS, Table
from salesmart.sources.warehouse import Batch, Warehouse

REJECTED_RECORD = Table(
    "meta",
    "rejected_record",
    f"batch_id bigint, source_object string, load_date date, source_system string, {LINEAGE_COLUMNS}, "
    "reject_rule string, bad_value string, reject_reason string, raw_payload string, "
    "raw_line string, rejected_at timestamp",
)

# Reject rule for source file lines that cannot be parsed into fields.
MALFORMED_LINE = "malformed_line"

# Rejects from manually maintained reference data. Never replayed: owners resubmit corrected rows.
REJECTED_REFERENCE_RECORD = replace(REJECTED_RECORD, name="rejected_list_entry")


def quarantine(
    batch: Batch, rejects: DataFrame, table: Table = REJECTED_RECORD
) -> None:
    """Append rejected rows with the batch ID and timestamp, and update the batch's reject count."""
    quarantine_df = with_columns(
        rejects, batch_id=literal(batch.batch_id), rejected_at=literal(batch.started_at)
    )
    batch.count(rows_rejected=batch.append(table, quarantine_df))


def quarantine_feeds(
    batch: Batch,
    staging: Staging,
    feeds: Iterable[Feed],
    table: Table = REJECTED_RECORD,
) -> None:
    """Quarantine the invalid rows of multiple feeds in a single write."""
    rejected_df = union_all(
        get_rejected_rows(feed, staging.read(feed.source)) for feed in feeds
    )
    quarantine(batch, rejected_df, table)


def quarantine_master_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return all invalid store, customer and product rows."""
    return _quarantine_feeds(spark, data_dir, warehouse_dir, MASTER_FEEDS)


def quarantine_fact_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return all invalid order line and inventory rows."""
    return _quarantine_feeds(spark, data_dir, warehouse_dir, FACT_FEEDS)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject counts and rates by load date, table and first failed rule, for triage."""
    staging = Staging.in_folder(spark, data_dir)
    validated_df = union_all(
        apply_rules(feed, staging.read(feed.source)).selectExpr(
            "load_date", f"'{feed.source.name}' AS source_object", "reject_rule"
        )
        for feed in EXTRACT_FEEDS
    )
    counts_df = aggregate(validated_df, validated_df.columns, rows_rejected="count(*)")
    rows_read_expr = "sum(rows_rejected) OVER (PARTITION BY load_date, source_object)"
    return (
        with_columns(counts_df, rows_read=rows_read_expr)
        .where("reject_rule IS NOT NULL")
        .selectExpr("*", "rows_rejected / rows_read AS reject_rate")
    )


def _quarantine_feeds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, feeds: Iterable[Feed]
) -> DataFrame:
    with Warehouse(spark, warehouse_dir).batch("quarantine") as batch:
        quarantine_feeds(batch, Staging.in_folder(spark, data_dir), feeds)
    return batch.written(REJECTED_RECORD).drop(
        "batch_id",
        "source_system",
        "loaded_at",
        "source_file",
        "raw_line",
        "rejected_at",
    )
