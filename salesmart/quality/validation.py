"""The validation stage of a batch: clean tables, quarantine, quality log and reconciliation."""

from collections.abc import Iterable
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
from salesmart.operators.combine import union_all
from salesmart.operators.repeats import summarise_key_runs
from salesmart.operators.skew import fits_broadcast
from salesmart.quality.cleansing import (
    LOAD_DATE,
    apply_rules,
    read_clean,
    read_valid,
    clean_large_extract,
)
from salesmart.quality.feeds import ERROR, EXTRACT_FEEDS, ORDER_LINES, Feed
from salesmart.quality.outcomes import (
    KNOWN_IDS,
    compute_feed_outcomes,
    update_known_ids,
    log_outcomes,
    profile_loads,
    compute_referential_outcomes,
    rule_counts_expr,
)
from salesmart.quality.quarantine import (
    MALFORMED_LINE,
    REJECTED_RECORD,
    quarantine_feeds,
)
from salesmart.session import materialize, run_concurrently
from salesmart.sources.staging import Staging
from salesmart.sources.tables import RECENCY_ORDER, Table
from salesmart.sources.warehouse import Batch, Warehouse

_RAW_COLUMNS = {f"raw_{name}": name for name in ORDER_LINES.source.types}

# Write layout of the clean order lines table, with raw rejected rows in a separate partition.
_VALIDATED_LINES = replace(
    ORDER_LINES.clean_table,
    schema=f"{ORDER_LINES.clean_table.schema}, "
    + listed(
        f"{raw_name} {ORDER_LINES.source.types[name]}"
        for raw_name, name in _RAW_COLUMNS.items()
    )
    + ", is_rejected boolean",
    partition_by=("is_rejected",),
)


class ReconciliationError(RuntimeError):
    """Raised when staged row counts differ from the sum of clean, superseded and rejected rows."""


class BatchValidator:
    """Validate a batch's staged rows. Call ``clean`` for every feed, then ``account`` to reconcile."""

    def __init__(self, batch: Batch, staging: Staging) -> None:
        self.batch, self.staging = batch, staging
        self._bad_lines = ORDER_LINES.source.empty(batch.spark)

    def clean(self, feeds: Iterable[Feed]) -> None:
        """Overwrite each feed's typed clean table with its valid rows."""
        run_concurrently(
            self.batch.spark, (partial(self._clean, feed) for feed in feeds)
        )

    def account(self) -> DataFrame:
        """Quarantine rejected rows, log rule outcomes and return the row count reconciliation.

        Raises ``ReconciliationError`` if the counts do not match for any feed and load date.
        """
        batch = self.batch
        reject_candidates = Staging(self.batch.spark, self._suspects)
        profile_df, *_ = run_concurrently(
            batch.spark,
            [
                lambda: materialize(self._profile(), "profile"),
                partial(quarantine_feeds, batch, reject_candidates, EXTRACT_FEEDS),
                self._log_unknown_ids,
            ],
        )
        reconciliation_df = materialize(
            _reconcile_row_counts(batch, profile_df), "reconciliation"
        )
        count_diff_expr = (
            "abs(rows_read - rows_rejected - rows_superseded - rows_clean)"
        )
        reconciliation_outcomes_df = reconciliation_df.selectExpr(
            "load_date",
            "concat(source_object, '_rows_reconciled') AS rule_name",
            "'RECONCILIATION' AS rule_type",
            "source_object AS target_object",
            f"{literal(ERROR)} AS severity",
            "rows_read AS records_checked",
            f"{count_diff_expr} AS records_failed",
        )
        sum_exprs = {
            name: f"sum({name})"
            for name in ("rows_read", "rows_rejected", "rows_superseded")
        }
        feed_totals = aggregate(
            reconciliation_df,
            ["source_object"],
            gap=f"sum({count_diff_expr})",
            **sum_exprs,
        ).collect()
        for row in feed_totals:
            batch.account(row.source_object, **{name: row[name] for name in sum_exprs})
        if mismatches := [
            f"{row.source_object}: {row.gap} rows" for row in feed_totals if row.gap
        ]:
            raise ReconciliationError(listed(mismatches))
        feed_outcomes_df = compute_feed_outcomes(
            self.staging, EXTRACT_FEEDS, profile_df
        )
        log_outcomes(batch, union_all([feed_outcomes_df, reconciliation_outcomes_df]))
        return reconciliation_df

    def _clean(self, feed: Feed) -> None:
        """Write the feed's clean table.

        Order lines are by far the largest feed, so they are parsed only once: a single write
        partitions them into valid and rejected rows.
        """
        batch = self.batch
        staged_df = self.staging.read(feed.source)
        if feed is not ORDER_LINES:
            is_small = fits_broadcast(staged_df)
            clean_df = (
                read_clean(self.staging, feed)
                if is_small
                else clean_large_extract(feed, staged_df)
            )
            batch.replace(feed.clean_table, clean_df)
            return
        raw_exprs = {
            raw_name: f"if(reject_rule IS NULL, NULL, {name})"
            for raw_name, name in _RAW_COLUMNS.items()
        }
        validated_df = apply_rules(feed, staged_df).selectExpr(
            *(f"{column.expression} AS {column.name}" for column in feed.columns),
            "load_date",
            "source_system",
            *RECENCY_ORDER,
            *to_select_list(raw_exprs),
            "reject_rule IS NOT NULL AS is_rejected",
        )
        batch.replace(_VALIDATED_LINES, validated_df)
        rejected_df = batch.read(_VALIDATED_LINES, [True])
        self._bad_lines = rejected_df.selectExpr(
            *to_select_list({v: k for k, v in _RAW_COLUMNS.items()})
        )
        batch.drop(_VALIDATED_LINES, [True])

    def _suspects(self, table: Table) -> DataFrame:
        return (
            self._bad_lines if table is ORDER_LINES.source else self.staging.read(table)
        )

    def _profile(self) -> DataFrame:
        """Profile the staged rows by feed and load date.

        Order line rules are evaluated on rejected lines only, since no other line can fail one.
        """
        other_feeds = [feed for feed in EXTRACT_FEEDS if feed is not ORDER_LINES]
        load_dates_df = self.staging.read(ORDER_LINES.source).selectExpr(
            f"{LOAD_DATE} AS load_date"
        )
        lines_profile_df = aggregate(
            union_all([load_dates_df, apply_rules(ORDER_LINES, self._bad_lines)]),
            ["load_date"],
            source_object=literal(ORDER_LINES.source.name),
            rows_read="count_if(reject_rule IS NULL)",
            outcomes=rule_counts_expr(ORDER_LINES, among="reject_rule IS NOT NULL"),
        )
        superseded_dfs = (superseded_rows(self.staging, feed) for feed in other_feeds)
        return union_all(
            [
                lines_profile_df,
                profile_loads(self.staging, other_feeds),
                *superseded_dfs,
            ]
        )

    def _log_unknown_ids(self) -> None:
        batch = self.batch
        batch.replace(KNOWN_IDS, update_known_ids(self.staging, batch.read(KNOWN_IDS)))
        lines_df = self.staging.read(ORDER_LINES.source)
        log_outcomes(
            batch, compute_referential_outcomes(lines_df, batch.read(KNOWN_IDS))
        )


def get_clean_input(batch: Batch, staging: Staging, feed: Feed) -> DataFrame:
    """Return the clean table if this batch wrote it; otherwise clean the staged rows on read."""
    if batch.wrote(feed.clean_table):
        return batch.written(feed.clean_table)
    return read_clean(staging, feed)


def superseded_rows(staging: Staging, feed: Feed) -> DataFrame:
    """Count the valid rows that deduplication drops per load date, directly from staging."""
    # Wrap load_date in a struct so it is not used as a sequence column and no run spans load dates.
    valid_df = with_columns(read_valid(staging, feed), landing="struct(load_date)")
    return aggregate(
        summarise_key_runs(valid_df, [*feed.key, "landing"]),
        ["landing.load_date"],
        source_object=literal(feed.source.name),
        rows_superseded="sum(rows - keys)",
    )


def validate_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate all five feeds and return the row count reconciliation by table and load date."""
    with Warehouse(spark, warehouse_dir).batch("validate_staging") as batch:
        validator = BatchValidator(batch, Staging.in_folder(spark, data_dir))
        validator.clean(EXTRACT_FEEDS)
        reconciliation_df = validator.account()
    return reconciliation_df


def _reconcile_row_counts(batch: Batch, profile_df: DataFrame) -> DataFrame:
    """Compare staged row counts with the rows actually written to quarantine and the clean tables."""
    written_clean_dfs = (
        batch.written(feed.clean_table).selectExpr(
            f"'{feed.source.name}' AS source_object", "load_date", "true AS is_clean"
        )
        for feed in EXTRACT_FEEDS
    )
    # Exclude malformed lines: they are quarantined at ingestion and never reach staging.
    rejected_df = batch.written(REJECTED_RECORD).where(
        f"reject_rule <> '{MALFORMED_LINE}'"
    )
    written_rejects_df = rejected_df.selectExpr(
        "source_object", "load_date", "false AS is_clean"
    )
    counts_df = aggregate(
        union_all(
            [profile_df.drop("outcomes"), written_rejects_df, *written_clean_dfs]
        ),
        ["source_object", "load_date"],
        rows_read="coalesce(sum(rows_read), 0)",
        rows_rejected="count_if(NOT is_clean)",
        rows_superseded="coalesce(sum(rows_superseded), 0)",
        rows_clean="count_if(is_clean)",
    )
    return with_columns(
        counts_df,
        is_reconciled="rows_read = rows_rejected + rows_superseded + rows_clean",
    )
