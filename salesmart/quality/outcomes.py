"""Data quality log: checked and failed row counts per rule and load date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.expressions import aggregate, listed, literal, with_columns
from salesmart.functions.parsing import text_or_default
from salesmart.operators.combine import union_all
from salesmart.quality.cleansing import LOAD_DATE, apply_rules
from salesmart.quality.feeds import (
    CUSTOMERS,
    FACT_FEEDS,
    MASTER_FEEDS,
    ORDER_LINES,
    PRODUCTS,
    PROMOTIONS,
    WARN,
    Feed,
)
from salesmart.sources.staging import Staging
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Batch, Warehouse

QUALITY_LOG = Table(
    "meta",
    "data_quality_result",
    "batch_id bigint, load_date date, rule_name string, rule_type string, target_object string, "
    "severity string, records_checked bigint, records_failed bigint, "
    "records_failed_clean bigint, is_passed boolean, checked_at timestamp",
)

# First-seen and first-valid dates per master ID, so loads need not rescan the feed history.
KNOWN_IDS = Table(
    "meta",
    "known_master_id",
    "rule_name string, id string, listed_since date, valid_since date",
)

REFERENTIAL_RULES = {
    "orderline_product_resolvable": PRODUCTS,
    "orderline_customer_resolvable": CUSTOMERS,
    "orderline_promotion_resolvable": PROMOTIONS,
}


def rule_counts_expr(feed: Feed, among: str = "true") -> str:
    """Build a SQL aggregate that counts failures per rule in the rows matching ``among``."""
    rule_structs = listed(
        f"struct('{rule.name}' AS rule_name, '{rule.rule_type}' AS rule_type, "
        f"'{rule.severity}' AS severity, "
        f"count_if({among} AND ({rule.broken_when})) AS records_failed)"
        for rule in feed.rules
    )
    return f"array({rule_structs})"


def profile_loads(staging: Staging, feeds: Sequence[Feed]) -> DataFrame:
    """Count rows read, valid rows and failures per rule by feed and load date, in one scan."""

    def profile_feed(feed: Feed) -> DataFrame:
        return aggregate(
            apply_rules(feed, staging.read(feed.source)),
            ["load_date"],
            source_object=literal(feed.source.name),
            rows_read="count(*)",
            rows_valid="count_if(reject_rule IS NULL)",
            outcomes=rule_counts_expr(feed),
        )

    return union_all(map(profile_feed, feeds))


def compute_feed_outcomes(
    staging: Staging, feeds: Sequence[Feed], profile_df: DataFrame
) -> DataFrame:
    """Combine the row-level rule outcomes from the profile with the uniqueness check outcomes."""
    row_outcomes_df = profile_df.selectExpr(
        "load_date",
        "source_object AS target_object",
        "rows_read AS records_checked",
        "inline(outcomes)",
    )
    return union_all(
        [
            row_outcomes_df,
            *(
                _check_id_uniqueness(staging, feed)
                for feed in feeds
                if feed.unique_rule
            ),
        ]
    )


def update_known_ids(staging: Staging, existing_ids_df: DataFrame) -> DataFrame:
    """Return the existing ``KNOWN_IDS`` rows merged with the IDs in the staged master feeds."""
    staged_id_dfs = (
        apply_rules(feed, staging.read(feed.source)).selectExpr(
            f"'{rule_name}' AS rule_name",
            f"trim({feed.key[0]}) AS id",
            "load_date AS listed_since",
            "if(reject_rule IS NULL, load_date, NULL) AS valid_since",
        )
        for rule_name, feed in REFERENTIAL_RULES.items()
    )
    return aggregate(
        union_all([existing_ids_df, *staged_id_dfs]).where("id <> ''"),
        ["rule_name", "id"],
        listed_since="min(listed_since)",
        valid_since="min(valid_since)",
    )


def compute_referential_outcomes(
    lines_df: DataFrame, known_ids_df: DataFrame
) -> DataFrame:
    """Count staged order lines whose product, customer or promotion was unknown at load time.

    ``records_failed`` checks against all master rows and ``records_failed_clean`` against valid
    ones only, since an ID that exists only in quarantine still loads as Unknown. Lines are
    pre-aggregated by ID before the join, so a hot key contributes one row per load date.
    """
    foreign_key_structs = listed(
        f"struct('{rule_name}' AS rule_name, {text_or_default(feed.key[0], '')} AS id, "
        f"{feed is not PROMOTIONS} AS is_required)"
        for rule_name, feed in REFERENTIAL_RULES.items()
    )
    foreign_keys_df = lines_df.selectExpr(
        f"{LOAD_DATE} AS load_date", f"inline(array({foreign_key_structs}))"
    )
    key_counts_df = aggregate(
        foreign_keys_df, foreign_keys_df.columns, lines="count(*)"
    )

    def failed_count_expr(since_col: str) -> str:
        return f"sum(if({since_col} <= load_date OR (id = '' AND NOT is_required), 0, lines))"

    return aggregate(
        key_counts_df.join(known_ids_df, ["rule_name", "id"], "left"),
        ["load_date", "rule_name"],
        rule_type="'REFERENTIAL'",
        target_object=literal(ORDER_LINES.source.name),
        severity=literal(WARN),
        records_checked="sum(lines)",
        records_failed=failed_count_expr("listed_since"),
        records_failed_clean=failed_count_expr("valid_since"),
    )


def log_outcomes(batch: Batch, outcomes_df: DataFrame) -> None:
    """Append outcomes to the quality log, marking rules with no failed records as passed."""
    log_df = with_columns(
        outcomes_df,
        batch_id=literal(batch.batch_id),
        is_passed="records_failed = 0",
        checked_at=literal(batch.started_at),
    )
    batch.append(QUALITY_LOG, union_all([QUALITY_LOG.empty(batch.spark), log_df]))


def dq_master_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log and return the rule outcomes for the store, customer and product feeds."""
    return _log_feed_rules(spark, data_dir, warehouse_dir, MASTER_FEEDS)


def dq_fact_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log order line and inventory rule outcomes; return them with current and prior failure rates."""
    failure_rate_expr = "records_failed / records_checked"
    return with_columns(
        _log_feed_rules(spark, data_dir, warehouse_dir, FACT_FEEDS),
        failure_rate=failure_rate_expr,
        prior_failure_rate=f"lag({failure_rate_expr}) OVER (PARTITION BY rule_name ORDER BY load_date)",
    )


def dq_referential_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log and return order line referential integrity outcomes. Failures warn and never reject."""
    staging = Staging.in_folder(spark, data_dir)
    with Warehouse(spark, warehouse_dir).batch("referential_rules") as batch:
        known_ids_df = update_known_ids(staging, batch.read(KNOWN_IDS))
        log_outcomes(
            batch,
            compute_referential_outcomes(
                staging.read(ORDER_LINES.source), known_ids_df
            ),
        )
    return batch.written(QUALITY_LOG).drop("batch_id", "checked_at", "target_object")


def _log_feed_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, feeds: Sequence[Feed]
) -> DataFrame:
    staging = Staging.in_folder(spark, data_dir)
    with Warehouse(spark, warehouse_dir).batch("quality_rules") as batch:
        log_outcomes(
            batch, compute_feed_outcomes(staging, feeds, profile_loads(staging, feeds))
        )
    return batch.written(QUALITY_LOG).drop(
        "batch_id", "checked_at", "records_failed_clean"
    )


def _check_id_uniqueness(staging: Staging, feed: Feed) -> DataFrame:
    ids_df = staging.read(feed.source).selectExpr(
        f"{LOAD_DATE} AS load_date", f"trim({feed.key[0]}) AS id"
    )
    return aggregate(
        aggregate(ids_df, ["load_date", "id"], copies="count(*)"),
        ["load_date"],
        rule_name=literal(feed.unique_rule),
        rule_type="'UNIQUE'",
        target_object=literal(feed.source.name),
        severity=literal(WARN),
        records_checked="sum(copies)",
        records_failed="count_if(copies > 1 AND id <> '')",
    )
