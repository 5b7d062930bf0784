"""Load metrics for each file delivery and the five tables its feeds populate."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.jobs import select_history_columns
from salesmart.dimensions.model import CUSTOMER, PRODUCT, STORE, UNKNOWN, Dimension
from salesmart.facts.jobs import INVENTORY_COLUMNS, SALES_COLUMNS
from salesmart.facts.model import INVENTORY, SALES, Fact, Role
from salesmart.facts.star import StoredStar
from salesmart.functions.expressions import aggregate, listed, literal, to_select_list
from salesmart.functions.measures import total
from salesmart.operators.combine import union_all
from salesmart.plans.landing import FILE_FEEDS
from salesmart.quality.quarantine import MALFORMED_LINE, REJECTED_RECORD
from salesmart.session import materialize
from salesmart.sources.merging import get_affected_partitions
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Batch, Snapshot

_DELIVERY_EFFECTS_TABLE = Table(
    "meta",
    "delivery_effects",
    "delivery_date date, feed_name string, rows_read bigint, rows_malformed bigint, "
    "rows_rejected bigint, rows_before bigint, rows_after bigint, rows_changed bigint, "
    "amount_after decimal(16,2), profit_after decimal(16,2), unknown_product_rows bigint",
)
_TARGET_BY_FEED = {
    target.feed: target for target in (SALES, INVENTORY, CUSTOMER, PRODUCT, STORE)
}


def delivery_effects(spark: SparkSession, batches: Mapping[date, Batch]) -> DataFrame:
    """Return input row counts and target table changes per ``load_deliveries`` batch and feed.

    ``rows_changed`` counts existing rows whose values changed, ignoring surrogate keys and audit
    columns.

    The comparisons run sequentially. In a single query, the Spark driver would hold the broadcast
    dimensions for all days at once.
    """
    metric_dfs = [
        metric_df.selectExpr(
            f"{literal(delivery_date)} AS delivery_date", f"'{name}' AS feed_name", "*"
        )
        for delivery_date, batch in batches.items()
        for name, feed in FILE_FEEDS.items()
        for metric_df in _compute_delivery_metrics(batch, _TARGET_BY_FEED[feed])
    ]
    date_col, feed_col, *metric_cols = _DELIVERY_EFFECTS_TABLE.types
    combined_df = union_all([_DELIVERY_EFFECTS_TABLE.empty(spark), *metric_dfs])
    return aggregate(
        combined_df,
        [date_col, feed_col],
        **{name: f"max({name})" for name in metric_cols},
    )


def _compute_delivery_metrics(
    batch: Batch, target: Fact | Dimension
) -> list[DataFrame]:
    source = target.feed.source
    rejected_df = batch.written(REJECTED_RECORD).where(
        f"source_object = '{source.name}'"
    )
    is_malformed = f"reject_rule = '{MALFORMED_LINE}'"
    input_counts_df = union_all(
        [batch.written(source).select(), rejected_df.select("reject_rule")]
    ).selectExpr(
        f"count_if(reject_rule IS NULL OR {is_malformed}) AS rows_read",
        f"count_if({is_malformed}) AS rows_malformed",
        f"count_if(NOT {is_malformed}) AS rows_rejected",
    )
    if isinstance(target, Fact):
        table_dfs = (snapshot.read(target.table) for snapshot in (batch.before, batch))
        periods = _periods_to_compare(batch, target)
        content_dfs = (
            _read_fact_content(snapshot, target, periods)
            for snapshot in (batch.before, batch)
        )
    else:
        table_dfs = content_dfs = [
            _read_dimension_content(snapshot, target)
            for snapshot in (batch.before, batch)
        ]
    return [
        input_counts_df,
        _compare_totals(target, *table_dfs),
        materialize(_count_changed_rows(*content_dfs), "changed"),
    ]


def _compare_totals(
    target: Fact | Dimension, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    agg_exprs = {"rows_before": "count(was)", "rows_after": "count_if(was IS NULL)"}
    if isinstance(target, Fact):
        agg_exprs["amount_after"] = total(target.amount)
        agg_exprs["unknown_product_rows"] = f"count_if({PRODUCT.key} = {UNKNOWN.key})"
    if target is SALES:
        agg_exprs["profit_after"] = total("gross_profit_amount")
    return union_all([before_df.selectExpr("1 AS was"), after_df]).selectExpr(
        *to_select_list(agg_exprs)
    )


def _count_changed_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = union_all([before_df, after_df.selectExpr("*", "1 AS stands")])
    compared_df = aggregate(combined_df, after_df.columns, stands="sum(stands)")
    return compared_df.selectExpr("count_if(stands IS NULL) AS rows_changed")


def _periods_to_compare(batch: Batch, fact: Fact) -> set[int]:
    """Return the periods that may contain changed fact rows.

    A row can only change if its partition was rewritten or its dimension version was renumbered.
    """
    periods = set(map(int, batch.changed_partitions(fact.table)))
    untouched_df = batch.read_folders(fact.table, batch.untouched_folders(fact.table))
    for role in fact.looked_up:
        if role.dimension.is_versioned and batch.wrote(role.dimension.table):
            affected_df = untouched_df.join(
                _find_renumbered_keys(batch, role), role.key, "left_semi"
            )
            periods.update(get_affected_partitions(batch, fact.table, affected_df))
    return periods


def _find_renumbered_keys(batch: Batch, role: Role) -> DataFrame:
    """Return the surrogate keys whose version number changed because of a late-arriving row."""
    table = role.dimension.table
    versions_df = union_all([batch.replaced(table), batch.written(table)])
    compared_df = aggregate(
        versions_df, [role.key], moved="min(version_number) < max(version_number)"
    )
    return materialize(compared_df.where("moved").select(role.key), "renumbered")


def _read_fact_content(snapshot: Snapshot, fact: Fact, periods: set[int]) -> DataFrame:
    columns = SALES_COLUMNS if fact is SALES else INVENTORY_COLUMNS
    fact_df = StoredStar(snapshot).select(fact, [*columns, fact.period_key])
    if not periods:
        return fact_df.where("false")
    return materialize(
        fact_df.where(f"{fact.period_key} IN ({listed(map(str, periods))})"), "content"
    )


def _read_dimension_content(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    members_df = dimension.real_members(snapshot)
    if dimension.is_versioned:
        return select_history_columns(dimension, members_df)
    return members_df.select(
        *dimension.feed.column_names, "first_load_date", "last_changed_date"
    )
