"""Row count audit metrics for each feed's clean rows, computed independently of the load."""

from pyspark.sql import DataFrame

from salesmart.dimensions.inferred import IS_PLACEHOLDER
from salesmart.dimensions.model import Dimension, is_real
from salesmart.facts.loading import with_date_keys_and_partitions, resolve_keys
from salesmart.facts.model import INVENTORY, Fact
from salesmart.functions.expressions import listed, with_columns
from salesmart.operators.combine import union_all
from salesmart.operators.repeats import summarise_key_runs
from salesmart.sources.tables import RECENCY_ORDER
from salesmart.sources.warehouse import Batch

# Every row that a batch reads, or resumes from an earlier batch, has exactly one outcome.
INPUT_METRICS = ("rows_read", "rows_resumed")
OUTCOME_METRICS = (
    "rows_inserted",
    "rows_updated",
    "rows_unchanged",
    "rows_superseded",
    "rows_held_back",
    "rows_rejected",
)


def count_dimension_outcomes(batch: Batch, dimension: Dimension) -> DataFrame:
    """Return one row counting the clean rows that inserted, updated or left a member unchanged."""
    feed = dimension.feed
    partition_clause = f"PARTITION BY {listed(dimension.natural_key)}"
    row_hash = (
        f"xxhash64({listed(c for c in feed.column_names if c not in dimension.fixed)})"
    )
    stored_df = dimension.real_members(batch.before).where(f"NOT {IS_PLACEHOLDER}")
    inputs = {
        False: stored_df.where("is_current") if dimension.is_versioned else stored_df,
        True: batch.written(feed.clean_table),
    }
    combined_df = union_all(
        df.selectExpr(
            *feed.key,
            *RECENCY_ORDER,
            f"{row_hash} AS content",
            f"{is_incoming} AS is_sent",
        )
        for is_incoming, df in inputs.items()
    )
    previous_hash = f"lag(content) OVER ({partition_clause} ORDER BY is_sent, {listed(RECENCY_ORDER)})"
    compared_df = with_columns(
        combined_df, is_same=f"NOT {is_real(*feed.key)} OR content = {previous_hash}"
    )
    return compared_df.where("is_sent").selectExpr(
        f"'{feed.source.name}' AS source_object",
        "count_if(is_same IS NULL) AS rows_inserted",
        "count_if(NOT is_same) AS rows_updated",
        "count_if(is_same) AS rows_unchanged",
    )


def count_fact_outcomes(batch: Batch, fact: Fact, incoming_df: DataFrame) -> DataFrame:
    """Return one row counting the resumed, held-back and superseded rows of a fact load.

    ``incoming_df`` holds clean rows with ``is_resumed`` and ``is_held`` flags. Held-back and
    superseded rows are not written to the fact table.
    """
    keyed_df = with_date_keys_and_partitions(batch, fact, incoming_df)
    if fact is INVENTORY:
        keyed_df = resolve_keys(batch, fact, keyed_df)
    key_counts_df = summarise_key_runs(
        keyed_df, [*fact.grain, "is_held"], resumed="count_if(is_resumed)"
    )
    return key_counts_df.selectExpr(
        f"'{fact.feed.source.name}' AS source_object",
        "sum(resumed) AS rows_resumed",
        "sum(if(is_held, rows, 0)) AS rows_held_back",
        "sum(if(is_held, 0, rows - keys)) AS rows_superseded",
    )
