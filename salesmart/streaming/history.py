"""Maintain SCD Type 2 dimension history from extract rows that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.dimensions.loading import apply_rows
from salesmart.dimensions.model import CUSTOMER, Dimension
from salesmart.facts.restating import restate_facts
from salesmart.quality.cleansing import clean_rows, get_rejected_rows
from salesmart.quality.quarantine import quarantine
from salesmart.session import run_concurrently
from salesmart.sources.warehouse import Batch, Warehouse
from salesmart.streaming.follow import Inbox, follow


def stream_history(
    warehouse: Warehouse, inbox: Inbox, dimension: Dimension = CUSTOMER
) -> StreamingQuery:
    """Stream raw feed rows into a versioned dimension and restate the affected facts."""

    def apply_micro_batch(batch: Batch, df: DataFrame) -> None:
        update_history(batch, df, dimension)
        restate_facts(batch)

    return follow(
        warehouse, inbox, dimension.feed.source, dimension.table.name, apply_micro_batch
    )


def update_history(batch: Batch, staged: DataFrame, dimension: Dimension) -> None:
    """Merge raw rows into a dimension's history by load date and quarantine invalid rows."""
    run_concurrently(
        batch.spark,
        [
            partial(
                apply_rows, batch, dimension, staged, clean_rows(dimension.feed, staged)
            ),
            partial(quarantine, batch, get_rejected_rows(dimension.feed, staged)),
        ],
    )
