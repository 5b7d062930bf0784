"""Regular batch loads: one historical load followed by incremental loads.

A load ingests every staged row that no successful load has ingested yet. The ingestion state is
published with the data, so recovering from a failure only requires rerunning the same call.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.calendar import CALENDAR_SPAN_PROPERTY
from salesmart.dimensions.inferred import add_placeholders, has_placeholders
from salesmart.dimensions.loading import load_dimensions
from salesmart.dimensions.model import (
    CUSTOMER,
    DATE,
    DIMENSIONS,
    ORDER_JUNK,
    PRODUCT,
    STORE,
    Dimension,
)
from salesmart.facts.layout import PARTITION_BY_DAY_PROPERTY, has_period_partitions
from salesmart.facts.loading import load_inventory, load_sales
from salesmart.facts.model import (
    ARCHIVED_SALES,
    FACTS,
    INVENTORY,
    SALES,
    STORED_FACTS,
    Fact,
)
from salesmart.facts.restating import Restatement, restate_facts
from salesmart.functions.dates import CALENDAR_RANGE, Period
from salesmart.functions.expressions import listed, literal, with_columns
from salesmart.functions.measures import total
from salesmart.operators.combine import union_all
from salesmart.plans.accounting import count_fact_outcomes, count_dimension_outcomes
from salesmart.quality.constraints import check_batch_constraints
from salesmart.quality.feeds import (
    EXTRACT_FEEDS,
    FACT_FEEDS,
    REFERENCE_FEEDS,
    MASTER_FEEDS,
)
from salesmart.quality.quarantine import REJECTED_REFERENCE_RECORD, quarantine_feeds
from salesmart.quality.replay import RECOVERED_LINES
from salesmart.quality.validation import BatchValidator
from salesmart.session import run_concurrently
from salesmart.sources.intake import LANDING_BATCHES, IncrementalIngest
from salesmart.sources.staging import CUTOVER, Staging
from salesmart.sources.warehouse import Batch, Snapshot, Warehouse

# Below this many order lines, opening daily files costs more than rewriting monthly partitions.
DAILY_PARTITION_MIN_LINES = 50_000_000

_DEFERRED_FROM_KEY = "staging.held_back_from"


@dataclass(frozen=True)
class LoadOptions:
    """Load settings that persist in the warehouse once applied.

    With ``placeholders``, a sale of an unknown product adds an inferred member for that product.
    The first load fixes the ``calendar`` range and whether facts are partitioned ``by_day`` or by
    month; by default, the partition granularity depends on the size of that load.
    """

    placeholders: bool = False
    calendar: Period = CALENDAR_RANGE
    by_day: bool | None = None


class LoadPipeline:
    """Runs the stages of a single load within an open batch.

    With a ``cutover``, it reads only data that landed before that date and defers all inventory
    and any order lines dated on or after it. The next load reads the deferred rows from the stored
    clean tables. A load with no rows to ingest only processes the order junk dimension and the
    load options.
    """

    def __init__(
        self,
        batch: Batch,
        staging: Staging,
        cutover: date | None = None,
        options: LoadOptions = LoadOptions(),
    ) -> None:
        self.batch = batch
        self.cutover = cutover
        self.options = options
        tables = [feed.source for feed in (*EXTRACT_FEEDS, *REFERENCE_FEEDS)]
        self.intake = IncrementalIngest(
            batch, staging.before(cutover) if cutover else staging, tables
        )
        self.validation = BatchValidator(batch, self.intake.new)
        self.is_idle = has_been_loaded(batch.before) and not (
            any(map(self.intake.landed_rows, tables))
            or batch.marks.get(_DEFERRED_FROM_KEY)
            or _has_recovered_lines(batch.before)
        )
        if batch.last_key(DATE.table) <= 0:
            batch.marks[CALENDAR_SPAN_PROPERTY] = [
                day.isoformat() for day in options.calendar
            ]
        if not has_period_partitions(batch):
            is_large = (
                self.intake.landed_rows(SALES.feed.source) >= DAILY_PARTITION_MIN_LINES
            )
            batch.marks[PARTITION_BY_DAY_PROPERTY] = (
                is_large if options.by_day is None else options.by_day
            )

    def run(self) -> None:
        """Run both phases, then check constraints. Independent steps run concurrently."""
        self.prepare()
        self.complete()
        check_batch_constraints(self.batch)

    def prepare(self) -> None:
        """Write the clean tables and update the dimensions."""
        batch = self.batch
        if self.is_idle:
            self._load_dimensions([ORDER_JUNK])
            return
        run_concurrently(
            batch.spark,
            [
                partial(self._load_dimensions, DIMENSIONS),
                partial(self.validation.clean, FACT_FEEDS),
                partial(
                    quarantine_feeds,
                    batch,
                    self.intake.new,
                    REFERENCE_FEEDS,
                    REJECTED_REFERENCE_RECORD,
                ),
                self.intake.record,
            ],
        )

    def complete(self) -> None:
        """Load the facts and write the quarantine, the quality log and the audit row counts."""
        batch = self.batch
        if self.is_idle:
            restate_facts(batch)
            return
        fact_inputs = {fact: self._offered(fact) for fact in FACTS}
        batch.marks[_DEFERRED_FROM_KEY] = self.cutover and self.cutover.isoformat()
        steps = [
            partial(self._load_facts, fact_inputs),
            partial(self._account_for_clean_rows, fact_inputs),
        ]
        run_concurrently(batch.spark, [*steps, self.validation.account])

    def _load_dimensions(self, dimensions: Sequence[Dimension]) -> None:
        batch = self.batch
        self.validation.clean(
            dim.feed for dim in dimensions if dim.feed in MASTER_FEEDS
        )
        load_dimensions(batch, self.intake.new, dimensions)
        if self.options.placeholders and not has_placeholders(batch, PRODUCT):
            sales_df = union_all(
                batch.read(fact.table) for fact in (SALES, ARCHIVED_SALES)
            )
            add_placeholders(
                batch, PRODUCT, sales_df.selectExpr("sent_product_id AS product_id")
            )

    def _offered(self, fact: Fact) -> DataFrame:
        """Return new clean rows, deferred rows, and rows recovered since the last load."""
        batch = self.batch
        clean_table = fact.feed.clean_table

        def is_deferred_expr(cutover: date | str | None) -> str:
            if not cutover:
                return "false"
            return f"order_date >= DATE'{cutover}'" if fact is SALES else "true"

        resumed_df = batch.before.read(clean_table).where(
            is_deferred_expr(batch.marks.get(_DEFERRED_FROM_KEY))
        )
        if fact is SALES and _has_recovered_lines(batch.before):
            resumed_df = union_all([resumed_df, batch.read(RECOVERED_LINES)])
        return union_all(
            with_columns(
                df,
                is_resumed=str(df is resumed_df),
                is_held=is_deferred_expr(self.cutover),
            )
            for df in (batch.written(clean_table), resumed_df)
        )

    def _load_facts(self, fact_inputs: dict[Fact, DataFrame]) -> None:
        batch = self.batch
        restatement = Restatement(self.batch)

        def process_sales() -> None:
            restatement.apply(ARCHIVED_SALES)
            order_lines_df = fact_inputs[SALES].where("NOT is_held")
            load_sales(
                batch,
                order_lines_df,
                revision=restatement.revision(SALES),
                are_stored=True,
            )

        def process_inventory() -> None:
            restatement.apply(INVENTORY)
            if not self.cutover:
                load_inventory(batch, fact_inputs[INVENTORY], are_stored=True)

        run_concurrently(batch.spark, [process_sales, process_inventory])
        for fact in STORED_FACTS:
            batch.account(fact.feed.source.name, **batch.effects.get(fact.table, {}))

    def _account_for_clean_rows(self, fact_inputs: dict[Fact, DataFrame]) -> None:
        batch = self.batch
        dim_outcomes = (
            count_dimension_outcomes(batch, dimension)
            for dimension in (STORE, CUSTOMER, PRODUCT)
        )
        fact_outcomes = (
            count_fact_outcomes(batch, fact, df) for fact, df in fact_inputs.items()
        )
        for row in union_all([*dim_outcomes, *fact_outcomes]).fillna(0).collect():
            counts = row.asDict()
            batch.account(counts.pop("source_object"), **counts)


def load_history(
    warehouse: Warehouse,
    staging: Staging,
    cutover: date = CUTOVER,
    options: LoadOptions = LoadOptions(),
) -> Batch:
    """Backfill an empty warehouse with its dimensions and all sales before the cutover."""
    with warehouse.batch("historical_load") as batch:
        if has_been_loaded(batch):
            raise ValueError(
                "this warehouse already has its history; run an incremental load"
            )
        LoadPipeline(batch, staging, cutover, options).run()
    return batch


def load_increment(
    warehouse: Warehouse, staging: Staging, options: LoadOptions = LoadOptions()
) -> Batch:
    """Load all data not yet ingested. For an empty warehouse, this is all of staging."""
    with warehouse.batch("incremental_load") as batch:
        LoadPipeline(batch, staging, options=options).run()
    return batch


def has_been_loaded(snapshot: Snapshot) -> bool:
    """Return whether a historical or incremental load has been published."""
    return snapshot.last_written(LANDING_BATCHES) > 0


def ensure_warehouse_loaded(staging: Staging, warehouse_dir: str | None) -> Warehouse:
    """Return the warehouse at ``warehouse_dir``, loading all of staging if it was never loaded."""
    warehouse = Warehouse(staging.spark, warehouse_dir)
    if not has_been_loaded(warehouse.snapshot()):
        load_increment(warehouse, staging)
    return warehouse


def warehouse_historical_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Run the historical load and return each table's row count and the sales totals."""
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    batch = load_history(warehouse, staging, cutover)
    sales_totals = [
        f"{total('net_sales_amount')} AS net_sales",
        f"{total('gross_profit_amount')} AS gross_profit",
    ]
    return union_all(
        batch.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            *(sales_totals if table is SALES.table else []),
        )
        for table in (model.table for model in (SALES, INVENTORY, *DIMENSIONS))
    )


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Run the next incremental load and return a summary of its changes.

    The summary covers the store, customer, product, sales and inventory tables. If the warehouse
    has never been loaded, the historical load runs first.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not has_been_loaded(warehouse.snapshot()):
        load_history(warehouse, staging, cutover)
    batch = load_increment(warehouse, staging)
    return union_all(
        [
            *(
                _count_dimension_changes(batch, dimension)
                for dimension in (STORE, CUSTOMER, PRODUCT)
            ),
            *(_count_fact_changes(batch, fact) for fact in (SALES, INVENTORY)),
        ]
    )


def _has_recovered_lines(snapshot: Snapshot) -> bool:
    return snapshot.last_written(RECOVERED_LINES) > snapshot.last_written(
        SALES.feed.clean_table
    )


def _count_dimension_changes(batch: Batch, dimension: Dimension) -> DataFrame:
    change_column = "valid_to" if dimension.is_versioned else "last_changed_date"
    row_struct = f"struct({listed(dimension.feed.column_names)}, {change_column})"
    before_df, after_df = (
        snapshot.read(dimension.table)
        .where(f"{dimension.key} > 0")
        .selectExpr(dimension.key, f"{row_struct} AS {alias}")
        for alias, snapshot in (("before", batch.before), ("after", batch))
    )
    return before_df.join(after_df, dimension.key, "full").selectExpr(
        f"'{dimension.table.name}' AS table_name",
        "count(before) AS rows_before",
        "count(after) - count(before) AS rows_inserted",
        "count_if(before <> after) AS rows_updated",
        "count(after) AS rows_after",
    )


def _count_fact_changes(batch: Batch, fact: Fact) -> DataFrame:
    is_updated = f"dw_batch_id = {batch.batch_id} AND dw_inserted_at <> {literal(batch.started_at)}"
    before_df = batch.before.read(fact.table).selectExpr("false AS is_after")
    after_df = batch.read(fact.table).selectExpr("*", "true AS is_after")
    return union_all([before_df, after_df]).selectExpr(
        f"'{fact.table.name}' AS table_name",
        "count_if(NOT is_after) AS rows_before",
        "count_if(is_after) - count_if(NOT is_after) AS rows_inserted",
        f"count_if({is_updated}) AS rows_updated",
        "count_if(is_after) AS rows_after",
        f"{total(fact.amount)} AS amount_after",
    )
