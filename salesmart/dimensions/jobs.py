"""Jobs that load and return one dimension, omitting surrogate keys, audit columns and reserved rows.

Given a ``warehouse_dir``, they merge into that warehouse; otherwise they create a temporary one.
The jobs are idempotent. They do not update facts, so if the warehouse contains facts, prefer a
full load, which keeps facts and dimensions consistent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.loading import load_dimensions
from salesmart.dimensions.members import (
    build_collated_versions,
    build_staged_observations,
)
from salesmart.dimensions.model import (
    CHANNEL,
    CUSTOMER,
    ORDER_JUNK,
    PRODUCT,
    PROMOTION,
    STORE,
    Dimension,
)
from salesmart.functions.expressions import aggregate
from salesmart.operators.combine import union_all
from salesmart.quality.quarantine import REJECTED_REFERENCE_RECORD, quarantine_feeds
from salesmart.session import run_concurrently
from salesmart.sources.staging import CUTOVER, Staging
from salesmart.sources.warehouse import Snapshot, Warehouse


def dim_customer_scd2(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Load customer history: SCD Type 2 for tier and address, Type 1 for contact details."""
    *_, snapshot = _load_in_stages(spark, data_dir, warehouse_dir, cutover, [CUSTOMER])
    return select_history_columns(CUSTOMER, CUSTOMER.real_members(snapshot))


def dim_product_scd2(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Load product history: SCD Type 2 for cost and price, Type 1 for descriptions."""
    *_, snapshot = _load_in_stages(spark, data_dir, warehouse_dir, cutover, [PRODUCT])
    return select_history_columns(PRODUCT, PRODUCT.real_members(snapshot))


def dim_store_scd1(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Load the current state of each store, with its first load date and last change date."""
    *_, snapshot = _load_in_stages(spark, data_dir, warehouse_dir, cutover, [STORE])
    columns = [*STORE.feed.column_names, "first_load_date", "last_changed_date"]
    return STORE.real_members(snapshot).selectExpr(*columns)


def dim_promotion_scd1(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest valid record for each promotion and quarantine invalid records."""
    return _load_type1_dimension(spark, data_dir, warehouse_dir, PROMOTION)


def dim_channel_scd1(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest record for each sales channel."""
    return _load_type1_dimension(spark, data_dir, warehouse_dir, CHANNEL)


def dim_order_junk(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all combinations of the four order flags; include surrogate keys and reserved rows."""
    with Warehouse(spark, warehouse_dir).batch(ORDER_JUNK.table.name) as batch:
        load_dimensions(batch, Staging.in_folder(spark, data_dir), [ORDER_JUNK])
    columns = [ORDER_JUNK.key, *ORDER_JUNK.natural_key, "junk_description"]
    return batch.read(ORDER_JUNK.table).selectExpr(*columns)


def dim_customer_scd2_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer history using case- and accent-insensitive change detection."""
    observations_df = build_staged_observations(
        Staging.in_folder(spark, data_dir), CUSTOMER
    )
    return select_history_columns(
        CUSTOMER, build_collated_versions(CUSTOMER, observations_df)
    )


def dim_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Return each version's surrogate key at creation and after an incremental batch and replay."""
    dimensions = [CUSTOMER, PRODUCT]
    snapshots = _load_in_stages(
        spark, data_dir, warehouse_dir, cutover, dimensions, replay=True
    )
    keys_df = union_all(
        dimension.real_members(snapshot).selectExpr(
            f"'{dimension.table.name}' AS dimension_name",
            f"{dimension.natural_key[0]} AS natural_id",
            "version_number",
            f"{dimension.key} AS stored_key",
            f"{stage} AS stage",
        )
        for stage, snapshot in enumerate(snapshots, start=1)
        for dimension in dimensions
    )
    return aggregate(
        keys_df,
        ["dimension_name", "natural_id", "version_number"],
        in_first_batch="min(stage) = 1",
        first_key="min_by(stored_key, stage)",
        surrogate_key=f"max(stored_key) FILTER (WHERE stage = {len(snapshots)})",
    )


def select_history_columns(dimension: Dimension, versions_df: DataFrame) -> DataFrame:
    """Select the natural key, version number, attributes and validity columns."""
    natural_id, *attributes = dimension.feed.column_names
    return versions_df.selectExpr(
        natural_id,
        "version_number",
        *attributes,
        "valid_from",
        "valid_to",
        "is_current",
    )


def _load_in_stages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    cutover: date,
    dimensions: Sequence[Dimension],
    replay: bool = False,
) -> list[Snapshot]:
    """Load data from before the cutover, then merge the rest; return a snapshot per batch."""
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stages = {
        "historical": staging.before(cutover),
        "incremental": staging.since(cutover),
    }
    if replay:
        stages["replayed"] = stages["incremental"]
    snapshots = []
    for name, loads in stages.items():
        with warehouse.batch(f"{name}_dimensions") as batch:
            load_dimensions(batch, loads, dimensions)
        snapshots.append(batch)
    return snapshots


def _load_type1_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, dimension: Dimension
) -> DataFrame:
    staging = Staging.in_folder(spark, data_dir)
    with Warehouse(spark, warehouse_dir).batch(dimension.table.name) as batch:
        run_concurrently(
            spark,
            [
                lambda: load_dimensions(batch, staging, [dimension]),
                lambda: quarantine_feeds(
                    batch, staging, [dimension.feed], REJECTED_REFERENCE_RECORD
                ),
            ],
        )
    return dimension.real_members(batch).selectExpr(*dimension.feed.column_names)
