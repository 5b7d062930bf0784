"""Build dimension members from all staged loads, without assigning surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from salesmart.dimensions.calendar import calendar
from salesmart.dimensions.model import (
    DATE,
    ORDER_JUNK,
    RESERVED_MEMBERS,
    Dimension,
    is_real,
)
from salesmart.functions.dates import LOW_DATE
from salesmart.functions.expressions import listed, literal
from salesmart.functions.folding import fold_text
from salesmart.operators.history import build_scd2
from salesmart.operators.latest import latest_per_key
from salesmart.quality.cleansing import read_clean, read_valid
from salesmart.sources.staging import REF_ORDER_FLAG, Staging
from salesmart.sources.tables import RECENCY_ORDER

TEXT_FLAGS = ("order_status", "payment_method", "shipping_priority")


def build_staged_members(staging: Staging, dimension: Dimension) -> DataFrame:
    """Build a dimension's non-reserved members, including all versions if it is SCD Type 2."""
    if dimension is DATE:
        return calendar(staging.spark)
    if dimension is ORDER_JUNK:
        return build_flag_combinations(staging.read(REF_ORDER_FLAG))
    if dimension.is_versioned:
        return build_versions(dimension, build_staged_observations(staging, dimension))
    valid_df = read_valid(staging, dimension.feed).where(
        is_real(*dimension.natural_key)
    )
    return latest_per_key(valid_df, dimension.natural_key, RECENCY_ORDER)


def first_load_date(staged_df: DataFrame) -> DataFrame:
    """Return one row with the date of a feed's first load, even if that load had no valid rows."""
    return staged_df.selectExpr("CAST(min(_loaded_at) AS date) AS first_load_date")


def build_staged_observations(staging: Staging, dimension: Dimension) -> DataFrame:
    """Apply ``build_observations`` to all staged loads of the dimension's feed."""
    first_load = first_load_date(staging.read(dimension.feed.source)).scalar()
    return build_observations(
        dimension, read_clean(staging, dimension.feed), first_load
    )


def build_observations(
    dimension: Dimension, clean_df: DataFrame, first_load: Column
) -> DataFrame:
    """Return the clean rows of non-reserved members with an ``effective_date`` column.

    A change takes effect on its load date. The feed's first load is backdated to ``LOW_DATE``;
    otherwise the historical sales loaded with it would not match any version.
    """
    is_first_load = col("load_date") <= first_load
    effective_date = when(is_first_load, expr(literal(LOW_DATE))).otherwise(
        col("load_date")
    )
    return clean_df.where(is_real(*dimension.natural_key)).withColumn(
        "effective_date", effective_date
    )


def build_versions(dimension: Dimension, observations_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from observations, comparing tracked columns exactly."""
    return build_scd2(
        observations_df,
        dimension.natural_key,
        RECENCY_ORDER,
        dimension.tracked,
        dimension.fixed,
    )


def build_collated_versions(
    dimension: Dimension, observations_df: DataFrame
) -> DataFrame:
    """Like ``build_versions``, but ignore case and accents when comparing tracked columns."""
    folded_columns = {
        f"_folded_{column}": fold_text(column) for column in dimension.tracked
    }
    history_df = build_scd2(
        observations_df.withColumns(folded_columns),
        dimension.natural_key,
        RECENCY_ORDER,
        tracked=list(folded_columns),
        fixed=dimension.fixed,
        as_opened=dimension.tracked,
    )
    return history_df.drop(*folded_columns)


def build_flag_combinations(allowed_flags_df: DataFrame) -> DataFrame:
    """Build the Cartesian product of the allowed order flags, excluding the reserved members."""
    domains_df = allowed_flags_df.where("trim(flag_value) <> ''").selectExpr(
        *(
            f"collect_set(trim(flag_value)) FILTER (WHERE trim(flag_name) = '{flag}') AS all_{flag}"
            for flag in TEXT_FLAGS
        )
    )
    combinations_df = domains_df.selectExpr(
        *(f"explode(all_{flag}) AS {flag}" for flag in TEXT_FLAGS),
        "explode(array(false, true)) AS is_gift",
    )
    for member in RESERVED_MEMBERS:
        combinations_df = combinations_df.where(
            f"NOT {ORDER_JUNK.names_member(member)}"
        )
    description = (
        f"concat_ws(' / ', {listed(TEXT_FLAGS)}, if(is_gift, 'Gift', 'No gift'))"
    )
    return combinations_df.selectExpr("*", f"{description} AS junk_description")
