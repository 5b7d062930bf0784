"""Validate staged rows and split them into typed clean rows and rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.expressions import listed, literal, to_select_list
from salesmart.operators.latest import latest_per_key
from salesmart.operators.sieve import Sieve
from salesmart.quality import feeds
from salesmart.quality.feeds import Feed
from salesmart.sources.staging import Staging, business_columns
from salesmart.sources.tables import RECENCY_ORDER

LOAD_DATE = "CAST(_loaded_at AS date)"


def apply_rules(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Add the typed columns and ``reject_rule``, the first error rule that each row violates.

    The typed columns come from a single-row generator. Catalyst cannot push filters through it, so
    each value is parsed once rather than once per rule that references it.
    """
    parse_exprs = (
        [f"inline(array(struct({listed(to_select_list(feed.typed))})))"]
        if feed.typed
        else []
    )
    when_clauses = (
        f"WHEN {rule.broken_when} THEN '{rule.name}'" for rule in feed.rejecting_rules
    )
    return staged_df.selectExpr("*", *parse_exprs).selectExpr(
        "*",
        f"CASE {' '.join(when_clauses)} END AS reject_rule",
        f"{LOAD_DATE} AS load_date",
        *(f"_{column} AS {column}" for column in ("source_system", *RECENCY_ORDER)),
    )


def get_valid_rows(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Return the rows that pass all error rules, in the clean schema, without deduplicating."""
    return (
        apply_rules(feed, staged_df)
        .where("reject_rule IS NULL")
        .selectExpr(
            *(f"{column.expression} AS {column.name}" for column in feed.columns),
            "load_date",
            "source_system",
            *RECENCY_ORDER,
        )
    )


def clean_rows(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Return the latest valid row per key and load date, or all valid rows if ``keeps_repeats``."""
    valid_df = get_valid_rows(feed, staged_df)
    return (
        valid_df
        if feed.keeps_repeats
        else latest_per_key(valid_df, [*feed.key, "load_date"], RECENCY_ORDER)
    )


def clean_large_extract(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Clean and deduplicate a large extract, shuffling only its keys and candidate duplicates."""
    valid_df = get_valid_rows(feed, staged_df)
    dedup_key = [*feed.key, "load_date"]
    candidates_df, unique_df = Sieve.of_repeats(valid_df, dedup_key).split(valid_df)
    return unique_df.unionByName(
        latest_per_key(candidates_df, dedup_key, RECENCY_ORDER)
    )


def get_rejected_rows(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Return rows that violate an error rule, with the details needed to fix and replay them."""

    def build_case_expr(exprs_by_rule: dict[str, str]) -> str:
        when_clauses = " ".join(
            f"WHEN {literal(name)} THEN {expr}" for name, expr in exprs_by_rule.items()
        )
        return f"CASE reject_rule {when_clauses} END"

    rules = feed.rejecting_rules
    bad_values = {rule.name: f"CAST({rule.column} AS string)" for rule in rules}
    reasons = {rule.name: literal(f"{rule.column} {rule.problem}") for rule in rules}
    raw_row = f"struct({listed(business_columns(feed.source))})"
    return (
        apply_rules(feed, staged_df)
        .where("reject_rule IS NOT NULL")
        .selectExpr(
            f"'{feed.source.name}' AS source_object",
            "load_date",
            "source_system",
            *RECENCY_ORDER,
            "reject_rule",
            f"{build_case_expr(bad_values)} AS bad_value",
            f"{build_case_expr(reasons)} AS reject_reason",
            f"to_json({raw_row}, map('ignoreNullFields', 'false')) AS raw_payload",
            f"{'_raw_line' if '_raw_line' in staged_df.columns else 'NULL'} AS raw_line",
        )
    )


def read_valid(staging: Staging, feed: Feed) -> DataFrame:
    """Read a feed's staging table and apply ``get_valid_rows``."""
    return get_valid_rows(feed, staging.read(feed.source))


def read_clean(staging: Staging, feed: Feed) -> DataFrame:
    """Read a feed's staging table and apply ``clean_rows``."""
    return clean_rows(feed, staging.read(feed.source))


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per load date and store, with defaults for missing values."""
    return _clean_extracts(spark, data_dir, feeds.STORES)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per load date and customer; invalid rows never supersede valid ones."""
    return _clean_extracts(spark, data_dir, feeds.CUSTOMERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per load date and product, with amounts rounded to cents."""
    return _clean_extracts(spark, data_dir, feeds.PRODUCTS)


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed inventory row per load date, snapshot date, product and store."""
    return _clean_extracts(spark, data_dir, feeds.INVENTORY)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid order lines, typed. Deduplication is left to the fact upsert."""
    order_lines_df = read_clean(Staging.in_folder(spark, data_dir), feeds.ORDER_LINES)
    return order_lines_df.drop("source_system", "loaded_at", "source_file")


def _clean_extracts(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    clean_df = read_clean(Staging.in_folder(spark, data_dir), feed)
    return clean_df.selectExpr("load_date", *feed.column_names)
