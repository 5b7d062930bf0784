"""Tests for the physical plan properties that determine performance at scale."""

import re
from collections import Counter
from datetime import date

import pytest

from salesmart.dimensions.loading import get_latest_daily_rows, load_dimensions
from salesmart.dimensions.lookup import Lookup, join_dimensions
from salesmart.dimensions.members import build_staged_members, build_versions
from salesmart.dimensions.model import CUSTOMER
from salesmart.facts.jobs import fact_sales_load
from salesmart.facts.loading import load_sales
from salesmart.facts.star import StoredStar, open_star
from salesmart.functions.expressions import aggregate, literal, to_select_list
from salesmart.quality.cleansing import clean_rows, read_clean
from salesmart.quality.feeds import ORDER_LINES
from salesmart.reports.outlets import channel_daily_revenue
from salesmart.reports.products import top_products
from salesmart.reports.trends import margin_trend_by_tier, monthly_revenue_growth
from salesmart.session import materialize
from salesmart.sources.intake import IncrementalIngest
from salesmart.sources.staging import CUTOVER, STG_CUSTOMER, STG_ORDER_LINE, Staging
from salesmart.sources.tables import RECENCY_ORDER
from tests.building import customer, line, rows_for_table, stage, values

SMALL_DATA_SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan (the final plan once executed)."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_report_reads_only_required_tables_and_columns(spark, data_dir, plan_of):
    (schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(monthly_revenue_growth(spark, data_dir))
    )
    assert (
        "unit_price" in schema
        and "customer_id" not in schema
        and "tax_amount" not in schema
    )


def test_each_value_is_parsed_once(spark, data_dir, plan_of):
    plan = plan_of(open_star(spark, data_dir).sales("net_sales_amount"))
    assert plan.count("RLIKE(trim(quantity") == 1


def test_duplicate_lines_are_dropped_before_single_shuffle(spark, data_dir, plan_of):
    plan = plan_of(open_star(spark, data_dir).sales("net_sales_amount"))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_period_filter_is_applied_before_shuffle(spark, data_dir, plan_of):
    period = (date(2024, 1, 1), date(2024, 3, 31))
    plan = plan_of(open_star(spark, data_dir).sales("net_sales_amount", period=period))
    assert "20240331" in plan.split("Exchange")[1]


def test_incremental_load_pushes_down_batch_id_filter(
    spark, samples, warehouse, plan_of
):
    staging = Staging.in_folder(spark, str(samples / "sf0.001"))
    for source in (staging.before(CUTOVER), staging):
        with warehouse.batch("intake") as batch:
            ingest = IncrementalIngest(batch, source, [STG_CUSTOMER])
            ingest.record()
    new_df = ingest.new.read(STG_CUSTOMER)
    assert "GreaterThanOrEqual(_load_batch_id,2)" in plan_of(new_df)
    assert new_df.count() == staging.since(CUTOVER).read(STG_CUSTOMER).count()


def test_period_filter_prunes_stored_partitions(spark, built_dir, plan_of):
    plan = plan_of(channel_daily_revenue(spark, built_dir))
    assert re.search(r"PartitionFilters: \[[^\]]*order_month_key#\d+ <= 202506", plan)


def test_stored_dimension_is_joined_after_aggregation(spark, built_dir, plan_of):
    plan = plan_of(top_products(spark, built_dir))
    assert plan.index("Join") < plan.index("HashAggregate(keys=[product_key")


def test_version_history_is_rebuilt_with_single_sort(spark, plan_of):
    def materialize_clean(*rows):
        return materialize(read_clean(stage(spark, *rows), CUSTOMER.feed), "clean")

    logged_df = materialize_clean(
        customer(), customer("C-B"), customer(loaded="2025-08-01", city_name="Ash")
    )
    incoming_df = materialize_clean(customer(loaded="2025-08-01", city_name="Oak"))
    daily_df = get_latest_daily_rows(logged_df, incoming_df, CUSTOMER.natural_key)
    history_df = build_versions(
        CUSTOMER, daily_df.selectExpr("*", "load_date AS effective_date")
    )
    assert plan_of(history_df).count("Sort [customer_id") == 1
    assert values(history_df, "customer_id", "city") == [("C-A", "Elm"), ("C-A", "Oak")]


def hot_lines(spark):
    """Return skewed order lines in which one customer accounts for a third of the rows."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        *(f"xxhash64(id) AS {column}" for column in RECENCY_ORDER),
        "if(id % 3 = 0, 'C-A', concat('C-', id)) AS customer_id",
        "DATE'2025-07-01' + CAST(id % 5 AS int) AS day",
    )


def city_lookup(spark, data_dir):
    members_df = build_staged_members(Staging.in_folder(spark, data_dir), CUSTOMER)
    return [Lookup(CUSTOMER, members_df, {"city": "city"})]


def test_small_dimension_is_broadcast_without_salting(spark, data_dir, plan_of):
    lines_df = hot_lines(spark)
    plan = plan_of(
        join_dimensions(
            lines_df, city_lookup(spark, data_dir), "day", mentions=lines_df
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_hot_key_is_salted_when_dimension_exceeds_broadcast_threshold(
    spark, data_dir, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "100",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lines_df = hot_lines(spark)
    joined_df = join_dimensions(
        lines_df, city_lookup(spark, data_dir), "day", mentions=lines_df
    )
    rows = joined_df.selectExpr("spark_partition_id()", "city").collect()
    assert len(rows) == 90_000 and sum(city == "Fir" for _, city in rows) == 30_000
    hot_rows_per_partition = Counter(
        partition_id for partition_id, city in rows if city == "Fir"
    )
    assert max(hot_rows_per_partition.values()) < 10_000


def test_aqe_splits_undetected_hot_key(spark, data_dir, settings, plan_of):
    settings(SMALL_DATA_SKEW_CONF)
    joined_df = join_dimensions(hot_lines(spark), city_lookup(spark, data_dir), "day")
    totals_df = joined_df.selectExpr(
        "count(*)", "count_if(city = 'Fir')", "max(source_row_num)"
    )
    assert totals_df.collect()[0][:2] == (90_000, 30_000)
    assert "SortMergeJoin(skew=true)" in plan_of(totals_df)


def test_aqe_splits_hot_key_in_stored_star(spark, warehouse, settings, plan_of):
    with warehouse.batch("load") as batch:
        load_dimensions(
            batch, stage(spark, *(customer(f"C-{n}") for n in range(900))), [CUSTOMER]
        )
        (default_row,) = rows_for_table(STG_ORDER_LINE, [line()])
        overrides = {
            "order_number": "md5(string(id))",
            "customer_id": "concat('C-', if(id % 3 = 0, 0, id % 900))",
            "ordered_at": "concat('2025-0', 1 + id % 8, '-01')",
            "_source_file": "''",
        }
        constants = {column: literal(value) for column, value in default_row.items()}
        staged_df = spark.range(30_000).selectExpr(
            *to_select_list(constants | overrides)
        )
        load_sales(batch, clean_rows(ORDER_LINES, staged_df))
    settings(SMALL_DATA_SKEW_CONF)
    lines_df = StoredStar(batch).sales("customer_id", "order_number")
    order_counts_df = aggregate(
        lines_df, ["customer_id"], orders="count(DISTINCT order_number)"
    )
    assert dict(order_counts_df.collect())["C-0"] == 10_000
    assert "SortMergeJoin(skew=true)" in plan_of(order_counts_df)


@pytest.mark.parametrize("job", [fact_sales_load, margin_trend_by_tier])
def test_results_are_unchanged_with_broadcast_disabled(check, settings, job):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    check(job)
