"""Tests for cleansing, quarantine, the data quality log and replay."""

import json
from datetime import date

import pytest

from salesmart.quality import alerts, cleansing, freshness, outcomes, quarantine
from salesmart.quality.feeds import EXTRACT_FEEDS, ORDER_LINES
from salesmart.quality.replay import RECOVERED_LINES, STILL_REJECTED, quarantine_replay
from salesmart.quality.validation import validate_staging
from salesmart.sources.staging import business_columns
from tests.building import line, stage, values


@pytest.mark.parametrize(
    "job",
    [
        cleansing.clean_stores,
        cleansing.clean_customers,
        cleansing.clean_products,
        cleansing.clean_order_lines,
        cleansing.clean_inventory,
        quarantine.quarantine_summary,
        outcomes.dq_master_rules,
        outcomes.dq_fact_rules,
        outcomes.dq_referential_rules,
        freshness.dq_feed_freshness,
    ],
)
def test_job_matches_reference_sql(check, job):
    check(job)


@pytest.mark.parametrize(
    "job", [quarantine.quarantine_master_rows, quarantine.quarantine_fact_rows]
)
def test_quarantine_matches_reference_sql(check, job):
    rejected_df = check(job, open_columns=["reject_reason", "raw_payload"])
    assert rejected_df.where("reject_reason IS NULL OR raw_payload IS NULL").isEmpty()


def test_alerts_match_reference_sql_and_are_idempotent(check, warehouse):
    for _ in range(2):
        check(alerts.dq_sla_alerts, warehouse.root.path)


def test_all_feeds_can_be_overdue_at_once(spark, data_dir):
    freshness_limits = {"ref_promotion": 90, "ref_channel": 90}
    freshness_df = freshness.dq_feed_freshness(
        spark, data_dir, date(2027, 1, 1), freshness_limits
    )
    assert values(freshness_df, "is_overdue") == [True] * 7


def test_payload_preserves_raw_values_verbatim(spark):
    # A deliberately malformed order line.
    malformed_line = line(
        " SO-1 ", quantity='"2"\\\n', customer_id=None, store_id="", product_id="🪚"
    )
    rejected_df = cleansing.get_rejected_rows(
        ORDER_LINES, stage(spark, malformed_line).read(ORDER_LINES.source)
    )
    assert json.loads(rejected_df.first().raw_payload) == {
        column: malformed_line[1][column]
        for column in business_columns(ORDER_LINES.source)
    }


def test_validation_writes_clean_tables_and_quarantine_and_logs_all_rule_types(
    check, warehouse
):
    result_df = check(validate_staging, warehouse.root.path)
    snapshot = warehouse.snapshot()
    assert all(snapshot.holds(feed.clean_table) for feed in EXTRACT_FEEDS)
    assert values(result_df, "sum(rows_rejected)") == [
        snapshot.read(quarantine.REJECTED_RECORD).count()
    ]
    log_rows = values(
        snapshot.read(outcomes.QUALITY_LOG), "rule_type", "severity", "is_passed"
    )
    assert {row[0] for row in log_rows} == {
        "NOT_NULL",
        "RANGE",
        "UNIQUE",
        "REFERENTIAL",
        "RECONCILIATION",
    }
    assert {row[1:] for row in log_rows if row[0] == "RECONCILIATION"} == {
        ("ERROR", True)
    }


def test_replay_splits_quarantined_lines_into_recovered_and_still_rejected(
    check, warehouse
):
    result_df = check(quarantine_replay, warehouse.root.path)
    snapshot = warehouse.snapshot()
    key_columns = ("load_batch_id", "source_row_num")
    recovered = values(snapshot.read(RECOVERED_LINES), *key_columns)
    assert recovered and recovered == values(
        result_df.where("reject_rule IS NULL"), *key_columns
    )
    still_rejected = values(snapshot.read(STILL_REJECTED), *key_columns)
    assert still_rejected == values(
        result_df.where("reject_rule IS NOT NULL"), *key_columns
    )
