"""Tests for detecting and counting duplicate keys by key run. All test data is synthetic."""

import random
from collections import Counter
from datetime import date

import pytest

from salesmart.facts.model import SALES
from salesmart.operators.repeats import summarise_key_runs, find_candidate_duplicates
from salesmart.operators.sieve import Sieve
from salesmart.plans.accounting import count_fact_outcomes
from tests.building import values
from tests.test_shuffle_volume import measured

NUM_LINES = 200_000


def order_lines(spark):
    """Return order lines, 50 per order, with the first seven lines duplicated."""
    return spark.range(NUM_LINES + 7).selectExpr(
        f"string(id % {NUM_LINES} DIV 50) AS order_number",
        "int(id % 50 + 1) AS order_line_number",
        "DATE'2025-03-01' AS order_date",
        "order_date AS shipped_date",
        "false AS shipped_date_blank",
        "'' AS promotion_id",
    )


@pytest.mark.parametrize(
    "kind, choices",
    [
        ("int", [-(2**31), -65, -64, -1, 0, 1, 2, 63, 64, 2**31 - 1]),
        (
            "date",
            [
                date(1969, 12, 31),
                date(1970, 1, 1),
                date(1970, 1, 2),
                date(9999, 12, 31),
            ],
        ),
        ("string", ["", "a", "b"]),
    ],
)
def test_key_runs_give_exact_counts_and_find_all_duplicates(spark, kind, choices):
    rng = random.Random(3)
    key_columns = ["owner", "item"]
    keys = [
        (owner, item)
        for owner in [None, *map(str, range(60))]
        for item in [None, *choices]
    ]
    rows = [key for key in keys for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 4]))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, f"owner string, item {kind}")
    key_counts = Counter(rows)
    assert values(summarise_key_runs(df, key_columns), "sum(rows)", "sum(keys)") == [
        (len(rows), len(key_counts))
    ]
    candidates_df = find_candidate_duplicates(df, key_columns)
    duplicate_keys = {key for key in key_counts if key_counts[key] > 1}
    assert candidates_df.dtypes == df.dtypes
    assert duplicate_keys <= set(map(tuple, candidates_df.collect())) <= set(key_counts)


def test_duplicate_lines_are_found_without_shuffling_every_key(spark):
    lines_df = order_lines(spark)
    with measured(spark) as metrics:
        candidates_df, _ = Sieve.of_repeats(lines_df, SALES.feed.key).split(lines_df)
    key_counts = Counter(values(candidates_df, "order_number", "order_line_number"))
    assert [key for key in key_counts if key_counts[key] > 1] == [
        ("0", n) for n in range(1, 8)
    ]
    assert len(key_counts) < 20
    assert 0 < metrics.shuffled < NUM_LINES


def test_superseded_lines_are_counted_without_shuffling_every_key(spark, warehouse):
    flag_exprs = (
        "order_number = '1' AS is_held",
        "order_number IN ('0', '2') AS is_resumed",
    )
    with warehouse.batch("sales") as batch, measured(spark) as metrics:
        outcomes_df = count_fact_outcomes(
            batch, SALES, order_lines(spark).selectExpr("*", *flag_exprs)
        )
        assert values(
            outcomes_df, "rows_resumed", "rows_held_back", "rows_superseded"
        ) == [(107, 50, 7)]
    assert 0 < metrics.shuffled < NUM_LINES
