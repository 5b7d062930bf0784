"""Check the generic DataFrame operators against brute-force references."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import asc, desc

from salesmart.operators.components import connected_components
from salesmart.operators.itemsets import frequent_itemsets, generate_group_pairs
from salesmart.operators.latest import latest_per_key, latest_with_totals
from salesmart.operators.ranking import add_global_row_number, ntile_expr
from salesmart.operators.skew import skew_join
from salesmart.operators.upsert import upsert
from tests.building import make_df, values


def test_latest_row_preserves_null_values(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), ("b", 1, "only")]
    rows = make_df(spark, "id string, sent int, text string", rows)
    latest_df = latest_per_key(rows, ["id"], ["sent"])
    assert values(latest_df, "id", "text") == [("a", None), ("b", "only")]
    totals_df = latest_with_totals(rows, ["id"], ["sent"], copies="count(*)")
    assert values(totals_df, "id", "text", "copies") == [
        ("a", None, 3),
        ("b", "only", 1),
    ]


def test_upsert_keeps_latest_row_and_applies_column_overrides(spark):
    schema = "id string, sent int, text string, born int, seen int"
    stored_df = make_df(spark, schema, [(key, 5, "stored", 1, 1) for key in "abcd"])
    incoming_versions = {"a": 4, "b": 5, "c": 6, "e": 1}
    incoming_df = make_df(
        spark,
        schema,
        [(key, n, "incoming", 2, 2) for key, n in incoming_versions.items()],
    )
    merged_df = upsert(
        stored_df,
        incoming_df,
        ["id"],
        ["sent"],
        from_stored=["born"],
        from_incoming=["seen"],
    )
    assert values(merged_df, "id", "text", "born", "seen") == [
        ("a", "stored", 1, 2),
        ("b", "incoming", 1, 2),
        ("c", "incoming", 1, 2),
        ("d", "stored", 1, 1),
        ("e", "incoming", 2, 2),
    ]


def test_skew_join_does_not_match_null_keys_despite_equal_hashes(spark):
    left_df = make_df(spark, "id string, n int", [("a", 1), (None, 2)])
    right_df = make_df(
        spark, "id string, label string", [("a", "found"), (None, "wrong")]
    )
    assert values(skew_join(left_df, right_df, ["id"], "left"), "n", "label") == [
        (1, "found"),
        (2, None),
    ]


def test_global_row_number_spans_partitions_with_skewed_sort_key(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, 7 if n % 3 else n % 50) for n in range(2_000)]
    df = make_df(spark, "id int, amount int", rows)
    numbered_df = add_global_row_number(df, [desc("amount"), asc("id")])
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert values(numbered_df, "position", "id", "row_total") == [
        (row_number, row[0], 2_000)
        for row_number, row in enumerate(sorted_rows, start=1)
    ]


def test_ntile_expr_matches_builtin_ntile_for_small_row_counts(spark):
    df = spark.range(1, 14).selectExpr(
        "id AS total", "explode(sequence(1, id)) AS position"
    )
    builtin_ntile = "ntile(4) OVER (PARTITION BY total ORDER BY position)"
    assert set(
        values(df, f"{ntile_expr('position', 'total', 4)} = {builtin_ntile}")
    ) == {True}


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(300, 600)), (900, 900)]
    edges += [tuple(rng.sample(range(1_000, 1_300), 2)) for _ in range(120)] * 2
    component_by_node = {
        node: {node} for edge in edges if edge[0] != edge[1] for node in edge
    }
    for a, b in edges:
        if a != b:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert values(components_df, "node", "component", "size") == sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(make_df(spark, "a int, b int", [])).isEmpty()


@pytest.mark.parametrize("large_basket", [3, 100])
def test_itemsets_are_exact_regardless_of_large_basket_threshold(spark, large_basket):
    rng = random.Random(3)
    baskets = [rng.sample(range(14), rng.choice([1, 2, 3, 5, 8])) for _ in range(40)]
    baskets += [list(range(20)), list(range(10, 22)), list(range(12, 18)), [14, 15, 16]]
    support_counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in itertools.combinations(sorted(basket), size)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = frequent_itemsets(
        make_df(spark, "basket int, item int", basket_items), 4, 4, large_basket
    )
    assert values(itemsets_df, "items", "baskets") == sorted(
        (list(items), n) for items, n in support_counts.items() if n >= 4
    )


def test_full_catalogue_basket_is_not_exploded_into_pairs(spark):
    basket_items_df = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(-1, id DIV 2 * 2, id DIV 2 * 2 + 1)) AS basket"
    )
    pairs_df = frequent_itemsets(basket_items_df, min_baskets=3, max_size=2)
    summary_exprs = "count(*)", "bool_and(baskets = 3 AND items[1] = items[0] + 1)"
    assert values(pairs_df, *summary_exprs) == [(50_000, True)]


def test_pairs_are_exact_and_distributed_when_large_basket_count_exceeds_min_support(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    basket_items_df = spark.range(600).selectExpr(
        "id AS item", "explode(sequence(1, 5)) AS basket"
    )
    pairs_df = frequent_itemsets(
        basket_items_df, min_baskets=3, max_size=2, large_basket=50
    )
    assert values(pairs_df, "count(*)", "min(baskets)", "max(baskets)") == [
        (179_700, 5, 5)
    ]

    single_basket_df = basket_items_df.where("basket = 1").selectExpr(
        "*", "5 AS support", "12 AS blocks"
    )
    partition_ids_df = generate_group_pairs(single_basket_df, ["basket"]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = values(partition_ids_df.groupBy("task").count(), "count")
    assert (
        sum(partition_sizes) == 179_700
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
