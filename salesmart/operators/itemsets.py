"""Exact level-wise mining of frequent itemsets up to a maximum size.

An itemset is extended only within baskets that contain it, and only by items that were frequent
together with its prefix (Zaki, "Scalable algorithms for association mining", 2000). Items are
ordered by ascending support, so a best seller never becomes the prefix of many candidates.

Very large baskets are rarely expanded into pairs. A pair that occurs in n baskets also occurs in
one that is not among the n - 1 largest of either item (the prefix filter of Chaudhuri, Ganti and
Kaushik, 2006). Each item's largest baskets are therefore deferred: candidates are generated from
the remaining baskets, and only those candidates are looked up in the deferred ones. Large baskets
that must still be expanded are split into blocks, and each pair of blocks is joined separately.
These optimisations do not change the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate, listed
from salesmart.operators.combine import union_all
from salesmart.operators.skew import skew_join
from salesmart.session import materialize

# Larger baskets are deferred or split into blocks of this size. Affects performance only.
LARGE_BASKET_THRESHOLD = 256


def frequent_itemsets(
    baskets_df: DataFrame,
    min_baskets: int,
    max_size: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` items found in at least ``min_baskets`` baskets.

    ``baskets_df`` must contain distinct (``basket``, ``item``) rows and is read more than once. The
    result has the sorted array ``items`` and its support count ``baskets``.
    """
    item_support_df = aggregate(baskets_df, ["item"], support="count(*)").where(
        f"support >= {min_baskets}"
    )
    items_df = skew_join(
        baskets_df, item_support_df, ["item"], "inner", spread_by=["basket"]
    )
    level_dfs, prefix_cols = [], []
    for size in range(2, max_size + 1):
        pairs_df = _find_candidate_pairs(
            materialize(items_df, "itemsets"), prefix_cols, min_baskets, large_basket
        )
        prefix_cols = [*prefix_cols, f"item_{size - 1}"]
        extended_df = pairs_df.withColumnRenamed("rarer", prefix_cols[-1])
        itemset_cols = [*prefix_cols, "item"]
        counts_df = aggregate(extended_df, itemset_cols, baskets="count(*)")
        frequent_df = counts_df.where(f"baskets >= {min_baskets}")
        if size < max_size:
            frequent_df = materialize(frequent_df, "itemsets")
            items_df = skew_join(extended_df, frequent_df, itemset_cols, "left_semi")
        level_dfs.append(
            frequent_df.selectExpr(
                f"sort_array(array({listed(itemset_cols)})) AS items", "baskets"
            )
        )
    return union_all(level_dfs)


def _find_candidate_pairs(
    items_df: DataFrame, prefix_cols: Sequence[str], min_baskets: int, large_basket: int
) -> DataFrame:
    """Return the baskets that contain each candidate (``rarer``, ``item``) pair, per prefix.

    Every basket of a frequent pair is returned; those of infrequent pairs may be pruned.
    """
    basket_key = [*prefix_cols, "basket"]
    item_key = [*prefix_cols, "item"]
    large_baskets_df = aggregate(items_df, basket_key, size="count(*)").where(
        f"size > {large_basket}"
    )
    if large_baskets_df.isEmpty():
        return generate_group_pairs(items_df, basket_key)

    large_basket_items_df = skew_join(items_df, large_baskets_df, basket_key, "inner")
    size_rank = f"row_number() OVER (PARTITION BY {listed(item_key)} ORDER BY size DESC, basket)"
    deferred_df = large_basket_items_df.selectExpr("*", f"{size_rank} AS place").where(
        f"place < {min_baskets}"
    )
    deferred_df = materialize(
        aggregate(deferred_df, item_key, aside="collect_list(basket)"), "itemsets"
    )
    with_blocks_df = skew_join(
        items_df, large_baskets_df, basket_key, "left"
    ).selectExpr("*", f"int(coalesce(ceil(size / {large_basket}), 1)) AS blocks")
    remaining_df = skew_join(with_blocks_df, deferred_df, item_key, "left").where(
        "array_contains(aside, basket) IS NOT TRUE"
    )
    remaining_df = remaining_df.selectExpr(
        "* EXCEPT (aside)", "aside IS NOT NULL AS has_aside"
    )
    remaining_df = materialize(remaining_df, "itemsets")

    candidates_df = aggregate(
        generate_group_pairs(remaining_df.where("has_aside"), basket_key),
        [*item_key, "rarer"],
        shared="count(*)",
    )
    rarer_deferred_df = deferred_df.selectExpr(
        *prefix_cols, "item AS rarer", "aside AS rarer_aside"
    )
    candidates_df = skew_join(candidates_df, deferred_df, item_key, "inner")
    probes_df = (
        skew_join(candidates_df, rarer_deferred_df, [*prefix_cols, "rarer"], "inner")
        .where(f"shared + least(size(aside), size(rarer_aside)) >= {min_baskets}")
        .selectExpr(
            *item_key, "rarer", "explode(array_union(aside, rarer_aside)) AS basket"
        )
    )
    item_matches_df = skew_join(
        probes_df, large_basket_items_df.drop("size"), [*basket_key, "item"], "inner"
    )
    rarer_items_df = large_basket_items_df.selectExpr(*basket_key, "item AS rarer")
    pair_matches_df = skew_join(
        item_matches_df, rarer_items_df, [*basket_key, "rarer"], "left_semi"
    )
    return union_all(
        [
            generate_group_pairs(remaining_df, basket_key),
            materialize(pair_matches_df, "itemsets"),
        ]
    )


def generate_group_pairs(items_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Self-join to get all item pairs per group, block by block if there is a ``blocks`` column."""
    rarer_df, join_key = items_df, list(group_cols)
    if "blocks" in items_df.columns:
        item_block = "int(pmod(xxhash64(item), blocks))"
        all_blocks = "explode(sequence(0, blocks - 1))"
        rarer_df = items_df.selectExpr(
            "*", f"{item_block} AS rarer_block", f"{all_blocks} AS block"
        )
        items_df = items_df.selectExpr(
            "*", f"{all_blocks} AS rarer_block", f"{item_block} AS block"
        )
        join_key += ["rarer_block", "block"]
        # Repartition explicitly: AQE sizes tasks by input, and this join's output is far larger.
        num_partitions = int(
            items_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        items_df = items_df.repartition(num_partitions, *join_key)
        rarer_df = rarer_df.repartition(num_partitions, *join_key)
    rarer_df = rarer_df.selectExpr(
        *join_key, "item AS rarer", "support AS rarer_support"
    )
    is_rarer = "rarer_support < support OR (rarer_support = support AND rarer < item)"
    pairs_df = items_df.join(rarer_df, join_key).where(is_rarer)
    return pairs_df.selectExpr(*group_cols, "rarer", "item", "support")
