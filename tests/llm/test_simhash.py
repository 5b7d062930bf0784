import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from salesmart.llm.queries import simhash_groups
from salesmart.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from salesmart.session import materialize
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    edge_case_documents,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    id_fp_pairs = [
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            fp,
            min(
                (
                    doc_id
                    for doc_id, other_fp in id_fp_pairs
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for row, fp in zip(rows, fingerprints)
    ]


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = reference_groups(list(zip(*table.to_pydict().values())))
    result = simhash_groups(spark, corpus_dir).drop("component_size").collect()
    assert sort_rows(result) == sort_rows(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )


def test_groups_near_duplicates_transitively(spark):
    rows = [(n, generate_text(1, 3_000 + 2 * n)) for n in range(60)]
    result = near_duplicate_groups(documents(spark, rows)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ]
    assert sort_rows(unsigned_rows) == sort_rows(reference_groups(rows))
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(unsigned_rows, 2)
    )


def test_edge_case_rows_match_brute_force(spark):
    result = near_duplicate_groups(documents(spark, edge_case_documents())).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ]
    assert sort_rows(unsigned_rows) == sort_rows(
        reference_groups(edge_case_documents())
    )


@pytest.mark.parametrize(
    "distance, crowd", [(1, 1000), (2, 1000), (2, 40), (3, 60), (5, 1000)]
)
def test_finds_all_pairs_within_hamming_distance_in_skewed_buckets(
    spark, distance, crowd
):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(500)
    }
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(fp - 2**63,) for fp in fingerprints]
    )
    actual = {
        (a + 2**63, b + 2**63)
        for a, b in find_similar_pairs(fingerprints_df, distance, crowd).collect()
    }
    pairs = combinations(sorted(fingerprints), 2)
    assert actual == {(a, b) for a, b in pairs if (a ^ b).bit_count() <= distance}


def test_does_not_broadcast_variants_of_small_fingerprint_table(spark, capsys):
    fingerprints_df = materialize(
        spark.range(1_000).selectExpr("xxhash64(id) AS fingerprint"), "prints"
    )
    find_similar_pairs(fingerprints_df, 2).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_joins_components_to_documents_without_broadcast(spark, capsys):
    groups_df = near_duplicate_groups(
        documents(spark, [(n, generate_text(n, 30)) for n in range(20)])
    )
    assert len(groups_df.collect()) == 20
    groups_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 5_000)
    input_rows = [
        (7, text),
        (3, text.upper()),
        (9, f"{text} more"),
        (None, text),
        (5, generate_text(2, 50)),
    ]
    docs = documents(spark, [*input_rows, *edge_case_documents()])
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and set(rows) <= set(docs.collect())
    expected = [3, 5, 901, 904, 905, 906, 907, 908, 908, None]
    assert sorted((row.doc_id for row in rows), key=str) == expected


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
