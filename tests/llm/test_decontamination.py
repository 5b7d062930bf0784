import random
import re

import pyarrow.parquet as pq

from salesmart.llm import decontamination
from salesmart.llm.decontamination import drop_contaminated, find_contamination
from salesmart.llm.queries import contaminated_documents
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    edge_case_documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string, document string"


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def substring_edit_distance(item_words, text_words):
    costs = [0] * (len(text_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text_words):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (item_word != text_word),
                )
            )
    return min(costs)


def apply_random_edits(item_words, num_edits, rng):
    item_words = list(item_words)
    for _ in range(num_edits):
        pos = rng.randrange(len(item_words))
        item_words[pos : pos + 1] = rng.choice(
            [[], ["other"], ["more", item_words[pos]]]
        )
    return " ".join(item_words)


def test_exact_matches_on_sample_corpus_match_brute_force(spark, corpus_dir):
    def read_normalized_texts(table_name, id_column):
        rows = pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()
        return [(row[id_column], f" {' '.join(words(row['text']))} ") for row in rows]

    items = read_normalized_texts("benchmark", "item_id")
    expected = {
        (d, i)
        for d, text in read_normalized_texts("documents", "doc_id")
        for i, item in items
        if item in text
    }
    matches = contaminated_documents(spark, corpus_dir).collect()
    assert (
        expected
        and {(row.doc_id, row.item_id) for row in matches if not row.edits} == expected
    )


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    rng = random.Random(0)
    items = [
        words(generate_text(n, size))
        for n, size in enumerate([5, 11, 14, 22, 29, 38, 47, 59, 130])
    ]
    texts = {}
    for n in range(900):
        item = items[n % len(items)]
        edited_item = apply_random_edits(item, len(item) // 10 + (n % 5 == 0) * 2, rng)
        prefix, suffix = (
            generate_text(100 + 2 * n + side, rng.choice([0, 8])) for side in (0, 1)
        )
        texts[n] = f"{prefix} {edited_item.title()}, {suffix}"
    distances = {
        n: substring_edit_distance(items[n % len(items)], words(text))
        for n, text in texts.items()
    }
    expected_ids = {
        n
        for n, distance in distances.items()
        if distance <= len(items[n % len(items)]) // 10
    }

    benchmark = make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    docs = documents(spark, texts.items())
    matches = find_contamination(docs, benchmark, block_bytes=1500).collect()
    assert all(
        row.doc_id in expected_ids and row.item_id == row.doc_id % len(items)
        for row in matches
    )
    assert all(row.edits == distances[row.doc_id] for row in matches)
    assert len(texts) > len(expected_ids) and len(matches) >= 0.99 * len(expected_ids)


def test_keeps_edge_case_rows_unless_contaminated(spark):
    suffix = " ".join(generate_text(906, 70_000).split()[-30:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, generate_text(910, 40)),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    docs = documents(spark, edge_case_documents())
    clean_df = drop_contaminated(
        docs, make_df(spark, ITEMS_SCHEMA, [*items, (5, generate_text(909, 20))])
    )
    contaminated = (
        "One",
        generate_text(906, 70_000),
        generate_text(909, 40),
        generate_text(910, 40),
    )
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.collect()) == sort_rows(
        r for r in docs.collect() if r.text not in contaminated
    )


def test_reports_and_drops_matches_for_items_of_one_to_four_words(spark):
    items = ["ka", "lo mi", "ren tu sa", "vel do pi nor"]
    texts = [
        *items,
        *(f"so {item.upper()}, then" for item in items),
        "mi lo",
        "vel do so nor",
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = make_df(spark, ITEMS_SCHEMA, enumerate(items))
    matches = find_contamination(docs, benchmark).drop("text_hash").collect()
    assert sorted(matches) == [
        (n, n % 4, n % 4 + 1, 0, n % 4 + 1 + n // 4) for n in range(8)
    ]
    assert {row.doc_id for row in drop_contaminated(docs, benchmark).collect()} == {
        8,
        9,
    }
    lenient_df = drop_contaminated(docs, benchmark, min_item_words=3)
    assert {row.doc_id for row in lenient_df.collect()} == {0, 1, 4, 5, 8, 9}


def test_join_fallback_for_large_benchmark_matches_index_lookup(spark, monkeypatch):
    rng = random.Random(2)
    items = [
        words(generate_text(n, size))
        for n, size in enumerate([1, 2, 3, 4, 9, 25, 59, 130])
    ]
    contaminated_rows = [
        (n, apply_random_edits(item, len(item) // 10, rng))
        for n, item in enumerate(items * 5)
    ]
    docs = documents(spark, [*contaminated_rows, *edge_case_documents()])
    edge_case_items = [
        (None, generate_text(910, 40)),
        (20, None),
        (21, generate_text(908, 40)),
    ]
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [*enumerate(map(" ".join, items)), *edge_case_items]
    )
    index_matches = find_contamination(docs, benchmark).collect()
    assert {row.item_id for row in index_matches} == {*range(len(items)), None, 21}
    monkeypatch.delattr(decontamination, "ItemIndex")
    join_matches = find_contamination(docs, benchmark, block_bytes=100).collect()
    assert sort_rows(join_matches) == sort_rows(index_matches)


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, generate_text(1, 30))])
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 9))])
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
