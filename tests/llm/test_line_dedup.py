import os
import random
from collections import Counter

import pyarrow.parquet as pq

from salesmart.llm.line_dedup import drop_repeated_lines
from salesmart.llm.queries import documents_without_repeated_lines
from salesmart.llm.suffix_array import suffix_array
from tests.llm.corpora import documents, make_df, sort_rows


def reference_dedup(texts, min_lines=1, min_bytes=0):
    """Return each deduplicated text and its longest repeat length by enumerating all runs of lines."""
    runs_by_doc = []
    for text in texts:
        non_blank_lines = [
            (pos, line) for pos, line in enumerate(text.split("\n")) if line.strip()
        ]
        bounds = range(len(non_blank_lines) + 1)
        runs_by_doc.append(
            [tuple(zip(*non_blank_lines[a:b])) for a in bounds for b in bounds if a < b]
        )
    counts = Counter(run for doc_runs in runs_by_doc for _, run in doc_runs)
    seen = set()
    result = []
    for text, doc_runs in zip(texts, runs_by_doc):
        removed_positions = set()
        for positions, run in doc_runs:
            if run in seen and (
                len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
            ):
                removed_positions.update(positions)
            seen.add(run)
        kept_lines = (
            line
            for pos, line in enumerate(text.split("\n"))
            if pos not in removed_positions
        )
        result.append(
            (
                "\n".join(kept_lines),
                max((len(r) for _, r in doc_runs if counts[r] > 1), default=0),
            )
        )
    return result


def test_suffix_array_matches_naive_suffix_sort(spark):
    rng = random.Random(0)
    sequences = [rng.choices([3, 5], k=rng.randint(1, 14)) for _ in range(40)]
    sequences += [[5] * 21, [5] * 20 + [3], [3, 5] * 9, [3, 5] * 9, []]
    result = suffix_array(
        make_df(spark, "seq bigint, symbols array<bigint>", enumerate(sequences))
    )
    suffixes = sorted(
        (s[start:], n, start)
        for n, s in enumerate(sequences)
        for start in range(len(s))
    )
    lcp_array = [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ),
    ]
    assert [
        (row.seq, row.start, row.lcp) for row in result.orderBy("position").collect()
    ] == [(n, start, lcp) for (_, n, start), lcp in zip(suffixes, lcp_array)]


def test_sample_corpus_matches_brute_force(spark, samples):
    data_dir = samples / "sf0.001"
    texts = (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = (
        documents_without_repeated_lines(spark, str(data_dir))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.longest_repeat) for row in rows] == reference_dedup(texts)
    assert sum(row.removed_lines for row in rows) > 0


def test_dense_and_overlapping_repeats_match_brute_force(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    lines = ["a", "b", "c", "", " ", "é" * 5, "long" * 4]
    texts = [
        "\n".join(rng.choices([*lines, f"only {n}"], k=n % 13)) for n in range(120)
    ]
    result = drop_repeated_lines(
        documents(spark, enumerate(texts)), min_lines=4, min_bytes=17
    )
    rows = result.orderBy("doc_id").collect()
    assert [(row.text, row.longest_repeat) for row in rows] == reference_dedup(
        texts, 4, 17
    )


def test_keeps_only_first_occurrence_of_short_footer(spark):
    footers = ["Back to top"] * 40 + ["Home\nContact"] * 40 + ["x"] * 2
    texts = [f"body {n}\n{footer}" for n, footer in enumerate(footers)]
    rows = (
        drop_repeated_lines(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        text if n in (0, 40, 80) else f"body {n}" for n, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(60_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (None, "7\n8\n9"),
        (5, long_text),
    ]
    docs = documents(spark, [*rows, (4, "x\na\n\nb\nc\ny")])
    result = drop_repeated_lines(docs)
    assert result.columns[: len(docs.columns)] == docs.columns
    actual = [
        (r.doc_id, r.text, list(map(tuple, r.removed_runs)), r.lines)
        for r in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [
            *((doc_id, text, [], "extra") for doc_id, text in rows[:5]),
            (5, long_text.replace("\n7\n8\n9\n", "\n"), [(7, 9)], "extra"),
            (4, "x\n\ny", [(1, 3)], "extra"),
        ]
    )


def test_removes_very_long_duplicate_run(spark):
    long_text = "\n".join(map(str, range(30_000)))
    result = drop_repeated_lines(
        documents(spark, [(1, long_text), (2, f"head\n{long_text}\ntail")])
    )
    assert sorted(result.select("doc_id", "text").collect()) == [
        (1, long_text),
        (2, "head\ntail"),
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
