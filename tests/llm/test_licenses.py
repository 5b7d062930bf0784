import random

import pytest

from salesmart.llm.containment import containment_join, template_tokens
from salesmart.llm.cross_checks import LICENSE_PHRASES
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.queries import document_licenses
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    edge_case_documents,
    generate_text,
)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    vocab = [f"w{n}" for n in range(30)]
    weights = [1 / (n + 1) for n in range(30)]
    templates = [
        set(rng.choices(vocab, weights, k=size)) for size in (2, 4, 7, 10, 10, 16)
    ]
    blocks = [rng.choices(vocab, weights, k=rng.randint(0, 60)) for _ in range(400)]
    blocks_df = make_df(spark, "id int, words array<string>", enumerate(blocks))
    tokens_df = blocks_df.selectExpr(
        "id", f"{template_tokens('words', templates)} AS tokens"
    )
    containment_scores = (
        (block_id, template_id, len(template.intersection(block)) / len(template))
        for block_id, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
    )
    expected = sort_rows(row for row in containment_scores if row[2] >= threshold)
    actual = containment_join(tokens_df, templates, threshold).collect()
    assert expected and sort_rows(actual) == expected


def test_sample_corpus_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.001")
    result = document_licenses(spark, data_dir)
    assert_matches_sql(
        result, data_dir, LICENSE_PHRASES, ["labels", "score", "n_matches"]
    )
    rows = result.join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    ).collect()
    assert all(("gpl-3" in row.labels) == ("GNU General" in row.text) for row in rows)
    assert all(
        ("reserved" in row.labels) == ("All rights reserved" in row.text)
        for row in rows
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_matches_phrases_across_blocks_and_reworded_templates(spark):
    texts = [
        "Put UNDER the.\nMIT license; cc-by-nc, CC BY NC",
        "Intro.\n * Permission is granted, free of charge, to any person\n"
        " * obtaining a copy of this software and the associated documentation files.",
        "All is well.\nThe rights are old.\nSeats are reserved.",
        f"{generate_text(1, 50_000)}.\nVersion 3 of the GNU General Public License is what it is under.",
    ]
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert rows[0][1:6] == (11, 3, 1, 8, ["cc-by-nc", "mit"])
    assert [row.labels for row in rows] == [["cc-by-nc", "mit"], ["mit"], [], ["gpl-3"]]
    assert [row.score for row in rows] == [1, pytest.approx(18 / 19), 0, 1]
    assert [match.block for match in rows[1].matches] == [1]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, edge_case_documents())
    rows = scan_licenses(docs).collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        row[:1] for row in edge_case_documents()
    )
    assert all(row[2:] == (0, None, None, [], [], 0, []) for row in rows)
    assert scan_licenses(docs.limit(0)).count() == 0
