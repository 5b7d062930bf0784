import zlib
from itertools import product

import numpy as np
import pytest

from salesmart.llm.crf import ChainPosterior
from salesmart.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from salesmart.llm.queries import document_languages
from tests.llm.corpora import documents, sort_rows, edge_case_documents, generate_text

# Partially overlapping syllable sets for three synthetic languages.
SYLLABLES = {
    "en": "ka lo mi ren tu sa vel do pi nor",
    "xa": "ka lo zhu bré gai ux tö",
    "xb": "mi ren ша кот ов qa we",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    return train_language_model(documents(spark, [*rows, *edge_case_documents()]))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 5, 5, 6, 8])
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        positions = np.arange(start, end)
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        path_weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = ChainPosterior(scores, transitions, offsets)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_evidence_propagates_across_chunks_of_long_chain():
    scores = np.zeros((2_001, 2))
    scores[1_000, 0] = 50
    marginals = ChainPosterior(scores, 8 * np.eye(2), np.array([0, 2_001])).marginals()
    assert marginals[:, 0] == pytest.approx(
        (1 + np.tanh(4) ** abs(np.arange(2_001) - 1_000)) / 2
    )


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows = document_languages(spark, corpus_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert len(rows) == 1_000 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_detects_language_switch_positions(spark, model):
    segments = [("xa", 30), ("en", 100), ("xb", 20)]
    text = " ".join(
        generate_text(500, num_words, SYLLABLES[lang]) for lang, num_words in segments
    )
    (row,) = identify_languages(documents(spark, [(1, text, "xb")]), model).collect()
    assert (row.lang_pred, row.score) == ("en", pytest.approx(100 / 150, abs=0.02))
    assert [span.lang for span in row.spans] == ["xa", "en", "xb"]
    assert [span.first for span in row.spans] == pytest.approx([0, 30, 130], abs=2)


def test_handles_edge_case_rows_and_filters_by_language(spark, model):
    mixed_text = " ".join(
        generate_text(7, 50, syllables) for syllables in SYLLABLES.values()
    )
    docs = documents(
        spark, [*edge_case_documents(), (1, "12 + 3 ́ = 15 …"), (2, mixed_text)]
    )
    rows = identify_languages(docs.selectExpr("*", "1 AS score"), model).collect()
    non_alpha_rows = [row for row in rows if not any(map(str.isalpha, row.text or ""))]
    assert non_alpha_rows == [
        row for row in rows if (row.lang_pred, row.score) == ("und", 0)
    ]
    assert (len(rows), len(non_alpha_rows)) == (14, 5)

    rejected_texts = {mixed_text, *(row.text for row in non_alpha_rows)}
    expected = sort_rows(
        row for row in docs.collect() if row.text not in rejected_texts
    )
    assert (
        sort_rows(filter_by_language(docs, model, min_share=0.38).collect()) == expected
    )
    assert filter_by_language(docs.where("doc_id = 908"), model, ["xa"]).count() == 0


@pytest.mark.parametrize(
    "labels, predicted", [([], "und"), ([None], "und"), (["en"], "en")]
)
def test_handles_fewer_than_two_training_languages(spark, labels, predicted):
    model = train_language_model(
        documents(spark, [(1, "kalo mi", lang) for lang in labels])
    )
    docs = documents(spark, [(2, "lo")])
    assert identify_languages(docs, model).first().lang_pred == predicted
    assert identify_languages(docs.limit(0), model).count() == 0
