import shutil

import pyarrow.parquet as pq

import corpus_pipeline
from salesmart import cli
from salesmart.llm import queries
from salesmart.session import materialize
from tests.llm.corpora import documents, edge_case_documents


def test_stages_remove_injected_bad_rows_and_keep_clean_rows(spark, corpus_dir):
    sample_rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    benchmark_item = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][2].as_py()
    english_words = " ".join(
        row["text"] for row in sample_rows if row["lang"] == "en"
    ).split()[::-3]
    clean_texts = [
        " ".join(english_words[start : start + 400]) for start in range(0, 40_000, 400)
    ]
    rows = [(n, text, "en", f"src{n % 20}") for n, text in enumerate(clean_texts)]
    bad_rows = [
        (201, "12345 !!!"),
        (202, clean_texts[0].upper()),
        (203, f"{clean_texts[1][:900]}\n{benchmark_item}"),
    ]
    docs = documents(spark, [*rows, *bad_rows, *edge_case_documents()])
    columns, removed_ids = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir), name)
        removed_ids.append(
            input_ids - {row.doc_id for row in docs.select("doc_id").collect()}
        )
    assert removed_ids[:3] == [{201, 901, 902, 903}, {202}, {203}]
    assert not removed_ids[4] and docs.columns == [*columns, "shard", "slot"]


def test_sample_corpus_is_deduplicated_and_sharded(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert 600 < len(rows) == len({row.text for row in rows}) < 850
    assert {row.shard for row in rows} == set(range(24))


def test_cli_writes_shards_and_reports_per_stage_counts(spark, samples, tmp_path):
    input_dir = samples / "sf0.001"
    shards_dir = tmp_path / "shards"
    report_dir = tmp_path / "report"
    argv = [
        "build_shards",
        str(input_dir),
        str(shards_dir),
        "--output",
        str(report_dir),
    ]
    cli.main(argv, [corpus_pipeline.build_shards])
    report = pq.read_table(report_dir).sort_by("step").to_pydict()
    texts = pq.read_table(shards_dir)["text"].to_pylist()
    assert report["stage"] == [
        "documents",
        *(name for name, _ in corpus_pipeline.STAGES),
    ]
    assert report["documents"] == sorted(report["documents"], reverse=True)
    assert report["documents"][0] == len(pq.read_table(input_dir / "documents.parquet"))
    assert report["documents"][-1] == len(texts) > 0
    assert report["text_bytes"][-1] == sum(len(text.encode()) for text in texts)


def test_every_operator_has_cli_subcommand():
    jobs = cli.find_module_jobs(queries)
    parser = cli.build_parser(jobs)
    assert len(jobs) == 10
    assert [
        parser.parse_args([job.__name__, "corpus"]).function for job in jobs
    ] == jobs


def test_empty_corpus_produces_no_shards(spark, corpus_dir, tmp_path):
    shutil.copyfile(f"{corpus_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
