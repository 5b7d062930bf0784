import zlib
from collections import defaultdict

import pytest

from salesmart.llm.queries import document_shards
from salesmart.llm.sharding import RANGES_PER_SHARD, assign_shards, write_shards
from tests.llm.corpora import documents, sort_rows, edge_case_documents


def assert_balanced(rows, num_shards, size):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    mean_size = sum(map(size, rows)) / num_shards
    assert set(rows_by_shard) <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        deviation = abs(sum(map(size, rows_by_shard[shard])) - mean_size)
        assert deviation <= max(mean_size / RANGES_PER_SHARD, *map(size, rows))


def text_size(row):
    return len((row.text or "").encode()) + 8


def test_sample_corpus_is_balanced_using_native_operators(spark, corpus_dir):
    result = document_shards(spark, corpus_dir)
    rows = result.join(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id"
    ).collect()
    assert len(rows) == 1_000
    assert all(
        (r.size, r.text_crc32) == (text_size(r), zlib.crc32(r.text.encode()))
        for r in rows
    )
    assert_balanced(rows, 24, text_size)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition", "split(")
    )


def test_spreads_hot_keys_across_shards_and_colocates_small_groups(spark):
    docs = spark.range(30_000).selectExpr(
        "if(id % 3 = 1, 1, id) AS doc_id",
        "CASE id % 3 WHEN 0 THEN 'hot text' WHEN 1 THEN 'hot row' "
        "ELSE repeat(string(id DIV 9), id DIV 9 % 5 + 1) END AS text",
    )
    rows = assign_shards(docs, 7).collect()
    assert len(rows) == 30_000
    assert_balanced(rows, 7, text_size)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    multi_shard_texts = {
        text for text, shards in shards_by_text.items() if len(shards) > 1
    }
    assert multi_shard_texts == {"hot text", "hot row"}


@pytest.mark.parametrize("doc_id", ["id", "if(id < 300, NULL, id)"])
def test_large_group_is_contiguous_and_split_only_at_shard_boundaries(spark, doc_id):
    docs = spark.range(3_000).selectExpr(
        f"{doc_id} AS doc_id",
        "if(id < 300, concat('copy ', id % 3), string(id)) AS text",
    )
    rows = assign_shards(docs, 5).orderBy("shard", "slot").collect()
    assert len(rows) == 3_000
    assert_balanced(rows, 5, text_size)
    for group in range(3):
        positions = [pos for pos, row in enumerate(rows) if row.text == f"copy {group}"]
        assert positions == list(range(positions[0], positions[0] + 100))


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(2_000).selectExpr("id AS doc_id", "string(id % 700) AS text")
    baseline = set(assign_shards(docs, 5).collect())
    assert baseline == set(assign_shards(docs.repartition(3), 5).collect())
    assert baseline != set(assign_shards(docs, 5, seed=1).collect())


@pytest.mark.parametrize("shards", [1, 24])
def test_writes_all_edge_case_rows(spark, tmp_path, shards):
    docs = documents(spark, edge_case_documents())
    sharded_df = assign_shards(docs.selectExpr("*", "'old' AS Shard"), shards)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(written_df.drop("shard", "slot").collect()) == sort_rows(
        docs.collect()
    )
    assert_balanced(written_df.collect(), shards, text_size)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
