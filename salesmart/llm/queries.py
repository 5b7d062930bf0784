"""Queries that run each corpus operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.expressions import with_columns
from salesmart.llm import recipe
from salesmart.llm.corpus import TEXT_EXPR, in_fold, read_table
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.language_id import identify_languages, train_language_model
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.line_dedup import drop_repeated_lines
from salesmart.llm.lm_scoring import score_documents
from salesmart.llm.mixing import mix_sources
from salesmart.llm.neighbours import nearest_neighbours
from salesmart.llm.sharding import RECORD_SIZE, assign_shards
from salesmart.llm.simhash import near_duplicate_groups
from salesmart.llm.warc import read_warc, resolve_revisits, write_warc
from salesmart.session import materialize, new_scratch_dir


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate connected component."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return with_columns(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC (in a scratch directory by default) and read back their metadata."""
    archive_dir = archive_dir or new_scratch_dir(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = with_columns(
        read_warc(spark, archive_dir), size="CAST(length(payload) AS bigint)"
    )
    metadata = materialize(records.drop("payload", "archive", "url"), "listing")
    return resolve_revisits(metadata, "page_id", "size", "payload_digest").selectExpr(
        "page_id",
        "coalesce(size, original.size) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "segments",
        "fault",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with the benchmark items it contains, allowing up to 10% edits."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("text_hash")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report what was removed."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards, returning their shard, slot and checksum."""
    records = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"{RECORD_SIZE} AS size",
        f"crc32({TEXT_EXPR}) AS text_crc32",
        "xxhash64(text) AS content",
    )
    return assign_shards(
        records, recipe.NUM_SHARDS, size="size", group="content"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The base columns cover exact phrase matches only."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_phrases AS n_base",
        "first_word",
        "last_word",
        "array_join(phrase_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "size(matches) AS n_matches",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language-switch count, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_language_model(docs.where(f"NOT {held_out}"))
    return identify_languages(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "lang_pred",
        "score",
        "greatest(size(spans) - 1, 0) AS switches",
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mixture using the recipe's weights and up to three epochs."""
    docs = read_table(spark, data_dir, "documents")
    mixture = mix_sources(
        docs, recipe.MIXTURE_LEVELS, max_epochs=recipe.MAX_EPOCHS, seed=recipe.SEED
    )
    return mixture.select(
        "doc_id", "lang", "source", "leaf", "leaf_budget", "epoch", "n_tokens", "draw"
    )
