"""Corpus table access and SQL expressions shared by all text operators.

A *document* is identified by the pair (``doc_id``, ``text``), either of which may be null. Rows
that match on both are the same document; rows that share only the ID are distinct documents.
"""

import string

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.expressions import literal

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite document key that sorts by ID. Struct equality is null-safe on the fields in joins.
DOCUMENT_KEY = "struct(CAST(doc_id AS bigint) AS doc_id, xxhash64(text) AS text_hash)"
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

TEXT_EXPR = "coalesce(CAST(text AS string), '')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def ascii_lower(text: str) -> str:
    """Lowercase only the letters A to Z. Pure ASCII text uses the much faster ``lower``."""
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"


def extract_words(text: str, pattern: str = WORD_PATTERN) -> str:
    """Extract the words matching ``pattern`` into an array."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def in_fold(num_folds: int, fold: int) -> str:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``. Null IDs belong to no fold."""
    return f"crc32(CAST(doc_id AS string)) % {num_folds} <=> {fold}"


def pack_row(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Nest all columns in a ``row`` struct and add working columns, avoiding name collisions."""
    return rows.selectExpr(
        "struct(*) AS row", *(f"{expr} AS {name}" for name, expr in expressions.items())
    )


def unpack_row(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Flatten the ``row`` struct and add new columns, replacing any with the same name."""
    columns = {
        name.lower(): f"row.`{name.replace('`', '``')}`"
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: f"{expr} AS {name}" for name, expr in expressions.items()}
    return rows.selectExpr(*columns.values())
