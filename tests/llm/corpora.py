"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row document words key size path tokens lines removed guess span `odd.name`".split()


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with internal ones."""
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    return make_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", *extra_columns)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sa vel do pi nor"
) -> str:
    """Generate seeded random text from the given syllables, with occasional line breaks."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return "".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + rng.choice(" " * 11 + "\n")
        for _ in range(num_words)
    ).strip()


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicates and an ID with two texts."""
    return [
        (901, None, "en", "a"),
        (902, "", None, None),
        (903, " \t\r\n\x0b\x0c", "en", None),
        (904, "ÄÖ ΣΑΣ İi x y 😀 漢字 \x00 \x1c", None, "a"),
        (905, "One", "en", "b"),
        (906, generate_text(906, 70_000), "en", "b"),
        (907, "x" * 300_000, "en", "b"),
        (908, generate_text(908, 40), "en", "a"),
        (908, generate_text(908, 40), "en", "a"),
        (908, generate_text(909, 40), "en", "a"),
        (None, generate_text(910, 40), "en", "a"),
        (None, None, None, None),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)
