"""Text normalisation for comparisons that ignore case, accents and Unicode form."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lower,
    octet_length,
    when,
)


def fold_text(column: str) -> Column:
    """Normalise text to NFD, strip combining marks and convert to lowercase.

    Spark has no Unicode normalisation function, and its accent-insensitive collations are too
    broad: they also equate distinct letters such as ø and o, or ß and ss. Non-ASCII text
    therefore goes through an Arrow UDF, which normalises each distinct value once per batch.
    """

    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            c for c in decomposed if unicodedata.category(c)[0] != "M"
        ).lower()

    @arrow_udf("string")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalized = pa.array(
            map(normalize, encoded.dictionary.to_pylist()), pa.string()
        )
        return normalized.take(encoded.indices)

    non_ascii_text = when(octet_length(column) > length(column), col(column))
    return coalesce(normalize_batch(non_ascii_text), lower(column))
