import pyarrow as pa
import pytest

from salesmart.llm.batches import batches_of


def batch_lengths(spark):
    """Return the row count of each Arrow batch when sending 100 texts of 1,000 bytes to Python."""

    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(100, numPartitions=1).selectExpr("repeat('x', 1000) AS text")
    return [
        row.rows for row in texts_df.mapInArrow(count_rows, "rows bigint").collect()
    ]


def test_splits_batches_by_byte_size_without_losing_rows(spark):
    with batches_of(spark, 10_000):
        lengths = batch_lengths(spark)
    assert sum(lengths) == 100 and max(lengths) <= 11


def test_oversized_row_gets_its_own_batch(spark):
    with batches_of(spark, 100):
        assert batch_lengths(spark) == [1] * 100


def test_restores_batch_size_after_exception(spark):
    with pytest.raises(RuntimeError), batches_of(spark, 100):
        raise RuntimeError
    assert batch_lengths(spark) == [100]
