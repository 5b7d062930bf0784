"""Pipeline that turns raw documents into training shards.

Each stage takes the session, the output of the previous stage, and the corpus directory. All
stages but the last preserve the input columns and their values, including any extra columns.
Empty input produces empty output. Configuration is in ``salesmart/llm/recipe.py``.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart import cli
from salesmart.llm import recipe
from salesmart.llm.corpus import read_table
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.language_id import filter_by_language, train_language_model
from salesmart.llm.memory import releasing_memory
from salesmart.llm.mixing import filter_to_mixture
from salesmart.llm.sharding import assign_shards, write_shards
from salesmart.llm.simhash import drop_near_duplicates
from salesmart.operators.combine import union_all
from salesmart.session import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no dominant language.

    The model is trained on rows with a ``lang`` label and applied to all rows, labeled or not.
    """
    with releasing_memory(spark):
        return filter_by_language(docs, train_language_model(docs, seed=recipe.SEED))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    with releasing_memory(spark):
        return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null text are kept."""
    with releasing_memory(spark):
        return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample towards the recipe's weights. A null language or source is its own stratum."""
    with releasing_memory(spark):
        return filter_to_mixture(
            docs, recipe.MIXTURE_LEVELS, recipe.PIPELINE_BUDGET_SHARE, recipe.SEED
        )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing columns with those names."""
    with releasing_memory(spark):
        return assign_shards(docs, recipe.NUM_SHARDS, seed=recipe.SEED)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def stage_results(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Return the input documents and each stage's output, materializing the outputs as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    results = {"documents": docs}
    for name, stage in STAGES:
        results[name] = docs = materialize(stage(spark, docs, sf_dir), name)
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output."""
    *_, final_df = stage_results(spark, sf_dir).values()
    return final_df


def build_shards(spark: SparkSession, data_dir: str, shards_dir: str) -> DataFrame:
    """Write the shards to a new directory and return document and byte counts per stage."""
    results = stage_results(spark, data_dir)
    write_shards(results["sharding"], shards_dir)
    return union_all(
        docs.selectExpr(
            f"{step} AS step",
            f"'{name}' AS stage",
            "count(*) AS documents",
            "coalesce(sum(octet_length(text)), 0) AS text_bytes",
        )
        for step, (name, docs) in enumerate(results.items())
    ).orderBy("step")


if __name__ == "__main__":
    cli.main(functions=[build_shards])
