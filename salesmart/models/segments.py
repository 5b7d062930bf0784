"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesmart.functions.expressions import aggregate, listed, to_select_list
from salesmart.mart.rollups import customer_rfm
from salesmart.session import materialize, run_concurrently

FEATURES = {
    "log_recency": "log1p(recency_days)",
    "log_frequency": "log1p(order_count)",
    "log_monetary": "log1p(greatest(net_sales_amount, 0))",
}

# K-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4
MAX_ITERATIONS = 30
CENTRE_TOLERANCE = 0.01


def customer_rfm_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on standardised log RFM features; segment 1 spends most."""
    features_df = customer_rfm(spark, data_dir).selectExpr(
        "customer_id", *to_select_list(FEATURES)
    )
    return assign_segments(materialize(features_df, "rfm-features"), segments)


def assign_segments(customers_df: DataFrame, segments: int) -> DataFrame:
    """Add a ``segment`` column. The input must contain ``FEATURES`` and is read several times."""
    stats = customers_df.selectExpr(
        "count(*) AS customers",
        *(
            f"struct(avg({name}) AS mean, if(min({name}) < max({name}), stddev_pop({name}), 1) "
            f"AS spread) AS {name}"
            for name in FEATURES
        ),
    ).first()
    if not stats.customers:
        return customers_df.selectExpr("*", "1 AS segment")
    scaled_exprs = (
        f"({name} - {stats[name].mean}D) / {stats[name].spread}D" for name in FEATURES
    )
    features_df = customers_df.withColumn(
        "features", array_to_vector(expr(f"array({listed(scaled_exprs)})"))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=CENTRE_TOLERANCE
        )
        return kmeans.fit(features_df)

    models = run_concurrently(
        customers_df.sparkSession,
        (partial(fit_kmeans, seed) for seed in range(NUM_RESTARTS)),
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    cluster_spend = aggregate(
        clustered_df, ["prediction"], spend="avg(log_monetary)"
    ).collect()
    ranked_ids = listed(
        str(cluster.prediction)
        for cluster in sorted(cluster_spend, key=lambda c: -c.spend)
    )
    segment_expr = (
        f"CAST(array_position(array({ranked_ids}), prediction) AS int) AS segment"
    )
    return clustered_df.selectExpr(*customers_df.columns, segment_expr)
