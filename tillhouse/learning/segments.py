"""Behavioural segmentation of the combined customer base."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.customers import buyer_activity


def behaviour_clusters(
    sales: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's ``cluster`` and its size, using k-means on standardised log recency, frequency and spend."""
    log_features = {
        "recency": F.log1p("recency_days"),
        "frequency": F.log1p("order_count"),
        "spend": F.log1p(F.greatest("revenue", F.lit(0))),
    }
    buyers = buyer_activity(sales).withColumns(log_features)
    count, *stats = buyers.agg(
        F.count("*"),
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in log_features)
    ).first()
    if count == 0:
        return buyers.selectExpr("customer_id", "0 AS cluster", "0L AS cluster_size")

    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    vectors = buyers.select(
        "customer_id", array_to_vector(F.array(*scaled)).alias("features")
    )
    # One initialisation step per cluster finds enough distinct initial centroids even with few distinct buyers.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=num_clusters,
        tol=0.02,
        predictionCol="cluster",
    ).fit(vectors)
    assignments = model.transform(vectors).drop("features")
    cluster_sizes = F.lit(model.summary.clusterSizes).cast("array<bigint>")
    return assignments.withColumn("cluster_size", F.get(cluster_sizes, "cluster"))
