"""Segment grocery customers using k-means on their share of order lines per department."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from tillhouse.operators.columns import with_processing_timestamp
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ordered import with_position
from tillhouse.plans.fact import load_purchases
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lakehouse
from tillhouse.sources.scratch import materialize, materialize_with_count

CLUSTER_MEANS = "gold.customer_cluster_means"
NUM_CLUSTERS = 8

# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def _build_department_share_vectors(
    line_counts: DataFrame, departments: DataFrame, num_departments: int
) -> DataFrame:
    per_user = join_null_safe(line_counts, departments, ["department_id"]).groupBy(
        "user_id"
    )
    user_counts = per_user.agg(
        F.sum("count").alias("num_lines"),
        map_from_entries(collect_list(struct("position", "count"))).alias("lines_at"),
    )
    shares = transform(
        sequence(lit(1), lit(num_departments)),
        lambda position: coalesce(try_element_at("lines_at", position), lit(0))
        / col("num_lines"),
    )
    return user_counts.select(
        "user_id", "num_lines", array_to_vector(shares).alias("features")
    )


def cluster_customers(
    lake: Lakehouse, fact: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each customer's `cluster` and `distance` to its centroid, and write each cluster's size and centroid.

    A null department is treated as a separate department.
    """
    line_counts = materialize(fact.groupBy("user_id", "department_id").count())
    departments, num_departments = materialize_with_count(
        with_position(line_counts.select("department_id").distinct(), ["department_id"])
    )
    vectors = materialize(
        _build_department_share_vectors(line_counts, departments, num_departments)
    )
    assignments = vectors.withColumn("cluster", lit(0))
    if num_departments:
        make_kmeans = partial(
            KMeans, k=num_clusters, maxIter=40, tol=1e-3, predictionCol="cluster"
        )
        estimators = (make_kmeans(seed=seed) for seed in range(NUM_INITIALIZATIONS))
        models = run_concurrently(
            lake.spark, (partial(estimator.fit, vectors) for estimator in estimators)
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)

    centroid = vector_to_array(Summarizer.mean(col("features")))
    centroids = materialize(
        assignments.groupBy("cluster").agg(
            count("*").alias("customers"), centroid.alias("mean")
        )
    )
    exploded_centroids = centroids.select(
        "cluster", "customers", posexplode("mean").alias("place", "mean_share")
    )
    department_shares = exploded_centroids.join(
        departments, col("position") == col("place") + 1
    )
    lake.write(
        CLUSTER_MEANS,
        with_processing_timestamp(
            department_shares.select(
                "cluster", "customers", "department_id", "mean_share"
            ),
            "gold",
        ),
    )

    squared_diffs = zip_with(
        vector_to_array("features"), "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "user_id", "num_lines", "cluster", distance.alias("distance")
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grocery customers into eight segments by the departments they buy from."""
    return cluster_customers(
        Lakehouse.temporary(spark), load_purchases(spark, data_dir)
    )
