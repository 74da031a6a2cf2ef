"""Build per-object usage profiles and cluster objects with similar usage."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, when

from lineloom.operators.flows import get_distinct_flows
from lineloom.operators.usage import explode_object_accesses
from lineloom.scratch import materialize_and_count

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 200
USAGE_COUNTS = ["read_count", "write_count", "source_count", "target_count"]


def build_usage_profiles(history: DataFrame) -> DataFrame:
    """Count each object's distinct read statements, write statements, sources and targets."""
    is_write = col("is_write")
    statements = (
        explode_object_accesses(history)
        .select("object_name", "is_write", "query_id")
        .distinct()
    )
    neighbors = explode_object_accesses(get_distinct_flows(history))
    return (
        statements.unionByName(neighbors, allowMissingColumns=True)
        .groupBy("object_name")
        .agg(
            F.count(when(~is_write, col("query_id"))).alias("read_count"),
            F.count(when(is_write, col("query_id"))).alias("write_count"),
            F.count(when(is_write, col("partner"))).alias("source_count"),
            F.count(when(~is_write, col("partner"))).alias("target_count"),
        )
    )


def cluster_usage_profiles(
    history: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign a ``cluster_id`` to each usage profile using k-means on its log-scaled counts."""
    profiles, count = materialize_and_count(build_usage_profiles(history))
    if count == 0:
        return profiles.withColumn("cluster_id", lit(0))
    points = profiles.withColumn(
        "features", array_to_vector(array(*map(log1p, USAGE_COUNTS)))
    )
    # The block solver, Spark's choice for dense vectors, fails with fewer than k distinct points.
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01, solver="row"
    )
    model = k_means.setPredictionCol("cluster_id").fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "the clusters had not settled after %d iterations", MAX_ITERATIONS
        )
    return model.transform(points).drop("features")
