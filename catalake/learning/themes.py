"""Cluster repositories by their topics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.analytics.links import build_topic_sets
from catalake.sources.scratch import materialize_with_metrics


def cluster_repos(
    current_repos: DataFrame,
    num_clusters: int = 12,
    seed: int = 0,
    num_features: int = 2**14,
    tolerance: float = 1e-3,
    max_iterations: int = 1000,
) -> DataFrame:
    """Assign each repository that has topics to one of ``num_clusters`` clusters using k-means.

    Topic vectors are L2-normalized so that repositories with many topics carry no extra weight. Identical
    topic sets always share a cluster. Topics are hashed to ``num_features`` dimensions so that centroid size
    does not grow with the long tail of rare topics; a higher value reduces hash collisions.

    Training converges when no centroid moves by more than ``tolerance``. Raises ``RuntimeError`` if it does
    not converge within ``max_iterations``.
    """
    topic_sets, metrics = materialize_with_metrics(
        build_topic_sets(current_repos), repos=F.count("*")
    )
    if metrics["repos"] == 0 or num_clusters == 1:
        assignments = topic_sets.withColumn("cluster_id", F.lit(0))
    else:
        hashed = HashingTF(
            inputCol="topics", outputCol="present", numFeatures=num_features
        ).transform(topic_sets)
        vectors = Normalizer(inputCol="present", outputCol="features").transform(hashed)
        # The block solver fails when there are fewer distinct topic sets than clusters.
        kmeans = KMeans(
            k=num_clusters,
            maxIter=max_iterations + 1,
            tol=tolerance,
            seed=seed,
            solver="row",
        )
        model = kmeans.setPredictionCol("cluster_id").fit(vectors)
        if model.summary.numIter > max_iterations:
            raise RuntimeError(
                f"The themes have not settled after {max_iterations} iterations."
            )
        assignments = model.transform(vectors)
    return assignments.select(
        "repo_id", F.array_size("topics").alias("topic_count"), "cluster_id"
    )
