"""Repartitioning for small but compute-intensive inputs."""

from pyspark.sql import DataFrame


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits; otherwise return it unchanged.

    JSON compresses so well that a single split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
