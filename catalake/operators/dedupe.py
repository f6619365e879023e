"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a ``row_number`` filter both before and after the shuffle, so each task shuffles
    at most ``limit`` rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, under which only exact duplicates should tie."""
    if isinstance(df.schema[keys[0]].dataType, StringType):
        # Spark sorts by an eight-byte prefix of the first column and compares whole rows only on a tie.
        # IDs with a common prefix, such as URLs, always tie, whereas their hashes rarely do.
        df = df.withColumn("_key_hash", F.xxhash64(*keys))
        keys = ["_key_hash", *keys]
    return top_n_per_key(df, keys, order_by, 1, "_position").drop(
        "_key_hash", "_position"
    )
