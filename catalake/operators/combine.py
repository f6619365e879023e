"""Join and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has one row per key.

    The join is null-safe. This also gives each side its own shuffle, even one that was just grouped
    by the same keys, which adaptive query execution needs to split a skewed key across tasks.
    There is no broadcast hint: ``lookup_df`` is broadcast only if Spark finds it small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
