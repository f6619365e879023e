"""Frequent pair mining over per-row itemsets, with Apriori pruning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.operators.combine import lookup_join
from catalake.sources.scratch import materialize, materialize_with_metrics

# Pair generation for a large itemset is split across tasks in blocks of this many left-hand items.
_BLOCK_SIZE = 64


def find_frequent_pairs(df: DataFrame, items_col: str, min_count: int) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_count`` rows, with their counts and lift.

    ``items_col`` must contain sorted arrays without duplicates. There is no self-join, so an item that
    appears in most rows adds no extra cost. Three exact optimizations limit the work per itemset:
    identical itemsets are expanded once, with a weight; items too rare to be in a frequent pair are
    pruned first; and itemsets that are still large are split across tasks.
    """
    distinct_itemsets = df.groupBy(F.col(items_col).alias("items")).agg(
        F.count("*").alias("weight")
    )
    itemsets, metrics = materialize_with_metrics(
        distinct_itemsets.withColumn("set_id", F.monotonically_increasing_id()),
        rows=F.sum("weight"),
    )
    exploded = itemsets.select("set_id", "weight", F.explode("items").alias("item"))
    frequent_items = materialize(
        exploded.groupBy("item")
        .agg(F.sum("weight").alias("count"))
        .filter(F.col("count") >= min_count)
    )

    pruned = (
        lookup_join(exploded, frequent_items, ["item"])
        .groupBy("set_id", "weight")
        .agg(F.sort_array(F.collect_list(F.struct("item", "count"))).alias("items"))
    )
    length = F.array_size("items")
    blocks = pruned.withColumn(
        "start", F.explode(F.sequence(F.lit(1), length, F.lit(_BLOCK_SIZE)))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        blocks.repartition(num_partitions, "set_id", "start")
        .select(
            "*",
            F.posexplode(F.slice("items", F.col("start"), _BLOCK_SIZE)).alias(
                "offset", "a"
            ),
        )
        .select(
            "weight",
            "a",
            F.explode(
                F.slice("items", F.col("start") + F.col("offset") + 1, length)
            ).alias("b"),
        )
        .groupBy(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            F.col("a.count").alias("count_a"),
            F.col("b.count").alias("count_b"),
        )
        .agg(F.sum("weight").alias("pair_count"))
        .filter(F.col("pair_count") >= min_count)
    )
    count_product = F.col("count_a").cast("double") * F.col("count_b")
    lift = F.col("pair_count").cast("double") * F.lit(metrics["rows"]) / count_product
    return pairs.select(
        "item_a", "item_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )
