"""Resolve the root of each node in a parent-child hierarchy using pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.operators.combine import lookup_join, union_by_name
from catalake.sources.scratch import materialize_with_metrics

LISTED_ROOT = "listed_root"
UNLISTED_ROOT = "unlisted_root"
CYCLE = "cycle"


def trace_roots(parent_links: DataFrame) -> DataFrame:
    """Return ``root``, ``depth`` and ``status`` for each unique ``node``, given its nullable ``parent``.

    A chain ends at a node with no parent ('listed_root') or at a parent missing from the ``node`` column
    ('unlisted_root'). A chain that never terminates is marked 'cycle', with null root and depth.

    Each iteration replaces an unresolved node's ancestor with that ancestor's ancestor, so a chain of n links
    takes about log2(n) iterations, and only unresolved nodes are rewritten. While any unresolved chain has a
    root, the node nearest to it resolves in the next iteration, so if none resolves, only cycles remain.
    """
    is_root = F.col("parent").isNull()
    is_unresolved = F.col("status").isNull()
    initial = parent_links.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("root"),
        (~is_root).cast("bigint").alias("depth"),
        F.when(is_root, LISTED_ROOT).alias("status"),
    )

    resolved: list[DataFrame] = []
    metric_exprs = {"open": F.count_if(is_unresolved), "closed": F.count("status")}
    current, metrics = materialize_with_metrics(initial, **metric_exprs)
    while metrics["open"] and (metrics["closed"] or not resolved):
        ancestors = union_by_name([*resolved, current]).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "status").alias("next"),
        )
        resolved.append(current.filter(~is_unresolved))
        updated = lookup_join(
            current.filter(is_unresolved), ancestors, ["root"], "left"
        ).select(
            "node",
            "parent",
            F.coalesce("next.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
            F.when(F.col("next").isNull(), UNLISTED_ROOT)
            .otherwise(F.col("next.status"))
            .alias("status"),
        )
        current, metrics = materialize_with_metrics(updated, **metric_exprs)

    cycles = current.filter(is_unresolved).select(
        "node", "parent", F.lit(CYCLE).alias("status")
    )
    return union_by_name([*resolved, current.filter(~is_unresolved), cycles])
