"""PageRank over a bipartite graph of members and groups."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.operators.combine import lookup_join
from catalake.outcomes import run_concurrently
from catalake.sources.scratch import materialize, materialize_with_metrics, release

# Members with more groups than this are split into shards that are joined independently.
GROUPS_PER_SHARD = 100_000

_CHECKPOINT_INTERVAL = 5


def membership_pagerank(
    memberships: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return each ``member`` with its ``groups`` count and ``score``, given distinct (``member``, ``group``) rows.

    Each iteration distributes a member's score evenly across its groups, then each group's total evenly
    across its members. Propagating through groups keeps the cost linear, because the members of a large
    group are never joined pairwise. A member may belong to any number of groups, but a group's members
    must fit in a single row, as they do when the memberships come from an array column.

    Both directions are stored as adjacency lists, so every join is one-to-one and an iteration shuffles
    only pre-aggregated sums.
    """
    group_counts = memberships.groupBy("member").agg(F.count("*").alias("groups"))
    member_cols = {
        "member_no": F.monotonically_increasing_id(),
        "shards": F.ceil(F.col("groups") / GROUPS_PER_SHARD),
    }
    members, metrics = materialize_with_metrics(
        group_counts.withColumns(member_cols),
        members=F.count("*"),
        sharded=F.count_if(F.col("shards") > 1),
    )
    member_groups, group_members = _build_adjacency_lists(memberships, members)
    # If no member is sharded, the scores are already partitioned for the next iteration's join.
    join_keys = ["member_no", "shard"] if metrics["sharded"] else ["member_no"]

    uniform_score = 1 / max(metrics["members"], 1)
    to_shards = [
        "member_no",
        "score",
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
    ]
    to_groups = [
        (F.col("score") / F.col("groups")).alias("amount"),
        F.explode("agenda").alias("group"),
    ]
    to_members = [
        (F.col("amount") / F.array_size("roster")).alias("amount"),
        F.inline("roster"),
    ]
    contrib_sum = F.sum("amount")
    aggs = [
        F.max("shards").alias("shards"),
        ((1 - damping) * uniform_score + damping * contrib_sum).alias("score"),
    ]

    scores = checkpoint = members.select(
        "member_no", "shards", F.lit(uniform_score).alias("score")
    )
    for iteration in range(num_iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
        contribs = (
            scores.select(to_shards).join(member_groups, join_keys).select(to_groups)
        )
        group_totals = contribs.groupBy("group").agg(contrib_sum.alias("amount"))
        scores = (
            group_totals.join(group_members, "group")
            .select(to_members)
            .groupBy("member_no")
            .agg(*aggs)
        )
    return members.join(scores.drop("shards"), "member_no").select(
        "member", "groups", "score"
    )


def _build_adjacency_lists(
    memberships: DataFrame, members: DataFrame
) -> list[DataFrame]:
    """Materialize the groups of each member shard (``agenda``) and the members of each group (``roster``)."""
    edges = lookup_join(memberships, members, ["member"])
    shard = F.pmod(F.xxhash64("group"), F.col("shards")).alias("shard")
    by_member = edges.groupBy("member_no", shard, "groups").agg(
        F.collect_list("group").alias("agenda")
    )
    by_group = edges.groupBy("group").agg(
        F.collect_list(F.struct("member_no", "shards")).alias("roster")
    )
    return run_concurrently(
        members.sparkSession,
        partial(materialize, by_member),
        partial(materialize, by_group),
    )
