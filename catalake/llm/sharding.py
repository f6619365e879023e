"""Balance shards by bytes, tokens and rows using dot-product vector bin packing (Panigrahy et al., 2011).

Each document group is represented as a vector of its fractions of the three totals. In descending size order, each
group is assigned to the shard whose residual capacity has the highest dot product with it, among those that fit its bytes.

To parallelise the packing, groups are processed in a few tiers of decreasing size. Each tier is hash-partitioned into
lanes, and each lane is packed independently against an equal share of the capacity left by earlier tiers. Only the
shard loads are collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.llm.frames import WORD_PATTERN, to_utf8_bytes, to_valid_text
from catalake.operators.combine import lookup_join, union_by_name
from catalake.operators.ordering import with_distributed_row_number
from catalake.sources.scratch import materialize, materialize_with_metrics, release

ROW_OVERHEAD_BYTES = 8
# Maximum size ratio between the largest and smallest group in a tier.
TIER_RATIO = 64

_LOAD_COLUMNS = ("size", "tokens", "rows")
_GROUP_KEY_COLUMNS = ["group", "part"]


def measure_documents(docs: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 8), ``tokens`` (word count by default) and ``group`` (a hash of the text).

    Null text is treated as empty.
    """
    tokens = (
        F.regexp_count(to_valid_text(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    return docs.withColumns(
        {
            "size": F.length(to_utf8_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES,
            "tokens": tokens.cast("bigint"),
            "group": F.xxhash64(to_utf8_bytes()),
        }
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    overfill: float = 0.1,
    lane_groups_per_shard: int = 1000,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns to rows with ``doc_id``, ``size``, ``tokens`` and ``group``.

    Rows in a group are co-located in one shard unless the group's bytes exceed the target shard size by more than the
    ``overfill`` fraction. Such groups are split by ``doc_id``, because balanced sizes take priority. A single row is
    never split, even if it overfills its shard.

    Slots are contiguous and ordered by ``doc_id``, nulls first; duplicate rows each get their own slot. Null sizes and
    token counts are treated as zero, and a null group is treated like any other. Ties are broken by the group hash, so
    the result is independent of input order. Existing ``shard`` and ``slot`` columns are replaced and all other columns
    are preserved. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    load_exprs = [
        F.coalesce(F.col(name).cast("bigint"), F.lit(0)).alias(name)
        for name in ("size", "tokens")
    ]
    sum_exprs = {name: F.sum(name).alias(name) for name in _LOAD_COLUMNS}
    items, totals = materialize_with_metrics(
        df.drop("shard", "slot").select(
            F.struct("*").alias("row"),
            F.xxhash64("group").alias("group"),
            *load_exprs,
            F.lit(1).alias("rows"),
        ),
        **sum_exprs,
    )
    capacity = np.array(
        [max(totals[name] or 0, 1) / num_shards for name in _LOAD_COLUMNS]
    )
    split_items = items.withColumn(
        "part", _split_oversized_groups(items, capacity[0], overfill)
    )

    dominant_share = F.greatest(
        *(
            F.col(name) / float(limit)
            for name, limit in zip(_LOAD_COLUMNS, capacity, strict=True)
        )
    )
    groups = materialize(
        split_items.groupBy(*_GROUP_KEY_COLUMNS)
        .agg(*sum_exprs.values())
        .withColumn("tier", F.ceil(-F.log(float(TIER_RATIO), dominant_share)))
    )
    shard_loads = np.zeros((num_shards, len(_LOAD_COLUMNS)), np.int64)
    packed_tiers = []
    for tier, num_groups in sorted(groups.groupBy("tier").count().collect()) or [
        (0, 1)
    ]:
        num_lanes = math.ceil(num_groups / (lane_groups_per_shard * num_shards))
        packed_tiers.append(
            materialize(
                _pack_groups(
                    groups.filter(F.col("tier") == tier),
                    num_lanes,
                    capacity,
                    shard_loads,
                )
            )
        )
        for shard, *tier_load in (
            packed_tiers[-1].groupBy("shard").agg(*sum_exprs.values()).collect()
        ):
            shard_loads[shard] += tier_load

    assigned = materialize(
        lookup_join(
            split_items,
            union_by_name(packed_tiers).select(*_GROUP_KEY_COLUMNS, "shard"),
            _GROUP_KEY_COLUMNS,
        ).select("row", "group", "shard")
    )
    numbered = with_distributed_row_number(
        assigned, [F.col("shard"), F.col("row.doc_id"), F.col("group")], "number"
    )
    release(items, groups, assigned, *packed_tiers)
    first_row_numbers = F.lit(np.cumsum(shard_loads[:, -1]) - shard_loads[:, -1] + 1)
    return numbered.select(
        "row.*",
        "shard",
        (F.col("number") - first_row_numbers[F.col("shard")]).alias("slot"),
    )


def assign_vectors_to_bins(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each demand to a bin that fits its first dimension, falling back to the bin with most space."""
    residual = residual.copy()
    bins = np.empty(len(demands), np.int32)
    free_space = residual[:, 0]
    for i, demand in enumerate(demands):
        best_bin = np.where(
            free_space >= demand[0], residual @ demand, -np.inf
        ).argmax()
        bins[i] = best_bin = (
            best_bin if free_space[best_bin] >= demand[0] else free_space.argmax()
        )
        residual[best_bin] -= demand
    return bins


def _split_oversized_groups(
    items: DataFrame, shard_bytes: float, overfill: float
) -> Column:
    """Return a salt column: the ``doc_id`` hash for oversized groups, otherwise 0.

    Collecting the oversized groups is safe because there are fewer of them than shards.
    """
    group_sizes = items.groupBy("group").agg(F.sum("size").alias("size"))
    oversized = [
        group
        for group, _ in group_sizes.filter(
            F.col("size") > float(shard_bytes) * (1 + overfill)
        ).collect()
    ]
    return F.when(F.col("group").isin(oversized), F.xxhash64("row.doc_id")).otherwise(0)


def _pack_groups(
    groups: DataFrame, num_lanes: int, capacity: np.ndarray, shard_loads: np.ndarray
) -> DataFrame:
    residual = np.maximum(1 - shard_loads / capacity, 0)
    # If a large group overfilled a shard, deduct the excess from the capacity of the other shards.
    total_residual = np.maximum(
        len(shard_loads) - shard_loads.sum(axis=0) / capacity, 0
    )
    residual *= total_residual / np.maximum(residual.sum(axis=0), 1e-12) / num_lanes

    def pack_lane(key: tuple, lane: pa.Table) -> pa.Table:
        demands = (
            np.column_stack([lane[name].to_numpy() for name in _LOAD_COLUMNS])
            / capacity
        )
        # Short texts tie because row count is their dominant share. Keeping them in hash order lets them balance both
        # bytes and rows; only the shortest few are packed last, to even out the remaining bytes.
        priority = np.minimum(
            demands[:, 0], np.sort(demands[:, 0])[: 3 * len(residual)].max()
        )
        order = np.lexsort(
            (
                lane["part"].to_numpy(),
                lane["group"].to_numpy(),
                -priority,
                -demands.max(axis=1),
            )
        )
        # Rotate the shard order per lane so that ties do not all favour the same shard.
        shard_ids = np.roll(np.arange(len(residual), dtype=np.int32), -key[0].as_py())
        assignments = shard_ids[
            assign_vectors_to_bins(demands[order], residual[shard_ids])
        ]
        return (
            lane.select([*_GROUP_KEY_COLUMNS, *_LOAD_COLUMNS])
            .take(order)
            .append_column("shard", pa.array(assignments))
        )

    schema = (
        ", ".join(f"`{name}` bigint" for name in (*_GROUP_KEY_COLUMNS, *_LOAD_COLUMNS))
        + ", shard int"
    )
    return (
        groups.withColumn("lane", F.pmod(F.xxhash64(*_GROUP_KEY_COLUMNS), num_lanes))
        .groupBy("lane")
        .applyInArrow(pack_lane, schema)
    )
