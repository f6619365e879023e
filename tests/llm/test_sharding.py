from collections import defaultdict

import numpy as np
import pyarrow as pa

from catalake.llm.sharding import (
    assign_shards,
    measure_documents,
    assign_vectors_to_bins,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


def items(spark, groups: np.ndarray):
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(7, 1, groups.max() + 1).astype(int)
    token_counts = (sizes * rng.uniform(0.1, 0.5, len(sizes))).astype(int)
    columns = {
        "doc_id": np.arange(len(groups)),
        "size": sizes[groups],
        "tokens": token_counts[groups],
        "group": groups,
    }
    return spark.createDataFrame(pa.table(columns))


def compute_shard_skew(rows: list, num_shards: int) -> np.ndarray:
    """Return the max-to-mean shard load ratio for bytes, tokens and rows. Assert that slots are contiguous."""
    loads = np.zeros((num_shards, 3))
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == loads[row.shard, 2]
        loads[row.shard] += row.size, row.tokens, 1
    return loads.max(axis=0) / loads.mean(axis=0)


def find_cross_shard_groups(rows: list) -> set:
    shards_by_group = defaultdict(set)
    for row in rows:
        shards_by_group[row.group].add(row.shard)
    return {group for group, shards in shards_by_group.items() if len(shards) > 1}


def test_vector_is_assigned_to_feasible_bin_with_highest_dot_product():
    residual_capacity = np.array([[5.0, 1.0], [4.0, 6.0], [1.0, 99.0]])
    assert assign_vectors_to_bins(
        np.array([[2.0, 3.0], [2.0, 0.0], [1.0, 1.0], [9.0, 9.0]]), residual_capacity
    ).tolist() == [1, 0, 2, 0]


def test_parallel_assignment_balances_all_loads_without_splitting_groups(spark):
    items_df = items(spark, np.r_[np.arange(8000), np.arange(400).repeat(3), [1] * 200])
    assignments = assign_shards(items_df, 8, lane_groups_per_shard=200).collect()
    assert (
        compute_shard_skew(assignments, 8) < [1.005, 1.03, 1.06]
    ).all() and not find_cross_shard_groups(assignments)
    reassigned_df = assign_shards(items_df.repartition(5), 8, lane_groups_per_shard=200)
    assert sorted(reassigned_df.collect()) == sorted(assignments)


def test_only_groups_larger_than_a_shard_are_split(spark):
    assignments = assign_shards(
        items(spark, np.r_[np.arange(2000).repeat(2), [0] * 2000]), 12
    ).collect()
    assert compute_shard_skew(assignments, 12)[0] < 1.01 and find_cross_shard_groups(
        assignments
    ) == {0}


def test_handles_edge_case_rows(spark):
    assigned_df = assign_shards(
        measure_documents(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        ),
        3,
    )
    rows = assigned_df.collect()
    compute_shard_skew(rows, 3)
    assert len(rows) == len(make_edge_case_rows()) and not find_cross_shard_groups(rows)
    assert collect_sorted_rows(
        assigned_df.filter("doc_id < 4"), "size", "tokens", "row"
    ) == [(8, 0, "mine")] * 2 + [(14, 0, "mine")]
    assert assign_shards(measure_documents(documents(spark, [])), 3).count() == 0
