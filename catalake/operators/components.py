"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with the minimum hash it can reach and merges nodes that share a label.
A node reaches at least its neighbours, so the graph shrinks by a constant factor per iteration regardless
of topology, and a high-degree node costs only a map-side minimum. A node also reaches everything connected
to it within a task's chunk of edges, which avoids a long tail of iterations on a tiny graph.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.operators.combine import lookup_join
from catalake.sources.scratch import materialize, materialize_with_metrics, release

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in the bigint columns ``a`` and ``b`` of ``edges``.

    Component IDs are arbitrary: two nodes share an ID if and only if they are connected.
    """
    label_mappings: list[DataFrame] = []
    edges, metrics = materialize_with_metrics(edges, edges=F.count("*"))
    while metrics["edges"] > EDGES_PER_CHUNK:
        label_mappings.append(
            materialize(_compute_node_labels(edges, metrics["edges"]))
        )
        contracted, metrics = materialize_with_metrics(
            _contract_edges(edges, label_mappings[-1]), edges=F.count("*")
        )
        release(edges)
        edges = contracted

    # The remaining edges fit in one chunk, so their labels are final. Propagate them back through the mappings.
    # A node that became isolated is rehashed as if it had stayed in the graph, to avoid colliding with a later label.
    components = _compute_node_labels(edges, metrics["edges"])
    isolated_label = F.col("component")
    for labels in reversed(label_mappings):
        isolated_label = _hash_node(isolated_label)
        joined = lookup_join(
            labels, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.select(
            "node", F.coalesce("final", isolated_label).alias("component")
        )
    return components


def _hash_node(node: Column | str) -> Column:
    # Every step of XXH64 is invertible on a single 64-bit word, so node hashes never collide.
    return F.xxhash64(node)


def _compute_node_labels(edges: DataFrame, edge_count: int) -> DataFrame:
    # The helpers are nested so they are serialized with the job and executors do not need this package installed.
    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        hashes, first_idx, inverse = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        parents = np.arange(len(hashes))
        left, right = inverse.reshape(2, -1)
        while len(left):
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            unmerged = parents[left] != parents[right]
            left = parents[left[unmerged]]
            right = parents[right[unmerged]]
        return pa.record_batch(
            {"node": np.concatenate([a, b])[first_idx], "name": hashes[parents]}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
                yield label_chunk(chunk)
                chunk = []
        if chunk:
            yield label_chunk(chunk)

    return (
        edges.coalesce(max(math.ceil(edge_count / EDGES_PER_CHUNK), 1))
        .select(
            "a", "b", _hash_node("a").alias("hash_a"), _hash_node("b").alias("hash_b")
        )
        .mapInArrow(label_partition, "node bigint, name bigint")
        .groupBy("node")
        .agg(F.min("name").alias("component"))
    )


def _contract_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(edges, names.toDF(endpoint, f"new_{endpoint}"), [endpoint])
    return (
        edges.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
