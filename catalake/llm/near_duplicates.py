"""Near-duplicate detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each tree node samples a few MinHash functions and routes a document to one child per function, keyed by the
document's MinHash token. Similar documents tend to land in the same node, and multiple independent trees boost
that probability to the target recall. Sufficiently small nodes are leaves, where all documents are compared on
their full shingle sets.

Only the connected components are needed, so documents already known to be connected need no comparison. A node
is therefore considered small when few of its documents fall outside its largest known component; those documents
are compared against each slice of that component. This keeps the cost linear for very large near-duplicate
clusters. All other nodes are oversized (flagged ``crowded``). They are first probed in slices, which connects such
clusters, and are split further if they remain oversized. No node is ever skipped because of its size.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalake.llm.frames import (
    add_computed_columns,
    to_utf8_bytes,
    eager_shuffle_cleanup,
    get_unused_column_name,
)
from catalake.llm.shingles import (
    TreeDescentStep,
    hash_shingles,
    find_spanning_edges,
    compute_num_trees,
)
from catalake.operators.combine import lookup_join, union_by_name
from catalake.operators.components import connected_components
from catalake.sources.scratch import materialize, materialize_with_metrics, release

# Shingles per unit of document weight, so long documents contribute more to a node's size.
SHINGLES_PER_UNIT = 1000


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the chosen-path similarity join.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``similarity``. ``recall`` is the worst-case probability of finding a pair exactly at the threshold, when all of
    its nodes remain oversized deep into the tree. With the defaults and typical nodes, the miss rate for such a
    pair is a few per million. ``leaf_size`` is the document count up to which a node is treated as a leaf.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    leaf_size: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.leaf_size < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(f"Out of range: {self}")


def find_near_duplicate_groups(
    docs: DataFrame, method: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in the component) and ``kept`` (whether the
    document has that ID).

    Null texts and texts without words never match. Rows with a null ID never match either; they are kept and have
    a null component. Duplicate rows get identical results. Edges connect IDs, so different texts sharing an ID may
    merge their components. The similarity threshold is inclusive, and texts are never truncated. Other columns are
    ignored regardless of name, and empty input returns no rows.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = docs.select(
            F.col("doc_id").cast("bigint"), to_utf8_bytes().alias("text")
        )
        profiles = _build_shingle_profiles(texts, method)
        components = _find_components(profiles, texts, method)
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "original", "doc_id")
    )
    return lookup_join(
        profiles, components.toDF("original", "component"), ["original"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Rows with the same ID and text are deduplicated to a single row.
    """
    keep_flags = (
        find_near_duplicate_groups(docs, method)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    ids_to_drop = materialize(keep_flags.filter(~F.col("kept")).select("doc_id"))

    # The join and the window share a key, so the texts are shuffled only once. The key also spreads rows with
    # a null ID across partitions.
    key_col, drop_id_col, row_num_col = (
        get_unused_column_name(docs, name) for name in ("key", "loser", "copy")
    )
    dedup_window = Window.partitionBy(
        key_col, "doc_id", F.sha2(to_utf8_bytes(), 256)
    ).orderBy(key_col)
    return (
        docs.withColumn(
            key_col, F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
        )
        .join(
            ids_to_drop.toDF(drop_id_col),
            (F.col(key_col) == F.col(drop_id_col)) & F.col("doc_id").isNotNull(),
            "left_anti",
        )
        .withColumn(row_num_col, F.row_number().over(dedup_window))
        .filter(F.col(row_num_col) == 1)
        .drop(key_col, row_num_col)
    )


def _build_shingle_profiles(texts: DataFrame, method: ChosenPathConfig) -> DataFrame:
    """Compute ``n_shingles``, ``original`` and the initial tree ``nodes`` for each row.

    ``original`` is the canonical ID: the lowest one with the same shingle set. ``nodes`` is null for all other IDs.
    """
    shingle_words = method.shingle_words
    descent = TreeDescentStep(method.similarity, step=0)
    roots = list(range(compute_num_trees(method.similarity, method.recall)))

    def compute_profile(text: bytes) -> tuple:
        shingles = hash_shingles(text, shingle_words)
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            descent.nodes_below(roots, shingles),
        )

    schema = "n_shingles bigint, digest binary, nodes array<bigint>"
    fingerprints = materialize(
        add_computed_columns(texts, F.col("text"), schema, compute_profile).drop("text")
    )
    canonical_ids = (
        fingerprints.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    profiles = materialize(
        lookup_join(fingerprints, canonical_ids, ["digest"], "left")
        .withColumn(
            "nodes", F.when(F.col("doc_id") == F.col("original"), F.col("nodes"))
        )
        .drop("digest")
    )
    release(fingerprints)
    return profiles


def _find_components(
    profiles: DataFrame, texts: DataFrame, method: ChosenPathConfig
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for each canonical document that matches another."""
    weight = F.least(
        F.ceil(F.col("n_shingles") / SHINGLES_PER_UNIT),
        F.lit(max(method.leaf_size // 4, 1)),
    )
    visits = profiles.select(
        "doc_id",
        weight.alias("weight"),
        F.explode("nodes").alias("node"),
        F.col("doc_id").alias("component"),
    )
    visits, num_oversized = _filter_unresolved_visits(
        visits, visits.withColumn("home", F.col("doc_id")), method
    )
    candidate_ids = materialize(visits.select("doc_id").distinct())
    texts = materialize(texts.join(candidate_ids, "doc_id", "left_semi").distinct())

    edge_dfs: list[DataFrame] = []
    for step in itertools.count():
        edge_dfs.append(
            materialize(
                _compare(_assign_comparison_cells(visits, method, step), texts, method)
            )
        )
        components = _label_components_by_min_id(union_by_name(edge_dfs))
        if not num_oversized:
            break
        remaining = visits.filter("crowded").select("doc_id", "weight", "node")
        if step:
            remaining = _expand_child_nodes(remaining, texts, method, step)
        labelled_visits = materialize(
            remaining.join(components, "doc_id", "left").withColumn(
                "component", F.coalesce("component", "doc_id")
            )
        )
        release(visits, components)
        component_stats = labelled_visits.groupBy("node", "component").agg(
            F.sum("weight").alias("weight"), F.min("doc_id").alias("home")
        )
        visits, num_oversized = _filter_unresolved_visits(
            labelled_visits, component_stats, method
        )
        release(labelled_visits)
    release(visits, candidate_ids, texts, *edge_dfs)
    return components


def _filter_unresolved_visits(
    visits: DataFrame, component_stats: DataFrame, method: ChosenPathConfig
) -> tuple[DataFrame, int]:
    """Keep the visits (document-node pairs) whose node contains more than one known component.

    Returns those visits joined with their node's statistics, and the number of visits to oversized nodes.
    """
    node_stats = (
        component_stats.groupBy("node")
        .agg(
            F.min("home").alias("home"),
            F.sum("weight").alias("total"),
            F.max("weight").alias("largest"),
            F.max_by("component", "weight").alias("largest_group"),
            (F.min("component") < F.max("component")).alias("open"),
        )
        .filter("open")
        .withColumn("crowded", F.col("total") - F.col("largest") > method.leaf_size)
    )
    unresolved, metrics = materialize_with_metrics(
        lookup_join(visits, node_stats, ["node"]), crowded=F.count_if("crowded")
    )
    return unresolved, metrics["crowded"]


def _assign_comparison_cells(
    visits: DataFrame, method: ChosenPathConfig, step: int
) -> DataFrame:
    """Assign documents to comparison cells, keyed by ``home``, ``slices`` and ``slice``.

    Leaves of different trees with the same minimum document ID (``home``) usually contain the same documents.
    They share cells so that each text is shuffled and compared once rather than once per tree.
    """
    is_oversized = F.col("crowded")
    sliced_weight = F.when(is_oversized, F.col("total")).otherwise(F.col("largest"))
    num_slices = F.pow(
        2, F.ceil(F.log2(F.ceil(sliced_weight / method.leaf_size)))
    ).cast("bigint")
    is_replicated = F.when(is_oversized, F.col("doc_id") == F.col("home")).otherwise(
        F.col("component") != F.col("largest_group")
    )
    hash_slice = F.pmod(F.xxhash64("doc_id", "home", F.lit(step)), "slices")
    slice_ids = F.when(
        F.col("meets_all"), F.sequence(F.lit(0), F.col("slices") - 1)
    ).otherwise(F.array(hash_slice))
    return (
        visits.groupBy("doc_id", "home", num_slices.alias("slices"))
        .agg(F.bool_or(is_replicated).alias("meets_all"))
        .select("doc_id", "home", "slices", F.explode(slice_ids).alias("slice"))
    )


def _compare(cells: DataFrame, texts: DataFrame, method: ChosenPathConfig) -> DataFrame:
    shingle_words = method.shingle_words
    threshold = method.similarity

    def find_edges(cell: pa.Table) -> pa.Table:
        shingle_sets = [
            hash_shingles(text.as_py(), shingle_words) for text in cell["text"]
        ]
        src, dst = cell["doc_id"].to_numpy()[
            np.array(find_spanning_edges(shingle_sets, threshold), np.int64)
            .reshape(-1, 2)
            .T
        ]
        return pa.table({"a": np.minimum(src, dst), "b": np.maximum(src, dst)})

    return (
        cells.join(texts, "doc_id")
        .groupBy("home", "slices", "slice")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )


def _expand_child_nodes(
    visits: DataFrame, texts: DataFrame, method: ChosenPathConfig, step: int
) -> DataFrame:
    shingle_words = method.shingle_words
    descent = TreeDescentStep(method.similarity, step)

    def compute_children(row: dict) -> tuple:
        shingles = hash_shingles(row["text"], shingle_words)
        return (descent.nodes_below(row["nodes"], shingles) if len(shingles) else None,)

    parents = (
        visits.groupBy("doc_id", "weight")
        .agg(F.collect_set("node").alias("nodes"))
        .join(texts, "doc_id")
    )
    children = add_computed_columns(
        parents, F.struct("nodes", "text"), "children array<bigint>", compute_children
    )
    return children.select("doc_id", "weight", F.explode("children").alias("node"))


def _label_components_by_min_id(edges: DataFrame) -> DataFrame:
    members = connected_components(edges).toDF("doc_id", "label")
    min_ids = members.groupBy("label").agg(F.min("doc_id").alias("component"))
    return materialize(
        lookup_join(members, min_ids, ["label"]).select("doc_id", "component")
    )
