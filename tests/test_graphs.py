"""Check the graph operators and network analyses against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from catalake.analytics import queries
from catalake.operators import centrality, components
from catalake.operators.ancestry import trace_roots
from catalake.operators.cooccurrence import find_frequent_pairs
from tests.comparing import get_expected_rows, collect_sorted_rows
from tests.samples import frame


def reference_connected_components(groups):
    """Map each member to its connected component, the union of all groups reachable from it."""
    component_by_member = {}
    for group in groups:
        member_sets = sorted(
            (component_by_member.get(member, {member}) for member in group), key=len
        )
        for member_set in member_sets[:-1]:
            if member_set is not member_sets[-1]:
                member_sets[-1] |= member_set
                component_by_member |= dict.fromkeys(member_set, member_sets[-1])
        component_by_member |= {member: member_sets[-1] for member in group}
    return component_by_member


def reference_pagerank(groups, iterations=10, damping=0.85):
    degree = Counter(member for group in groups for member in group)
    scores = {member: 1 / len(degree) for member in degree}
    for _ in range(iterations):
        contributions = defaultdict(float)
        for group in groups:
            group_score = sum(scores[member] / degree[member] for member in group)
            for member in group:
                contributions[member] += group_score / len(group)
        scores = {
            member: (1 - damping) / len(degree) + damping * contributions[member]
            for member in degree
        }
    return degree, scores


def author_sets(data_dir):
    papers = get_expected_rows("silver_papers", data_dir)
    return [
        set(paper["authors"]) - {None} for paper in papers if paper["is_high_quality"]
    ]


@pytest.mark.parametrize("chunk", [components.EDGES_PER_CHUNK, 40])
def test_connected_components_of_long_path_star_and_small_subgraphs(
    spark, settings, monkeypatch, chunk
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", chunk)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = Random(2)
    edges = [
        *pairwise(range(150)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (-1, -1),
        (2**62, -2),
        (-2, 2**62),
    ]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(45)]
    rng.shuffle(edges)

    edges_df = frame(spark, {"a": "bigint", "b": "bigint"}, edges)
    actual = defaultdict(list)
    for node, component in components.connected_components(edges_df).collect():
        actual[component].append(node)
    expected = {
        tuple(sorted(nodes)) for nodes in reference_connected_components(edges).values()
    }
    assert {tuple(sorted(nodes)) for nodes in actual.values()} == expected


def test_pagerank_matches_reference_when_hot_key_is_sharded(spark, monkeypatch):
    monkeypatch.setattr(centrality, "GROUPS_PER_SHARD", 4)
    rng = Random(3)
    groups = [{"hot", *rng.sample("abcdefgh", 2)} for _ in range(30)] + [
        {"alone"},
        set("abxyz"),
    ]
    memberships = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    memberships_df = frame(spark, {"member": "string", "group": "bigint"}, memberships)

    actual = centrality.membership_pagerank(memberships_df, 6, 0.5).collect()
    degree, scores = reference_pagerank(groups, 6, 0.5)
    assert {row.member: row.groups for row in actual} == degree
    assert {row.member: row.score for row in actual} == pytest.approx(scores)


def test_trace_roots_handles_deep_chains_high_fan_out_and_cycles(spark):
    parents = {
        "root": None,
        "stray": "unlisted",
        "self": "self",
        "loop_a": "loop_b",
        "loop_b": "loop_a",
    }
    for start, length in (("root", 70), ("stray", 9), ("loop_a", 5)):
        chain = [start, *(f"{start}{i}" for i in range(length))]
        parents |= {child: parent for parent, child in pairwise(chain)}
    parents |= {f"child{i}": "root3" for i in range(50)}

    def find_root(node):
        path = [node]
        while parents.get(path[-1]) is not None:
            if parents[path[-1]] in path:
                return None, None, "cycle"
            path.append(parents[path[-1]])
        return (
            path[-1],
            len(path) - 1,
            "listed_root" if path[-1] in parents else "unlisted_root",
        )

    actual_df = trace_roots(
        frame(spark, {"node": "string", "parent": "string"}, parents.items())
    )
    expected = sorted(
        (node, parent, *find_root(node)) for node, parent in parents.items()
    )
    assert (
        collect_sorted_rows(actual_df, "node", "parent", "root", "depth", "status")
        == expected
    )


def test_trace_roots_when_every_node_has_a_parent(spark):
    edges_df = frame(
        spark,
        {"node": "string", "parent": "string"},
        [("a", "b"), ("b", "c"), ("c", "gone")],
    )
    actual = collect_sorted_rows(trace_roots(edges_df), "node", "root", "depth")
    assert actual == [("a", "gone", 3), ("b", "gone", 2), ("c", "gone", 1)]


def test_frequent_pairs_include_pairs_from_large_itemsets(spark):
    rng = Random(4)
    items = [f"t{i:03}" for i in range(150)]
    itemsets = [
        items,
        items[10:],
        ["lone"],
        *[["t001", "t002"]] * 5,
        *(sorted(rng.sample(items, 4)) for _ in range(40)),
    ]
    item_counts = Counter(item for itemset in itemsets for item in itemset)
    pair_counts = Counter(
        pair for itemset in itemsets for pair in combinations(itemset, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(itemsets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    itemsets_df = frame(
        spark, {"items": "array<string>"}, [(itemset,) for itemset in itemsets]
    )
    assert collect_sorted_rows(find_frequent_pairs(itemsets_df, "items", 2)) == sorted(
        expected
    )


def test_coauthor_groups(spark, data_dir):
    paper_authors = author_sets(data_dir)
    group_by_author = reference_connected_components(paper_authors)
    group_names = {
        id(group): min(group)
        for group in {id(group): group for group in group_by_author.values()}.values()
    }
    paper_counts = Counter(
        id(group_by_author[min(authors)]) for authors in paper_authors if authors
    )
    expected = [
        (author, group_names[id(group)], len(group), paper_counts[id(group)])
        for author, group in group_by_author.items()
    ]
    assert collect_sorted_rows(queries.coauthor_groups(spark, data_dir)) == sorted(
        expected
    )


def test_author_influence(spark, data_dir):
    degree, scores = reference_pagerank(author_sets(data_dir))
    actual = queries.author_influence(spark, data_dir).collect()
    assert sorted((row.author, row.paper_count) for row in actual) == sorted(
        degree.items()
    )
    assert {row.author: row.influence for row in actual} == pytest.approx(
        scores, rel=1e-9
    )
