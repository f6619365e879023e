from collections import Counter, defaultdict

import numpy as np
import pytest

from catalake.llm import near_duplicates
from catalake.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from catalake.llm.shingles import (
    TreeDescentStep,
    hash_shingles,
    find_spanning_edges,
    compute_num_trees,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets, inverted_index, component_ids = (
        [],
        defaultdict(list),
        list(range(len(texts))),
    )
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        for other_id, overlap in Counter(
            other_id
            for shingle in shingle_sets[-1]
            for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingle_sets[-1]) + len(shingle_sets[other_id]) - overlap
            ):
                low, high = sorted((component_ids[doc_id], component_ids[other_id]))
                component_ids = (
                    [low if label == high else label for label in component_ids]
                    if low < high
                    else component_ids
                )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def assert_matches_brute_force(spark, texts: list, config: ChosenPathConfig) -> None:
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts), config)
    ) == brute_force_duplicate_groups(texts, config.shingle_words)


def test_handles_threshold_transitivity_case_and_short_texts(spark):
    words = [f"w{i}" for i in range(40)]
    text_8, text_10, text_12, text_16 = (
        " ".join(words[: num_shingles + 3]) for num_shingles in (8, 10, 12, 16)
    )
    texts = [text_12, text_10, text_8, text_16, "Two WORDS", "two\t\nwords ", "É", "é"]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(
            documents(spark, texts), ChosenPathConfig(shingle_words=4)
        )
    )
    assert [row[1:3] for row in actual] == [
        (12, 0),
        (10, 0),
        (8, 0),
        (16, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 7),
    ]


def test_matches_brute_force_above_and_below_threshold(spark):
    texts = [
        replace_random_words(generate_text(seed, 150), 10 * seed + num_edits, num_edits)
        for seed in range(30)
        for num_edits in range(7)
    ]
    assert_matches_brute_force(spark, texts, ChosenPathConfig())


def test_matches_brute_force_when_nodes_exceed_leaf_size(spark):
    base_text = generate_text(1, 120)
    prefix = generate_text(2, 40)
    cluster_texts = [replace_random_words(base_text, seed, 1) for seed in range(150)]
    borderline_texts = [
        replace_random_words(base_text, seed, 3) for seed in range(200, 215)
    ]
    prefixed_texts = [f"{prefix} {generate_text(seed, 12)}" for seed in range(300, 400)]
    prefixed_variants = [f"{text} more" for text in prefixed_texts[:10]]
    assert_matches_brute_force(
        spark,
        [
            *borderline_texts,
            *cluster_texts,
            *prefixed_texts,
            *prefixed_variants,
            *[generate_text(3, 30)] * 100,
        ],
        ChosenPathConfig(leaf_size=12),
    )


def test_large_cluster_has_bounded_comparison_cost_per_document(spark, monkeypatch):
    original_compare = near_duplicates._compare
    cell_counts = []

    def count_and_compare(cells_df, *args):
        cell_counts.append(cells_df.count())
        return original_compare(cells_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", count_and_compare)
    docs = documents(
        spark,
        [replace_random_words(generate_text(1, 200), seed, 1) for seed in range(2000)],
    )
    assert (
        find_near_duplicate_groups(docs, ChosenPathConfig(leaf_size=50))
        .filter("kept")
        .count()
        == 1
    )
    assert sum(cell_counts) < 10 * 2000


@pytest.mark.parametrize("steps", [1, 3])
def test_pairs_at_threshold_meet_target_recall(steps):
    rng = np.random.default_rng(0)
    roots = list(range(compute_num_trees(0.8, 0.9)))
    descent_steps = [TreeDescentStep(0.8, step) for step in range(steps)]
    num_collisions = 0
    for _ in range(400):
        shingles = rng.integers(2**64, size=100, dtype=np.uint64)
        nodes_a = roots
        nodes_b = roots
        for descent in descent_steps:
            nodes_a = descent.nodes_below(nodes_a, shingles[:90])
            nodes_b = descent.nodes_below(nodes_b, shingles[10:])
        num_collisions += bool(set(nodes_a) & set(nodes_b))
    assert num_collisions >= 0.9 * 400


def test_compares_shingle_sets_across_tiles():
    shingle_sets = [
        hash_shingles(generate_text(seed % 700, 20).encode(), 5) for seed in range(1100)
    ]
    assert sorted(find_spanning_edges(shingle_sets, 0.8)) == [
        (seed, seed + 700) for seed in range(400)
    ]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *((doc_id, doc_id, True) for doc_id in range(1, 6)),
        (6, 5, False),
        (7, 7, True),
        (7, 7, True),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (7,),
    ]
    assert drop_near_duplicates(documents(spark, [])).count() == 0
