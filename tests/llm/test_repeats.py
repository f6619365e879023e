import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from catalake.llm.repeats import WINDOWS_PER_CHUNK, find_repeats, remove_repeats
from catalake.llm.suffix_sort import HASH_BASE, PrefixHashes, sort_suffixes
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + width]
        for data in encoded_texts
        for start in range(len(data) - width + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                repeat_mask[start : start + width] = True
        boundaries = np.flatnonzero(np.diff(np.r_[False, repeat_mask, False])).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                bytes(itertools.compress(data, ~repeat_mask)),
            )
        )
    return results


def assert_matches_brute_force(docs_df, width: int, **options) -> None:
    rows = find_repeats(docs_df, width, **options).collect()
    assert len(rows) == docs_df.count()
    actual = [
        (list(map(tuple, row.repeat_spans)), bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == brute_force_repeats([row.text for row in rows], width)


# With hash base 1, all anagrams collide, so correctness depends entirely on the verification step.
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 1), min_size=20, max_size=300),
    st.integers(1, 20),
    st.sampled_from([HASH_BASE, 1]),
)
@example([0] * 12 + [1, 1] + [0] * 9 + [1, 0, 0], 8, 1)
def test_suffixes_are_sorted_despite_hash_collisions(values, depth, base):
    data = np.array(values, np.uint8)
    starts = np.arange(len(data) - depth + 1)
    order, is_repeat = sort_suffixes(data, starts, starts % 2, depth, base)
    expected = sorted(
        (start % 2, values[start : start + depth], start) for start in starts.tolist()
    )
    assert order.tolist() == [entry[2] for entry in expected]
    assert is_repeat.tolist() == [
        False,
        *(a[:2] == b[:2] for a, b in itertools.pairwise(expected)),
    ]


def test_hash_collision_is_not_reported_as_a_repeat():
    thue_morse = np.array([bin(i).count("1") % 2 for i in range(2048)], np.uint8)
    data = np.concatenate([[9] * 8, thue_morse, [9] * 8, 1 - thue_morse]).astype(
        np.uint8
    )
    starts = np.array([0, 2056])
    assert len(set(PrefixHashes(data).of(starts, 2056))) == 1
    assert not sort_suffixes(data, starts, starts * 0, 2056)[1].any()


def test_repeats_are_at_least_200_bytes_and_never_cross_document_boundaries(spark):
    long_passage = generate_text(1, 99)[:200]
    short_passage = generate_text(2, 99)[:199]
    docs_df = documents(
        spark,
        [
            f"A{long_passage}B{short_passage}C",
            f"DD{long_passage}",
            f"E{short_passage}F",
            long_passage[:100],
            long_passage[100:],
        ],
    )
    actual = collect_sorted_rows(find_repeats(docs_df), "doc_id", "repeat_spans")
    assert actual == [(0, [(1, 201)]), (1, [(2, 202)]), (2, []), (3, []), (4, [])]


@pytest.mark.parametrize("width", [1, 12])
def test_matches_brute_force_on_random_text_with_many_repeats(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 300))) for _ in range(60)]
    assert_matches_brute_force(documents(spark, [*texts, "xyz"]), width)


def test_matches_brute_force_when_skewed_buckets_are_split(spark):
    passage = generate_text(1, 45)
    line = generate_text(2, 25)
    texts = [
        f"{generate_text(seed, 30)} {(passage, line)[seed % 2]} {generate_text(1000 + seed, 30)}"
        for seed in range(10, 200)
    ]
    # This pair's overlap extends past the frequent line and must be detected even though that line's bucket is split.
    overlapping_pair = [
        f"{marker}{line} {generate_text(3, 20)}{marker}" for marker in "XY"
    ]
    assert_matches_brute_force(
        documents(spark, [*texts, *overlapping_pair, *[generate_text(4, 50)] * 100]),
        200,
        share_bytes=2000,
    )


def test_finds_repeats_in_periodic_text_and_across_chunk_boundaries(spark):
    long_text = generate_text(1, 20_000)
    texts = [
        long_text,
        long_text[WINDOWS_PER_CHUNK - 100 : WINDOWS_PER_CHUNK + 100],
        "a" * 100_000,
        "b" * 200,
        "c" * 201,
        "xyz" * 68,
    ]
    assert_matches_brute_force(documents(spark, texts), 200)


def test_handles_edge_case_rows(spark):
    duplicate_id_rows = [
        (9, generate_text(9, 50)),
        (9, generate_text(10, 50) + generate_text(8, 40, "bb")),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows() + duplicate_id_rows)
        ),
        200,
    )
    assert find_repeats(documents(spark, [])).count() == 0


def test_remove_repeats_preserves_valid_utf8_and_all_columns(spark):
    passage = generate_text(1, 60)
    docs_df = with_conflicting_columns(
        documents(
            spark, [f"one {passage}é!", f"two-{passage}è?", f"\n{passage}\n", "", None]
        )
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (0, "one !"),
        (1, "two-?"),
        (3, ""),
        (4, None),
    ]
