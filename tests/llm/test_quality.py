import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from catalake.llm.frames import ensure_parallelism_native
from catalake.llm.quality import STATISTICS, flag_quality_outliers, add_text_statistics
from catalake.llm.robust import chi_square_quantile, fit_mcd
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    index_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_menu_text(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", " | ")


def test_statistics_match_hand_computed_values(spark):
    stats_df = add_text_statistics(
        documents(spark, ["a b c d é #1\n \nA b c d é\n \na b c d é #1"])
    )
    assert collect_sorted_rows(stats_df, *STATISTICS) == [(17, 19, 2, 1, 12, 3, 1, 4)]


def test_statistics_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "😀|\r\n", "\x0b", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    stats_df = add_text_statistics(
        documents(
            spark,
            [*texts, "x " * 5, "x " * 6, *(row[1] for row in make_edge_case_rows())],
        )
    )
    for text, *counts in stats_df.select("text", *STATISTICS[:5]).collect():
        assert tuple(counts) == brute_force(text)
    assert not re.search(
        "Python|Pandas", stats_df._jdf.queryExecution().executedPlan().toString()
    )


def test_repartitions_scan_only_when_few_partitions_have_rows(spark):
    parallelism = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(100 * parallelism, numPartitions=parallelism)
    assert ensure_parallelism_native(balanced_df) is balanced_df
    assert (
        ensure_parallelism_native(balanced_df.where("id < 100"))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == parallelism
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_mcd_recovers_group_parameters_despite_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.6, 0], [1.6, 1, 0], [0, 0, 0.25]])
    clean, contaminated = (
        rng.multivariate_normal(center, covariance, 4000)
        for center in ([0, 0, 0], [10, 5, -3])
    )
    contaminated[:800] += [6, -6, 0]
    table = pa.table(
        {
            "group": ["clean"] * 4000 + [None] * 4000,
            "vector": [*clean.tolist(), *contaminated.tolist()],
        }
    )
    fits = index_by_id(fit_mcd(spark.createDataFrame(table), [1e-3] * 3), "group")
    assert fits["clean"].center == pytest.approx([0, 0, 0], abs=0.15)
    assert np.linalg.inv(fits["clean"].precision) == pytest.approx(
        covariance, rel=0.15, abs=0.08
    )
    assert fits[None].center == pytest.approx([10, 5, -3], abs=0.15)
    assert np.linalg.inv(fits[None].precision)[0, 1] > 1.4


def test_outliers_are_flagged_relative_to_their_group(spark):
    rows = [
        (seed, generate_text(seed, 30 + 3 * seed), "aa", "news") for seed in range(100)
    ]
    rows += [(seed, make_menu_text(seed), "aa", "news") for seed in range(100, 120)]
    rows += [
        (120, generate_text(120, 80).upper(), "aa", "news"),
        (121, generate_text(121, 9), "aa", "news"),
    ]
    rows += [(seed, make_menu_text(seed), "aa", "tables") for seed in range(122, 150)]
    rejected_df = flag_quality_outliers(documents(spark, rows)).where("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id", "base_failed") == [
        (seed, seed == 121) for seed in range(100, 122)
    ]


def test_single_document_groups_are_scored_against_the_corpus(spark):
    rows = [
        (
            seed,
            make_menu_text(seed) if seed < 3 else generate_text(seed, 80),
            "aa",
            f"site{seed}",
        )
        for seed in range(30)
    ]
    assert collect_sorted_rows(
        flag_quality_outliers(documents(spark, rows)).where("NOT kept"), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_edge_case_rows_and_base_filter_thresholds(spark):
    def make_text_with_repeats(num_filler_words: int) -> str:
        return f"{generate_text(20, 5)} {generate_text(21, num_filler_words)} {generate_text(20, 5)}"

    boundary_rows = [
        (10, make_text_with_repeats(40), "x"),
        (11, make_text_with_repeats(39), "x"),
        (12, generate_text(12, 10), "y"),
    ]
    flagged_df = flag_quality_outliers(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows() + boundary_rows)
        )
    )
    assert collect_sorted_rows(flagged_df.where("kept"), "doc_id") == [
        (None,),
        (4,),
        (5,),
        (6,),
        (7,),
        (7,),
        (10,),
        (12,),
    ]
    assert collect_sorted_rows(
        flagged_df.where("base_failed"), "doc_id", "distance"
    ) == [(1, None), (2, None), (3, None), (11, None)]
    assert flag_quality_outliers(documents(spark, [])).count() == 0
