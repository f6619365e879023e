"""Check distributed ranking against Spark's single-task window functions, including on data with many ties."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from catalake.operators import ordering, ranking
from catalake.operators.combine import lookup_join, union_by_name
from catalake.operators.dedupe import top_n_per_key, deduplicate_by_key
from tests.comparing import collect_sorted_rows
from tests.samples import frame

COLUMNS = {"name": "string", "team": "string", "score": "bigint"}


def score_desc_window(*partition_cols):
    return Window.partitionBy(*partition_cols).orderBy(F.desc("score"))


@pytest.fixture(scope="module")
def scores(spark):
    """Return scores where a third of the rows tie and the largest values are too close to distinguish as doubles."""
    rng = Random(1)
    values = (
        [7] * 100
        + [rng.randint(-50, 50) for _ in range(190)]
        + [2**55 + offset for offset in range(11)]
    )
    rng.shuffle(values)
    rows = [
        (f"n{i}", rng.choice(["a", "a", "b", None]), score)
        for i, score in enumerate(values)
    ]
    return frame(spark, COLUMNS, rows)


@pytest.fixture(params=["one window", "many ranges"])
def window_limit(request, monkeypatch):
    if request.param == "many ranges":
        monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 16)


def test_rank_table_matches_dense_rank_and_percent_rank(scores):
    ranks_df = ranking.build_rank_table(ranking.histogram(scores, "score"), "score")
    actual_df = lookup_join(scores, ranks_df, ["score"]).select(
        "name", "dense_rank", ranking.percent_rank()
    )
    asc_window = Window.orderBy("score")
    expected_df = scores.select(
        "name",
        F.dense_rank().over(score_desc_window()),
        F.percent_rank().over(asc_window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_rank_table_ranks_within_groups_with_nulls_last(spark, scores):
    df = union_by_name(
        [
            scores,
            frame(spark, COLUMNS, [("unscored", "a", None), ("lowest", "a", -(2**63))]),
        ]
    )
    ranks_df = ranking.build_rank_table(
        ranking.histogram(df, "team", "score"), "score", by=["team"]
    )
    actual_df = lookup_join(df, ranks_df, ["team", "score"]).select(
        "name", "dense_rank", F.col("rows_above") + 1
    )
    team_window = score_desc_window("team")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.select("name", F.dense_rank().over(team_window), F.rank().over(team_window))
    )


def test_top_rank_table_matches_top_of_full_rank_table(scores):
    counts_df = ranking.histogram(scores, "team", "score")
    top_ranks_df = ranking.build_top_rank_table(counts_df, "score", 3, by=["team"])
    all_ranks_df = ranking.build_rank_table(counts_df, "score", by=["team"])
    assert collect_sorted_rows(top_ranks_df) == collect_sorted_rows(
        all_ranks_df.filter("dense_rank <= 3"), *top_ranks_df.columns
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_with_dense_rank_matches_window_function(scores, window_limit, by):
    expected_df = scores.withColumn(
        "place", F.dense_rank().over(score_desc_window(*by))
    )
    assert collect_sorted_rows(
        ranking.with_dense_rank(scores, "score", "place", by)
    ) == collect_sorted_rows(expected_df)


def test_ranking_stats_are_correct_across_range_partitions(scores, window_limit):
    window = Window.orderBy(F.desc("score"), "name")
    expected_df = scores.select(
        "name",
        F.dense_rank().over(score_desc_window()),
        F.lag("score").over(window),
        F.sum("score").over(window),
        F.sum("score").over(ordering.unbounded_frame(window)),
    )
    actual_df = ordering.with_ranking_stats(scores, "score", "name")
    assert collect_sorted_rows(
        actual_df,
        "name",
        "dense_rank",
        "previous_value",
        "running_total",
        "grand_total",
    ) == collect_sorted_rows(expected_df)


def test_top_n_with_rank_breaks_ties_by_name(spark):
    df = frame(
        spark,
        COLUMNS,
        [("d", "a", 9), ("c", "a", 5), ("b", "a", 5), ("a", "a", 5), ("e", "a", 1)],
    )
    actual_df = ranking.top_n_with_rank(df, "score", ["name"], 3, "place")
    assert collect_sorted_rows(actual_df, "name", "place") == [
        ("a", 2),
        ("b", 2),
        ("d", 1),
    ]


def assert_matches_ntile(df, tiles):
    ranks_df = ranking.build_rank_table(ranking.histogram(df, "score"), "score")
    actual_df = lookup_join(df, ranks_df, ["score"]).select(
        "name", ranking.ntile(df, ranks_df, "score", ["name"], tiles)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.select("name", F.ntile(tiles).over(Window.orderBy("score", "name")))
    )


@pytest.mark.parametrize("tiles", [4, 7])
def test_ntile_splits_skewed_value_across_buckets(scores, window_limit, tiles):
    assert_matches_ntile(scores, tiles)


@pytest.mark.parametrize("values", [[], [5], [5, 5, 5], [1, 2, 3, 4, 5, 6], [5] * 9])
def test_ntile_handles_small_inputs(spark, values):
    assert_matches_ntile(
        frame(
            spark, COLUMNS, [(f"n{i}", "a", value) for i, value in enumerate(values)]
        ),
        4,
    )


def test_deduplication_keeps_entire_top_row_and_groups_null_keys(spark):
    df = frame(
        spark,
        COLUMNS,
        [
            ("x", "a", 1),
            (None, "a", 2),
            (None, "a", 2),
            ("y", None, 3),
            ("z", None, None),
        ],
    )
    assert collect_sorted_rows(deduplicate_by_key(df, ["team"], [F.desc("score")])) == [
        (None, "a", 2),
        ("y", None, 3),
    ]
    assert collect_sorted_rows(
        top_n_per_key(df, ["team"], ["score"], 2, "place"), "team", "place", "score"
    ) == [
        (None, 1, None),
        (None, 2, 3),
        ("a", 1, 1),
        ("a", 2, 2),
    ]
