"""Check that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from catalake.analytics import estimates, queries
from tests.comparing import get_expected_rows
from tests.samples import day

METRICS = {
    "unique_repos": ("silver_repos", "repo_id"),
    "unique_owners": ("silver_repos", "owner_login"),
    "unique_models": ("silver_models", "model_id"),
    "unique_authors": ("silver_models", "author"),
}


def get_high_quality_rows(table, data_dir):
    return [row for row in get_expected_rows(table, data_dir) if row["is_high_quality"]]


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_frequent_tags(actual, exact_counts):
    total = exact_counts.total()
    estimated_counts = {row.tag: row.estimated_count for row in actual}
    assert all(row.total_occurrences == total for row in actual)
    assert estimated_counts.keys() >= {
        tag for tag, count in exact_counts.items() if count >= 0.005 * total
    }
    for tag, estimate in estimated_counts.items():
        assert exact_counts[tag] >= 0.004 * total
        assert abs(estimate - exact_counts[tag]) <= 0.001 * total


def test_distinct_counts_per_day_and_trailing_week(spark, data_dir):
    distinct_values = defaultdict(set)
    for metric, (table, column) in METRICS.items():
        for row in get_high_quality_rows(table, data_dir):
            distinct_values[metric, row["batch_date"]] |= {row[column]} - {None}

    actual = queries.approx_distinct_kpis(spark, data_dir).collect()
    assert sorted((row.metric, row.batch_date) for row in actual) == sorted(
        distinct_values
    )
    for metric, end_date, day_estimate, week_estimate in actual:
        week_sets = [
            values
            for (name, batch_date), values in distinct_values.items()
            if name == metric and 0 <= (end_date - batch_date).days < 7
        ]
        assert_close(day_estimate, len(distinct_values[metric, end_date]))
        assert_close(week_estimate, len(set().union(*week_sets)))


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    item_id = F.col("id") % 150_000
    listings_df = spark.range(200_000).select(
        F.date_add(F.lit(day(1)), (F.col("id") / 100_000).cast("int")).alias(
            "batch_date"
        ),
        *(item_id.alias(column) for _, column in METRICS.values()),
        F.lit(True).alias("is_high_quality"),
    )
    for row in estimates.estimate_distinct_counts(listings_df, listings_df).collect():
        assert_close(row.day_estimate, 100_000)
        assert_close(
            row.week_estimate, 100_000 if row.batch_date == day(1) else 150_000
        )


def test_percentiles_are_input_values_within_rank_error_bounds(spark, data_dir):
    downloads_by_task = defaultdict(list)
    for row in get_high_quality_rows("silver_models", data_dir):
        downloads_by_task[row["pipeline_tag"]].append(row["downloads"])

    actual = queries.approx_download_percentiles(spark, data_dir).collect()
    assert {row.pipeline_tag: row.model_count for row in actual} == {
        task: len(values) for task, values in downloads_by_task.items()
    }
    for row in actual:
        sorted_downloads = sorted(downloads_by_task[row.pipeline_tag])
        for name, quantile in estimates.DOWNLOAD_QUANTILES.items():
            assert row[name] in sorted_downloads
            assert bisect_left(sorted_downloads, row[name]) <= (quantile + 0.005) * len(
                sorted_downloads
            )
            assert bisect_right(sorted_downloads, row[name]) >= (
                quantile - 0.005
            ) * len(sorted_downloads)


def test_frequent_tags(spark, data_dir):
    exact_counts = {
        row["tag"]: row["tag_count"]
        for row in get_expected_rows("tag_frequency", data_dir)
        if row["tag"] is not None
    }
    assert_frequent_tags(
        queries.approx_frequent_tags(spark, data_dir).collect(), Counter(exact_counts)
    )


def test_frequent_tags_at_thresholds_with_long_tail(spark):
    position = F.col("id") % 10_000
    tag = (
        F.when(position < 3000, "")
        .when(position < 3050, "just enough")
        .when(position < 3089, "too rare")
    )
    tags_df = spark.range(200_000).select(
        tag.otherwise(F.col("id").cast("string")).alias("tag")
    )
    actual = estimates.find_frequent_tags(
        tags_df.select(F.array("tag").alias("tags"))
    ).collect()
    assert_frequent_tags(actual, Counter(tags_df.toArrow()["tag"].to_pylist()))
