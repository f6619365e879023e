"""Approximate aggregates using mergeable sketches, for when exact aggregation is too expensive.

Each task shuffles one bounded-size sketch per group instead of its distinct values.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.operators.combine import union_by_name
from catalake.silver.listings import high_quality

# 2^14 registers give a standard error of 0.8% and near-exact counts at low cardinality.
_HLL_PRECISION = 14
# The quantile rank error is at most 1 / accuracy of a group's row count.
_QUANTILE_ACCURACY = 2000
# Pre-merge sketches in this many buckets so that no single task receives a sketch from every partition.
_MERGE_FAN_IN = 256

DOWNLOAD_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def estimate_distinct_counts(
    repos: DataFrame, models: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct repositories, owners, models and authors per day and trailing window.

    The input is scanned once: each window (a week by default) is the union of its daily sketches.
    """
    daily_sketches = union_by_name(
        [
            _build_daily_sketches(
                repos, {"unique_repos": "repo_id", "unique_owners": "owner_login"}
            ),
            _build_daily_sketches(
                models, {"unique_models": "model_id", "unique_authors": "author"}
            ),
        ]
    )
    day_estimate = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(
            "metric", F.date_add("batch_date", F.col("days_later")).alias("batch_date")
        )
        .agg(
            F.max(day_estimate).alias("day_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_estimate"),
        )
        .filter(F.col("day_estimate").isNotNull())
    )


def estimate_download_percentiles(
    models: DataFrame, quantiles: Mapping[str, float] = DOWNLOAD_QUANTILES
) -> DataFrame:
    """Estimate download percentiles of the high-quality listings for each model task."""
    percentiles = F.percentile_approx(
        "downloads", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        high_quality(models)
        .groupBy("pipeline_tag")
        .agg(
            F.count("*").alias("model_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def find_frequent_tags(
    records: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find tags with at least ``min_share`` of all occurrences, without counting the long tail.

    The count error is at most ``tolerance`` times the total occurrences. Tags with a share below
    ``min_share - tolerance`` are never returned.
    """
    # A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total. Limiting it to half
    # the tolerance lets a midpoint threshold correctly classify every tag outside the tolerance band.
    num_counters = math.ceil(3.5 / (tolerance / 2))
    threshold = min_share - tolerance / 2
    max_tags = math.ceil(1 / (min_share - tolerance))

    occurrences = records.select(F.explode("tags").alias("tag")).filter(
        F.isnotnull("tag")
    )
    partial_sketches = occurrences.groupBy(
        (F.spark_partition_id() % _MERGE_FAN_IN).alias("share")
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("tag"), F.lit(num_counters)
        ).alias("sketch"),
        F.count("*").alias("occurrences"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail with nothing to merge.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        ).alias("sketch"),
        F.sum("occurrences").alias("total_occurrences"),
    )
    top_tags = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_tags)
    )
    tag_counts = merged_sketch.select(
        F.inline(top_tags).alias("tag", "estimated_count"), "total_occurrences"
    )
    return tag_counts.filter(
        F.col("estimated_count") >= threshold * F.col("total_occurrences")
    )


def _build_daily_sketches(listings: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    # Hash the values because the sketch ignores empty strings. Nulls must still be excluded.
    sketches = (
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_PRECISION
        ).alias(metric)
        for metric, column in metrics.items()
    )
    daily_sketches = high_quality(listings).groupBy("batch_date").agg(*sketches)
    return daily_sketches.unpivot("batch_date", list(metrics), "metric", "sketch")
