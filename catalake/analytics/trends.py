"""Trend analysis over the daily silver snapshots.

Silver has at most one row per item and day, so windows over an item's history or over the batch dates
are bounded by the number of days, regardless of an item's popularity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalake.gold.repos import aggregate_topic_usage
from catalake.operators.dedupe import top_n_per_key
from catalake.operators.ordering import unbounded_frame
from catalake.operators.ranking import with_dense_rank
from catalake.silver.listings import high_quality

# The model tasks that are searched every day.
TASKS = (
    "text-generation",
    "text-classification",
    "token-classification",
    "question-answering",
    "translation",
    "summarization",
    "image-classification",
    "object-detection",
    "automatic-speech-recognition",
    "text-to-image",
)

TRACKED_ATTRIBUTES = ("full_name", "owner", "language", "license")


def pivot_daily_downloads_by_task(
    models: DataFrame, tasks: Sequence[str] = TASKS
) -> DataFrame:
    """Pivot downloads to one row per day, with one column per task and one for all other tasks.

    Conditional aggregation needs a single shuffle, whereas ``pivot`` needs two.
    """
    task = F.col("pipeline_tag")
    conditions = {name.replace("-", "_"): task == name for name in tasks} | {
        "other_tasks": ~task.isin(*tasks)
    }
    sums = (
        F.sum(F.when(condition, F.col("downloads"))).alias(name)
        for name, condition in conditions.items()
    )
    return high_quality(models).groupBy("batch_date").agg(*sums)


def compute_download_growth(models: DataFrame) -> DataFrame:
    """Compute download growth since each model's previous listing, regardless of the gap between them."""
    model_window = Window.partitionBy("model_id").orderBy("batch_date")
    prev_downloads = F.lag("downloads").over(model_window)
    return high_quality(models).select(
        "model_id",
        "batch_date",
        "downloads",
        F.lag("batch_date").over(model_window).alias("prev_date"),
        prev_downloads.alias("prev_downloads"),
        F.try_divide(F.col("downloads") - prev_downloads, prev_downloads).alias(
            "growth_rate"
        ),
    )


def daily_topic_trends(repos: DataFrame) -> DataFrame:
    """Compute each topic's daily usage, rank and change in usage since the previous batch."""
    ranked = with_dense_rank(
        aggregate_topic_usage(repos, ["batch_date"]),
        "repo_count",
        "topic_rank",
        by=["batch_date"],
    )
    batches = ranked.select("batch_date").distinct()
    date_lookup = batches.withColumn(
        "prev_date", F.lag("batch_date").over(Window.orderBy("batch_date"))
    )

    topic_window = Window.partitionBy("topic").orderBy("batch_date")
    in_prev_batch = F.lag("batch_date").over(topic_window) == F.col("prev_date")
    prev_count = F.when(in_prev_batch, F.lag("repo_count").over(topic_window)).when(
        F.col("prev_date").isNotNull(), 0
    )
    topics = ranked.filter(F.isnotnull("topic"))
    return topics.join(F.broadcast(date_lookup), "batch_date").select(
        "topic",
        "batch_date",
        "repo_count",
        "total_stars",
        "topic_rank",
        (F.col("repo_count") - prev_count).alias("count_change"),
    )


def trending_repos(repos: DataFrame, days: int = 7, limit: int = 20) -> DataFrame:
    """Return each day's top repositories by stars gained per day since the last listing at least ``days`` days old."""
    baseline_window = (
        Window.partitionBy("repo_id")
        .orderBy(F.unix_date("batch_date"))
        .rangeBetween(Window.unboundedPreceding, -days)
    )
    star_growth = (
        high_quality(repos)
        .select(
            "batch_date",
            "repo_id",
            "full_name",
            "stars",
            F.last("batch_date").over(baseline_window).alias("base_date"),
            F.last("stars").over(baseline_window).alias("base_stars"),
        )
        .filter(F.col("base_date").isNotNull())
        .withColumn(
            "stars_per_day",
            (F.col("stars") - F.col("base_stars"))
            / F.datediff("batch_date", "base_date"),
        )
    )
    return top_n_per_key(
        star_growth,
        ["batch_date"],
        [F.desc("stars_per_day"), "repo_id"],
        limit,
        "trend_pos",
    )


def build_attribute_history(repos: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each repository's name, owner, language and license.

    A version is valid from its first listing (inclusive) to the next version's first listing (exclusive).
    All steps use the same window, so only one shuffle and one sort are needed.
    """
    repo_window = Window.partitionBy("repo_id").orderBy("batch_date")
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    version_starts = (
        repos.withColumnRenamed("owner_login", "owner")
        .withColumns(
            {
                "changed": ~attributes.eqNullSafe(F.lag(attributes).over(repo_window)),
                "listing_no": F.row_number().over(repo_window),
                "listings": F.count("*").over(unbounded_frame(repo_window)),
            }
        )
        .filter("changed")
    )
    next_start = F.coalesce(
        F.lead("listing_no").over(repo_window), F.col("listings") + 1
    )
    return version_starts.select(
        "repo_id",
        F.row_number().over(repo_window).alias("version_no"),
        *TRACKED_ATTRIBUTES,
        F.col("batch_date").alias("valid_from"),
        F.lead("batch_date").over(repo_window).alias("valid_to"),
        (next_start - F.col("listing_no")).alias("listed_days"),
    )


def compute_batch_changes(repos: DataFrame) -> DataFrame:
    """Count new, returning, retained and dropped repositories relative to the previous batch.

    To avoid joining snapshots, each day's repositories are grouped into cohorts by last-seen date.
    Only the most recent cohort can have been retained from the previous batch.
    """
    repo_window = Window.partitionBy("repo_id").orderBy("batch_date")
    cohorts = (
        repos.select(
            "batch_date",
            F.lag("batch_date").over(repo_window).alias("last_seen"),
            (F.col("stars") - F.lag("stars").over(repo_window)).alias("gain"),
        )
        .groupBy("batch_date", "last_seen")
        .agg(F.count("*").alias("repos"), F.sum("gain").alias("gain"))
    )
    daily_totals = cohorts.groupBy("batch_date").agg(
        F.sum("repos").alias("listed"),
        F.sum(F.when(F.col("last_seen").isNull(), F.col("repos")).otherwise(0)).alias(
            "new_repos"
        ),
        F.max(F.struct("last_seen", "repos", "gain")).alias("recent"),
    )

    batch_window = Window.orderBy("batch_date")
    prev_date = F.lag("batch_date").over(batch_window)
    in_prev_batch = F.col("recent.last_seen") == prev_date
    retained_count = F.when(in_prev_batch, F.col("recent.repos")).otherwise(0)
    return daily_totals.select(
        "batch_date",
        prev_date.alias("prev_date"),
        "new_repos",
        (F.col("listed") - F.col("new_repos") - retained_count).alias("returned_repos"),
        retained_count.alias("kept_repos"),
        (F.lag("listed", default=0).over(batch_window) - retained_count).alias(
            "dropped_repos"
        ),
        F.when(in_prev_batch, F.col("recent.gain")).otherwise(0).alias("star_change"),
    )
