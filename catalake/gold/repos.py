"""Gold tables for repositories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.functions.numbers import rounded_ratio, truncated_ratio
from catalake.operators.combine import lookup_join
from catalake.operators.ordering import with_ranking_stats
from catalake.operators.ranking import (
    histogram,
    top_n_with_rank,
    percent_rank,
    build_top_rank_table,
    build_rank_table,
    with_dense_rank,
)
from catalake.silver.listings import high_quality

# A fork signals stronger engagement than a star, and topics of one or two characters are mostly noise.
FORK_WEIGHT = 2
SHORT_TOPIC_LENGTH = 2


def engagement_score() -> Column:
    """Return stars plus weighted forks. A score that overflows bigint is invalid: it is null and ranks last."""
    return F.try_add("stars", F.try_multiply("forks", F.lit(FORK_WEIGHT)))


def is_meaningful_topic(topic: Column) -> Column:
    """Return whether a topic is longer than ``SHORT_TOPIC_LENGTH``, or null for a null topic."""
    return F.length(topic) > SHORT_TOPIC_LENGTH


def get_top_repos_by_engagement(repos: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` listings by engagement, ranked over all high-quality listings."""
    scored_df = high_quality(repos).withColumn("engagement_score", engagement_score())
    top_df = scored_df.orderBy(
        F.desc("engagement_score"), "full_name", "batch_date", "repo_id"
    ).limit(limit)
    counts_df = histogram(scored_df, "engagement_score")
    rank_table_df = build_top_rank_table(
        counts_df, "engagement_score", limit
    ).withColumn("total_rows", counts_df.agg(F.sum("ties")).scalar())
    ranks_df = rank_table_df.select(
        "engagement_score",
        F.col("dense_rank").alias("engagement_rank"),
        percent_rank().alias("engagement_percentile"),
    )
    return lookup_join(top_df, ranks_df, ["engagement_score"])


def top_repos(repos: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top listings by engagement, with the columns used by the dashboard."""
    return get_top_repos_by_engagement(repos, limit).select(
        "full_name",
        F.col("owner_login").alias("owner"),
        "language",
        "stars",
        "forks",
        "engagement_score",
        "topics_count",
        "license",
        "batch_date",
        "engagement_rank",
        "engagement_percentile",
    )


def engagement_ranks(repos: DataFrame) -> DataFrame:
    """Compute the engagement rank and percentile of every high-quality listing."""
    scored_df = high_quality(repos).select(
        "repo_id", "batch_date", engagement_score().alias("engagement_score")
    )
    rank_table_df = build_rank_table(
        histogram(scored_df, "engagement_score"), "engagement_score"
    )
    ranks_df = rank_table_df.select(
        "engagement_score",
        F.col("dense_rank").alias("engagement_rank"),
        percent_rank().alias("engagement_percentile"),
    )
    return lookup_join(scored_df, ranks_df, ["engagement_score"])


def language_stats(repos: DataFrame) -> DataFrame:
    """Aggregate listings and stars per language. ``share_pct`` and ``cumulative_share`` range from 0 to 1."""
    languages_df = (
        high_quality(repos)
        .groupBy("language")
        .agg(
            F.count("*").alias("repo_count"),
            F.max("stars").alias("max_stars"),
            F.sum("forks").alias("total_forks"),
            F.sum("stars").alias("total_stars"),
        )
    )
    repo_count = F.col("repo_count")
    total_listings = F.col("grand_total")
    return with_ranking_stats(languages_df, "repo_count", "language").select(
        "language",
        "repo_count",
        (F.col("total_stars") / repo_count).alias("avg_stars"),
        "max_stars",
        "total_forks",
        "total_stars",
        F.col("dense_rank").alias("language_rank"),
        (repo_count / total_listings).alias("share_pct"),
        rounded_ratio(F.col("running_total"), total_listings, 4).alias(
            "cumulative_share"
        ),
    )


def aggregate_topic_usage(repos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate usage count and total stars per meaningful topic over high-quality listings.

    Short and missing topics map to a null topic with a count of 0, so every ``by`` group has a row.
    """
    topic = F.col("topic")
    return (
        high_quality(repos)
        .select(*by, "stars", F.explode_outer("topics").alias("topic"))
        .withColumn("topic", F.when(is_meaningful_topic(topic), topic))
        .groupBy("topic", *by)
        .agg(F.count("topic").alias("repo_count"), F.sum("stars").alias("total_stars"))
    )


def topic_trends(repos: DataFrame) -> DataFrame:
    """Rank all meaningful topics by usage count."""
    avg_stars = truncated_ratio(F.col("total_stars"), F.col("repo_count"))
    topics_df = (
        aggregate_topic_usage(repos)
        .filter(F.isnotnull("topic"))
        .withColumn("avg_stars_per_repo", avg_stars)
    )
    return with_dense_rank(topics_df, "repo_count", "topic_rank")


def org_leaderboard(repos: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top organizations by total stars, excluding personal accounts."""
    organizations_df = (
        high_quality(repos)
        .filter(F.col("owner_type") == "Organization")
        .groupBy(F.col("owner_login").alias("organization"))
        .agg(
            F.count("*").alias("repo_count"),
            F.sum("stars").alias("total_stars"),
            F.sum("forks").alias("total_forks"),
            F.max("stars").alias("top_repo_stars"),
            rounded_ratio(F.sum("stars"), F.count("*")).alias("avg_stars"),
        )
    )
    return top_n_with_rank(
        organizations_df,
        "total_stars",
        [F.asc_nulls_last("organization")],
        limit,
        "org_rank",
    )
