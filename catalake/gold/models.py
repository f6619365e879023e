"""Gold tables for models. A model's task is its ``pipeline_tag``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.functions.numbers import percentage, rounded_ratio, truncated_ratio
from catalake.operators.combine import lookup_join
from catalake.operators.ordering import with_ranking_stats
from catalake.operators.ranking import (
    histogram,
    top_n_with_rank,
    ntile,
    build_top_rank_table,
    build_rank_table,
)
from catalake.silver.listings import high_quality
from catalake.sources.scratch import materialize


def top_models(models: DataFrame, ranks_per_task: int = 5) -> DataFrame:
    """Return the listings in each task's top download ranks, including ties.

    Global rank and quartile are computed over all high-quality listings.
    """
    listings_df = high_quality(models)
    counts_df = materialize(histogram(listings_df, "pipeline_tag", "downloads"))
    return _add_ranks_and_quartile(
        listings_df,
        counts_df,
        build_top_rank_table(
            counts_df, "downloads", ranks_per_task, by=["pipeline_tag"]
        ),
    ).select(
        "model_id",
        "author",
        "pipeline_tag",
        "downloads",
        "likes",
        "library_name",
        "tags_count",
        "batch_date",
        "rank_in_category",
        F.col("global_rank").cast("int"),
        "download_quartile",
    )


def download_quartiles(models: DataFrame) -> DataFrame:
    """Compute the download quartile, global rank and per-task rank of every high-quality listing."""
    listings_df = high_quality(models)
    counts_df = materialize(histogram(listings_df, "pipeline_tag", "downloads"))
    return _add_ranks_and_quartile(
        listings_df,
        counts_df,
        build_rank_table(counts_df, "downloads", by=["pipeline_tag"]),
    ).select(
        "model_id",
        "batch_date",
        "pipeline_tag",
        "downloads",
        "global_rank",
        "rank_in_category",
        "download_quartile",
    )


def author_leaderboard(models: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top authors by total downloads.

    The influence score is likes times log-scaled downloads, so that heavy automated downloads of a
    single model cannot outweigh user likes.
    """
    downloads = F.col("total_downloads")
    likes = F.col("total_likes")
    authors_df = aggregate_downloads(models, "author").select(
        "author",
        "model_count",
        downloads,
        likes,
        F.col("max_downloads").alias("top_model_downloads"),
        rounded_ratio(downloads, F.col("model_count")).alias("avg_downloads"),
        F.round(likes * F.log10(downloads + 1)).alias("influence_score"),
    )
    return top_n_with_rank(
        authors_df, "total_downloads", ["author"], limit, "download_rank"
    )


def task_summary(models: DataFrame) -> DataFrame:
    """Summarize downloads per task, with rank, share and the total of the preceding task in rank order."""
    downloads = F.col("total_downloads")
    return with_ranking_stats(
        aggregate_downloads(models, "pipeline_tag"), "total_downloads", "pipeline_tag"
    ).select(
        "pipeline_tag",
        "model_count",
        "total_downloads",
        "total_likes",
        truncated_ratio(downloads, F.col("model_count")).alias("avg_downloads"),
        "max_downloads",
        F.col("dense_rank").alias("category_rank"),
        F.col("previous_value").alias("prev_category_downloads"),
        percentage(downloads, F.col("grand_total"), 2).alias("download_share_pct"),
    )


def aggregate_downloads(models: DataFrame, group_col: str) -> DataFrame:
    """Aggregate the count, downloads and likes of high-quality listings by ``group_col``."""
    return (
        high_quality(models)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("model_count"),
            F.sum("downloads").alias("total_downloads"),
            F.sum("likes").alias("total_likes"),
            F.max("downloads").alias("max_downloads"),
        )
    )


def _add_ranks_and_quartile(
    listings_df: DataFrame, task_counts_df: DataFrame, task_rank_table_df: DataFrame
) -> DataFrame:
    """Keep the listings that match ``task_rank_table_df`` and add their task rank, global rank and quartile.

    The task and global rank tables are joined first, so the listings only need one join.
    """
    task_ranks_df = task_rank_table_df.select(
        "pipeline_tag", "downloads", F.col("dense_rank").alias("rank_in_category")
    )
    global_counts_df = task_counts_df.groupBy("downloads").agg(
        F.sum("ties").alias("ties")
    )
    rank_lookup_df = materialize(
        lookup_join(
            task_ranks_df,
            build_rank_table(global_counts_df, "downloads"),
            ["downloads"],
        )
    )
    quartile = ntile(
        listings_df, rank_lookup_df, "downloads", ["model_id", "batch_date"], 4
    )
    ranked_df = lookup_join(listings_df, rank_lookup_df, ["pipeline_tag", "downloads"])
    return ranked_df.withColumns(
        {"global_rank": F.col("dense_rank"), "download_quartile": quartile}
    )
