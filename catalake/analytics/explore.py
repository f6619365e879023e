"""Exploratory analysis of raw records, with no prior cleaning or deduplication.

The results show data quality issues the silver jobs must handle, such as inconsistent language spellings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.functions.lists import list_length
from catalake.functions.numbers import WIDE_INTEGER, truncated_ratio
from catalake.functions.times import parse_instant, utc_date
from catalake.gold.repos import engagement_score
from catalake.operators.combine import lookup_join
from catalake.operators.dedupe import deduplicate_by_key
from catalake.operators.ranking import histogram, build_top_rank_table

# Minimum star counts for the large and medium size categories.
LARGE_REPO_STARS = 10_000
MEDIUM_REPO_STARS = 1_000


def get_top_starred_repos(repos: DataFrame, limit: int = 10) -> DataFrame:
    """Return the repository records with the most stars."""
    return (
        repos.orderBy(F.desc_nulls_last("stars"), "record_id")
        .limit(limit)
        .select(
            "batch_date",
            "repo_id",
            "name",
            "full_name",
            "stars",
            "forks",
            "language",
            F.col("owner_login").alias("owner"),
            "owner_type",
            "topics",
            "created_at",
            "is_fork",
            "license",
        )
    )


def fork_counts(repos: DataFrame) -> DataFrame:
    """Count original and forked repository records. A null ``is_fork`` counts as a fork."""
    total = F.count("*")
    originals = F.count_if(~F.col("is_fork"))
    return repos.agg(
        total.alias("total_repos"),
        originals.alias("original_repos"),
        (total - originals).alias("forked_repos"),
    )


def add_size_categories(repos: DataFrame) -> DataFrame:
    """Return each repository record with its engagement score and a size category based on stars."""
    stars = F.col("stars")
    size = (
        F.when(stars >= LARGE_REPO_STARS, "large")
        .when(stars >= MEDIUM_REPO_STARS, "medium")
        .otherwise("small")
    )
    return repos.select(
        "record_id",
        "batch_date",
        "full_name",
        "stars",
        "forks",
        engagement_score().alias("engagement_score"),
        size.alias("size_category"),
    )


def aggregate_by_raw_language(repos: DataFrame) -> DataFrame:
    """Aggregate record counts and stars by raw language value."""
    return (
        repos.filter(F.col("language").isNotNull())
        .groupBy("language")
        .agg(
            F.count("*").alias("repo_count"),
            truncated_ratio(
                F.sum(F.col("stars").cast(WIDE_INTEGER)), F.count("stars")
            ).alias("avg_stars"),
            F.max("stars").alias("max_stars"),
        )
    )


def deduplicate_models(models: DataFrame) -> DataFrame:
    """Deduplicate by model ID, keeping the first ingested record intact."""
    return deduplicate_by_key(models, ["model_id"], ["record_id"]).select(
        "model_id",
        "record_id",
        "batch_date",
        "author",
        "model_name",
        "pipeline_tag",
        "downloads",
        "likes",
        "tags",
        "library_name",
        "created_at",
    )


def get_top_models_by_task(models: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most downloaded records per task. Ties share a rank and leave a gap after it."""
    ranks = build_top_rank_table(
        histogram(models, "pipeline_tag", "downloads"),
        "downloads",
        top_n,
        by=["pipeline_tag"],
    )
    top_ranks = ranks.filter(F.col("rows_above") < top_n).select(
        "pipeline_tag",
        "downloads",
        (F.col("rows_above") + 1).cast("int").alias("download_rank"),
    )
    return lookup_join(models, top_ranks, ["pipeline_tag", "downloads"]).select(
        "pipeline_tag", "download_rank", "model_id", "batch_date", "downloads", "likes"
    )


def count_array_elements(
    records: DataFrame, array_col: str, element_col: str, count_col: str
) -> DataFrame:
    """Count the occurrences of each element in ``array_col``, including null elements."""
    return (
        records.select(F.explode(array_col).alias(element_col))
        .groupBy(element_col)
        .agg(F.count("*").alias(count_col))
    )


def model_authors(models: DataFrame) -> DataFrame:
    """Aggregate record counts, downloads and likes by raw author value."""
    return models.groupBy("author").agg(
        F.count("*").alias("model_count"),
        F.sum("downloads").alias("total_downloads"),
        F.sum("likes").alias("total_likes"),
    )


def aggregate_papers_by_category(papers: DataFrame) -> DataFrame:
    """Compute the record count and average author count for each raw category value."""
    return papers.groupBy("primary_category").agg(
        F.count("*").alias("paper_count"),
        F.avg(list_length(F.col("authors"))).alias("avg_authors"),
    )


def count_papers_by_month(papers: DataFrame) -> DataFrame:
    """Count records with a parseable publication timestamp by UTC month and category."""
    month = F.trunc(utc_date(parse_instant(F.col("published"))), "month")
    return (
        papers.select(month.alias("month"), "primary_category")
        .groupBy("month", "primary_category")
        .agg(F.count("month").alias("paper_count"))
        .filter(F.col("paper_count") > 0)
        .select(
            F.year("month").alias("pub_year"),
            F.month("month").alias("pub_month"),
            "primary_category",
            "paper_count",
        )
    )
