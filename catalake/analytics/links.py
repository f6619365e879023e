"""Relationships between and within the catalogues.

Repository and model inputs are current listings with one row per item, so each is counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.functions.lists import extract_prefixed_values, sorted_set
from catalake.gold.repos import is_meaningful_topic
from catalake.operators.combine import union_by_name
from catalake.operators.cooccurrence import find_frequent_pairs
from catalake.operators.dedupe import deduplicate_by_key
from catalake.silver.cleaning import UNKNOWN

CITATION_PREFIX = "paper:"


def publisher_footprint(
    current_repos: DataFrame, current_models: DataFrame
) -> DataFrame:
    """Aggregate totals per known account and classify it as publishing repositories, models or both."""
    items = union_by_name(
        [
            current_repos.select(F.col("owner_login").alias("account"), "stars"),
            current_models.select(F.col("author").alias("account"), "downloads"),
        ]
    )
    presence = (
        F.when(F.col("model_count") == 0, "repos_only")
        .when(F.col("repo_count") == 0, "models_only")
        .otherwise("both")
    )
    return (
        items.filter(F.col("account") != UNKNOWN)
        .groupBy("account")
        .agg(
            F.count("stars").alias("repo_count"),
            F.sum("stars").alias("total_stars"),
            F.count("downloads").alias("model_count"),
            F.sum("downloads").alias("total_downloads"),
        )
        .fillna(0)
        .withColumn("presence", presence)
    )


def compute_paper_adoption(current_models: DataFrame, papers: DataFrame) -> DataFrame:
    """Aggregate models by the paper numbers cited in their tags and left join each paper's latest version."""
    cited_paper_number = F.explode(
        extract_prefixed_values(F.col("tags"), CITATION_PREFIX)
    )
    citations = (
        current_models.select(cited_paper_number.alias("paper_number"), "downloads")
        .groupBy("paper_number")
        .agg(
            F.count("*").alias("model_count"),
            F.sum("downloads").alias("total_downloads"),
        )
    )
    paper_number = F.regexp_replace(
        F.substring_index("paper_id", "/", -1), r"v\d+\z", ""
    )
    latest_versions = deduplicate_by_key(
        papers.withColumn("paper_number", paper_number),
        ["paper_number"],
        [F.desc_nulls_last("updated_ts"), "paper_id"],
    )
    return citations.join(latest_versions, "paper_number", "left").select(
        "paper_number",
        "paper_id",
        "title",
        "primary_category",
        "model_count",
        "total_downloads",
    )


def build_topic_sets(current_repos: DataFrame) -> DataFrame:
    """Return the sorted, distinct meaningful topics per repository, excluding repositories with none."""
    topics = sorted_set(F.filter("topics", is_meaningful_topic))
    return current_repos.select("repo_id", topics.alias("topics")).filter(
        F.array_size("topics") > 0
    )


def find_topic_pairs(current_repos: DataFrame, min_repos: int = 2) -> DataFrame:
    """Find topics that co-occur in at least ``min_repos`` repositories; lift > 1 means more often than by chance."""
    pairs = find_frequent_pairs(build_topic_sets(current_repos), "topics", min_repos)
    return pairs.withColumnsRenamed({"item_a": "topic_a", "item_b": "topic_b"})
