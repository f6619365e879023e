"""Gold tables for research papers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.functions.lists import sorted_set
from catalake.functions.numbers import percentage, rounded_ratio, truncated_ratio
from catalake.functions.text import map_by_name
from catalake.operators.ranking import top_n_with_rank, with_dense_rank
from catalake.silver.listings import high_quality

# Display names for the research categories that are queried daily.
CATEGORY_LABELS = {
    "CS.AI": "Artificial Intelligence",
    "CS.LG": "Machine Learning",
    "CS.CL": "Computation & Language (NLP)",
    "CS.CV": "Computer Vision",
}


def category_trends(papers: DataFrame) -> DataFrame:
    """Aggregate paper and author counts per category and day, ranked by paper count across all days."""
    paper_count = F.count("*")
    cross_disciplinary_count = F.count_if("is_cross_disciplinary")
    activity_df = (
        high_quality(papers)
        .groupBy("primary_category", "batch_date")
        .agg(
            paper_count.alias("paper_count"),
            rounded_ratio(F.sum("author_count"), paper_count, 2).alias(
                "avg_authors_per_paper"
            ),
            F.max("author_count").alias("max_authors"),
            cross_disciplinary_count.alias("cross_disciplinary_count"),
            percentage(cross_disciplinary_count, paper_count, 1).alias(
                "cross_disciplinary_pct"
            ),
        )
    )
    category = F.col("primary_category")
    ranked_df = with_dense_rank(activity_df, "paper_count", "activity_rank")
    return ranked_df.withColumn(
        "category_label", map_by_name(category, CATEGORY_LABELS, category)
    )


def author_categories(papers: DataFrame) -> DataFrame:
    """Return each author's paper count and distinct primary categories.

    Map-side aggregation deduplicates the categories before the shuffle, so even a heavily skewed
    author name shuffles only one small row per task.
    """
    categories = F.sort_array(F.collect_set("primary_category"))
    return (
        high_quality(papers)
        .select(F.explode("authors").alias("author"), "primary_category")
        .filter(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count("*").alias("paper_count"),
            F.array_size(categories).cast("bigint").alias("category_breadth"),
            categories.alias("categories_published_in"),
            F.array_join(categories, ", ").alias("categories_str"),
        )
    )


def prolific_authors(
    papers: DataFrame, limit: int = 50, min_papers: int = 2
) -> DataFrame:
    """Return the top authors by paper count, among those with at least ``min_papers`` papers."""
    eligible_authors_df = author_categories(papers).filter(
        F.col("paper_count") >= min_papers
    )
    return top_n_with_rank(
        eligible_authors_df, "paper_count", ["author"], limit, "author_rank"
    ).select(
        "author",
        "paper_count",
        "category_breadth",
        "author_rank",
        "categories_published_in",
        "categories_str",
    )


def cross_disciplinary(papers: DataFrame) -> DataFrame:
    """Rank the category combinations of cross-disciplinary papers by paper count."""
    combinations_df = (
        high_quality(papers)
        .filter("is_cross_disciplinary")
        .groupBy(
            F.array_join(sorted_set(F.col("categories")), " + ").alias("category_combo")
        )
        .agg(
            F.count("*").alias("paper_count"),
            truncated_ratio(F.sum("author_count"), F.count("*")).alias("avg_authors"),
        )
    )
    return with_dense_rank(combinations_df, "paper_count", "combo_rank")
