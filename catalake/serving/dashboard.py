"""Dashboard queries.

Each query takes either a fact table or the gold table it is loaded from. Queries only select and sort
rows; ranks are never recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.operators.combine import union_by_name
from catalake.operators.dedupe import top_n_per_key
from catalake.silver.cleaning import UNKNOWN

ALL_TASKS = "All"

_MODEL_COLUMNS = (
    "model_id",
    "author",
    "pipeline_tag",
    "downloads",
    "likes",
    "rank_in_category",
    "global_rank",
)
_OVERALL_ORDER = ("global_rank", "model_id", "batch_date")
_TASK_ORDER = ("rank_in_category", "model_id", "batch_date")


def latest_kpis(kpis: DataFrame) -> DataFrame:
    """Return the most recent KPI row, or no rows if the input is empty."""
    return kpis.orderBy(F.desc("batch_date")).limit(1)


def best_repos(top_repos: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top repository listings by engagement rank."""
    top_df = top_repos.orderBy(
        "engagement_rank", "full_name", "batch_date", F.desc("stars")
    ).limit(limit)
    return top_df.select(
        "full_name",
        "owner",
        "language",
        "stars",
        "forks",
        "engagement_score",
        "engagement_rank",
        "topics_count",
    )


def language_mix(top_repos: DataFrame) -> DataFrame:
    """Aggregate the top repository listings by known language, most common first."""
    return (
        top_repos.filter(~F.col("language").isin("", UNKNOWN))
        .groupBy("language")
        .agg(F.count("*").alias("repo_count"), F.sum("stars").alias("total_stars"))
        .orderBy(F.desc("repo_count"), "language")
    )


def best_topics(topic_trends: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most used topics."""
    top_df = _top_n_by_rank(topic_trends, "topic_rank", "topic", limit)
    return top_df.select(
        "topic", "repo_count", "total_stars", "avg_stars_per_repo", "topic_rank"
    )


def best_organizations(org_leaderboard: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top-ranked organizations."""
    top_df = _top_n_by_rank(org_leaderboard, "org_rank", "organization", limit)
    return top_df.select(
        "organization", "repo_count", "total_stars", "total_forks", "org_rank"
    )


def best_models(
    top_models: DataFrame, task: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the most downloaded models, overall or for one task."""
    if task is None:
        sorted_df = top_models.orderBy(*_OVERALL_ORDER)
    else:
        sorted_df = top_models.filter(F.col("pipeline_tag") == task).orderBy(
            *_TASK_ORDER
        )
    return sorted_df.limit(limit).select(*_MODEL_COLUMNS)


def get_top_models_by_task(top_models: DataFrame, limit: int = 10) -> DataFrame:
    """Return the :func:`best_models` results for every task filter value in a single DataFrame."""
    overall = top_n_per_key(top_models, [], _OVERALL_ORDER, limit, "list_pos")
    by_task = top_n_per_key(
        top_models, ["pipeline_tag"], _TASK_ORDER, limit, "list_pos"
    )
    rankings = [
        overall.withColumn("task_filter", F.lit(ALL_TASKS)),
        by_task.withColumn("task_filter", F.col("pipeline_tag")),
    ]
    return union_by_name(rankings).select("task_filter", "list_pos", *_MODEL_COLUMNS)


def task_shares(task_summary: DataFrame) -> DataFrame:
    """Return each task's share of downloads, ordered by rank."""
    columns = (
        "pipeline_tag",
        "model_count",
        "total_downloads",
        "download_share_pct",
        "category_rank",
    )
    return task_summary.select(*columns).orderBy("category_rank", "pipeline_tag")


def best_model_authors(author_leaderboard: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top model authors by download rank."""
    top_df = _top_n_by_rank(author_leaderboard, "download_rank", "author", limit)
    return top_df.select(
        "author",
        "model_count",
        "total_downloads",
        "total_likes",
        "influence_score",
        "download_rank",
    )


def research_activity(category_trends: DataFrame) -> DataFrame:
    """Return one row per category and day, ordered by activity rank, without the date column."""
    return category_trends.orderBy(
        "activity_rank", "primary_category", "batch_date"
    ).select(
        "primary_category",
        "category_label",
        "paper_count",
        "avg_authors_per_paper",
        "cross_disciplinary_pct",
        "activity_rank",
    )


def best_paper_authors(prolific_authors: DataFrame, limit: int = 15) -> DataFrame:
    """Return the authors with the most papers."""
    top_df = _top_n_by_rank(prolific_authors, "author_rank", "author", limit)
    return top_df.select(
        "author", "paper_count", "category_breadth", "categories_str", "author_rank"
    )


def best_combinations(cross_disciplinary: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most frequent category combinations."""
    top_df = _top_n_by_rank(cross_disciplinary, "combo_rank", "category_combo", limit)
    return top_df.select("category_combo", "paper_count", "avg_authors", "combo_rank")


def _top_n_by_rank(
    df: DataFrame, rank_column: str, tiebreak_column: str, limit: int
) -> DataFrame:
    return df.orderBy(rank_column, F.asc_nulls_last(tiebreak_column)).limit(limit)


# Maps each dashboard panel to its fact table and query function.
PANELS = {
    "kpis": ("fact_executive_kpis", latest_kpis),
    "repos": ("fact_repo_trends", best_repos),
    "languages": ("fact_repo_trends", language_mix),
    "topics": ("fact_topic_trends", best_topics),
    "organizations": ("fact_org_leaderboard", best_organizations),
    "models": ("fact_model_metrics", best_models),
    "tasks": ("fact_task_summary", task_shares),
    "model_authors": ("fact_author_leaderboard", best_model_authors),
    "research": ("fact_research_trends", research_activity),
    "paper_authors": ("fact_author_metrics", best_paper_authors),
    "combinations": ("fact_cross_disciplinary", best_combinations),
}
