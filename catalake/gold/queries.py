"""Gold-layer queries that run on a directory of input tables, using a scratch lake."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.gold import jobs, kpis, models, papers, repos
from catalake.silver.jobs import load_daily_partitions, run_silver
from catalake.silver.listings import SILVER_TABLES, MODELS, PAPERS, REPOS
from catalake.sources.inputs import read_records
from catalake.sources.lake import Lake
from catalake.sources.scratch import create_scratch_dir


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 repository listings by engagement, with rank and percentile."""
    columns = (
        "full_name",
        "owner_login",
        "language",
        "stars",
        "forks",
        "topics_count",
        "license",
    )
    return _round_trip_gold(
        repos.top_repos(REPOS.shared_from_inputs(spark, data_dir, *columns)),
        "top_repos",
    )


def language_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count, stars, share and cumulative share per programming language."""
    return _round_trip_gold(
        repos.language_stats(REPOS.from_inputs(spark, data_dir)), "language_stats"
    )


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository topics ranked by usage count."""
    return _round_trip_gold(
        repos.topic_trends(REPOS.from_inputs(spark, data_dir)), "topic_trends"
    )


def org_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 organizations by total stars."""
    return _round_trip_gold(
        repos.org_leaderboard(REPOS.from_inputs(spark, data_dir)), "org_leaderboard"
    )


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings in each task's top five download ranks, with global rank and download quartile."""
    columns = (
        "author",
        "pipeline_tag",
        "downloads",
        "likes",
        "library_name",
        "tags_count",
    )
    return _round_trip_gold(
        models.top_models(MODELS.shared_from_inputs(spark, data_dir, *columns)),
        "top_models",
    )


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 model authors by total downloads, with an influence score."""
    return _round_trip_gold(
        models.author_leaderboard(MODELS.from_inputs(spark, data_dir)),
        "author_leaderboard",
    )


def task_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloads, rank and download share per model task."""
    return _round_trip_gold(
        models.task_summary(MODELS.from_inputs(spark, data_dir)), "task_summary"
    )


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper counts and author statistics per research category and day."""
    return _round_trip_gold(
        papers.category_trends(PAPERS.from_inputs(spark, data_dir)), "category_trends"
    )


def prolific_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 authors by paper count, with the categories they publish in."""
    return _round_trip_gold(
        papers.prolific_authors(PAPERS.from_inputs(spark, data_dir)), "prolific_authors"
    )


def cross_disciplinary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category combinations of cross-disciplinary papers."""
    return _round_trip_gold(
        papers.cross_disciplinary(PAPERS.from_inputs(spark, data_dir)),
        "cross_disciplinary",
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs across repositories, models and papers."""
    return _round_trip_gold(
        kpis.executive_kpis(*_load_all_listings(spark, data_dir)), "executive_kpis"
    )


def run_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, build all eleven gold tables from them and return a per-table report."""
    lake = Lake(create_scratch_dir(spark, "lake"))
    run_silver(spark, data_dir, lake.silver).raise_on_failure()
    return jobs.run_gold(spark, lake.silver, lake.gold).report


def repo_engagement_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global engagement rank and percentile of every high-quality repository listing."""
    return repos.engagement_ranks(
        REPOS.shared_from_inputs(spark, data_dir, "stars", "forks")
    )


def download_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download quartile, global rank and task rank of every high-quality model listing."""
    return models.download_quartiles(
        MODELS.shared_from_inputs(spark, data_dir, "pipeline_tag", "downloads")
    )


def author_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories each paper author publishes in."""
    return papers.author_categories(PAPERS.from_inputs(spark, data_dir))


def latest_batch_top_repos(
    spark: SparkSession, data_dir: str, day: Literal["latest"] | date = "latest"
) -> DataFrame:
    """Return one day's top 100 distinct repositories by engagement. Only that partition is built and read."""
    records_df = read_records(spark, data_dir, "repos")
    if day == "latest":
        day = (
            records_df.filter(REPOS.has_required()).agg(F.max("batch_date")).first()[0]
        )
    silver_dir = create_scratch_dir(spark, "silver")
    load_daily_partitions(
        records_df.filter(F.col("batch_date") == day),
        REPOS,
        silver_dir,
        [day] if day else [],
    )
    return repos.get_top_repos_by_engagement(REPOS.read(spark, silver_dir, day)).select(
        "repo_id",
        "batch_date",
        "full_name",
        "stars",
        "forks",
        "engagement_score",
        "engagement_rank",
        "engagement_percentile",
    )


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPI history, with one row per day."""
    gold_dir = create_scratch_dir(spark, "gold")
    jobs.update_kpi_history(
        kpis.daily_kpis(*_load_all_listings(spark, data_dir)), gold_dir
    )
    return jobs.kpi_history(spark, gold_dir).read()


def kpis_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs in long format, with one row per metric."""
    return kpis.unpivot_metrics(
        kpis.executive_kpis(*_load_all_listings(spark, data_dir))
    )


def _load_all_listings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        silver_table.from_inputs(spark, data_dir)
        for silver_table in SILVER_TABLES.values()
    ]


def _round_trip_gold(df: DataFrame, name: str) -> DataFrame:
    gold_dir = create_scratch_dir(df.sparkSession, "gold")
    jobs.write_gold(df, gold_dir, name)
    return jobs.read_gold(df.sparkSession, gold_dir, name, df.schema)
