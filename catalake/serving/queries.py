"""Serving-layer queries, computed in a scratch lake from a directory of input tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.gold import queries as gold
from catalake.gold.jobs import read_gold, run_gold
from catalake.operators.combine import union_by_name
from catalake.outcomes import run_concurrently
from catalake.serving import audit, dashboard, health, jobs
from catalake.serving.dimensions import (
    DIMENSIONS,
    MODEL_DIMENSION,
    REPOSITORY_DIMENSION,
    Dimension,
)
from catalake.serving.rules import count_violations, refused_values
from catalake.serving.schema import SERVING_TABLES, ServingTable
from catalake.silver.jobs import run_silver
from catalake.sources.bulk import export_csv, read_csv_export
from catalake.sources.inputs import read_records
from catalake.sources.lake import Lake
from catalake.sources.scratch import create_scratch_dir


def load_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, load the ten fact tables and report the status of each."""
    lake = _build_gold_lake(spark, data_dir)
    return jobs.load_facts(spark, lake.gold, lake.serving).report


def setup_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema, run the initial load, and profile every stored column."""
    lake = _build_gold_lake(spark, data_dir)
    jobs.create_tables(spark, lake.serving).raise_on_failure()
    jobs.load_dimensions(spark, lake.silver, lake.serving).raise_on_failure()
    jobs.load_facts(spark, lake.gold, lake.serving)
    return audit.profile_columns(spark, lake.serving)


def serving_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate each width, required and unique constraint of the star schema."""
    return _run_serving_check(spark, data_dir, count_violations)


def serving_refused_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that would fail a load by violating a width or required constraint."""
    return _run_serving_check(spark, data_dir, refused_values)


def serving_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every author's categories as CSV for a bulk load, and read the exported rows back."""
    path = f"{create_scratch_dir(spark, 'export')}/author_categories"
    return read_csv_export(
        spark, path, export_csv(gold.author_categories(spark, data_dir), path)
    )


def dim_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository dimension after an initial historical load and an upsert of the latest batch."""
    return _load_and_read_dimension(spark, data_dir, REPOSITORY_DIMENSION)


def dim_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model dimension after an initial historical load and an upsert of the latest batch."""
    return _load_and_read_dimension(spark, data_dir, MODEL_DIMENSION)


def health_check(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 3, 18)
) -> DataFrame:
    """Set up and load the serving layer, then check its tables, freshness and row counts."""
    lake = _build_gold_lake(spark, data_dir)
    jobs.create_tables(spark, lake.serving)
    jobs.load_facts(spark, lake.gold, lake.serving)
    return health.check_health(spark, lake.serving, as_of).report


def serve_latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for the latest batch date."""
    return dashboard.latest_kpis(gold.daily_kpis(spark, data_dir))


def serve_top_repos(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top-ranked repository listings."""
    return dashboard.best_repos(gold.top_repos(spark, data_dir), limit)


def serve_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language distribution of the top 100 repository listings."""
    return dashboard.language_mix(gold.top_repos(spark, data_dir))


def serve_topics(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most used topics."""
    return dashboard.best_topics(gold.topic_trends(spark, data_dir), limit)


def serve_orgs(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the top-ranked organizations."""
    return dashboard.best_organizations(gold.org_leaderboard(spark, data_dir), limit)


def serve_top_models(
    spark: SparkSession, data_dir: str, limit: int = 10, task: str | None = None
) -> DataFrame:
    """Return the top models for each task filter value, or only for ``task`` if given."""
    top_models_df = dashboard.get_top_models_by_task(
        gold.top_models(spark, data_dir), limit
    )
    return (
        top_models_df
        if task is None
        else top_models_df.filter(F.col("task_filter") == task)
    )


def serve_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download share of each model task."""
    return dashboard.task_shares(gold.task_summary(spark, data_dir))


def serve_authors(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the top-ranked model authors."""
    return dashboard.best_model_authors(gold.author_leaderboard(spark, data_dir), limit)


def serve_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return research activity by category."""
    return dashboard.research_activity(gold.category_trends(spark, data_dir))


def serve_prolific(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the authors with the most papers."""
    return dashboard.best_paper_authors(gold.prolific_authors(spark, data_dir), limit)


def serve_cross(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the most frequent category combinations."""
    return dashboard.best_combinations(gold.cross_disciplinary(spark, data_dir), limit)


def _build_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(create_scratch_dir(spark, "lake"))
    run_silver(spark, data_dir, lake.silver).raise_on_failure()
    run_gold(spark, lake.silver, lake.gold).raise_on_failure()
    return lake


def _run_serving_check(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, ServingTable], DataFrame],
) -> DataFrame:
    """Run ``check`` on the source rows of each of the twelve serving tables and union the results."""
    lake = _build_gold_lake(spark, data_dir)

    def check_table(table: ServingTable) -> DataFrame:
        if dimension := DIMENSIONS.get(table.name):
            return check(
                dimension.current(dimension.listing.read(spark, lake.silver)), table
            )
        return check(read_gold(spark, lake.gold, table.origin), table)

    return union_by_name(
        run_concurrently(
            spark, *(partial(check_table, table) for table in SERVING_TABLES.values())
        )
    )


def _load_and_read_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    listings_df = dimension.listing.clean(
        read_records(spark, data_dir, dimension.listing.source)
    )
    latest_batch_date = listings_df.agg(F.max("batch_date")).first()[0]
    serving_dir = create_scratch_dir(spark, "serving")
    dimension.merge(
        listings_df.filter(F.col("batch_date") < latest_batch_date), serving_dir
    )
    dimension.merge(
        listings_df.filter(F.col("batch_date") == latest_batch_date), serving_dir
    )
    return dimension.read(spark, serving_dir)
