"""Silver layer queries that read a directory of input tables and write any tables to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.functions.times import utc_week
from catalake.silver import audit, jobs
from catalake.silver.listings import MODELS, PAPERS, REPOS, Listing
from catalake.sources.inputs import read_all_records, read_records
from catalake.sources.scratch import create_scratch_dir
from catalake.sources.tables import DailyTable


def silver_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver repositories: one cleaned row per repository and day."""
    return _load_and_read_silver(spark, data_dir, REPOS)


def silver_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver models: one cleaned row per model and day."""
    return _load_and_read_silver(spark, data_dir, MODELS)


def silver_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver papers: the latest version of each paper."""
    return _load_and_read_silver(spark, data_dir, PAPERS)


def run_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three silver tables and report how many records each retained."""
    return jobs.run_silver(spark, data_dir, create_scratch_dir(spark, "silver")).report


def upsert_silver_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert paper records into a silver table, one ingestion week at a time, and return its rows."""
    raw_df = read_records(spark, data_dir, "papers")
    silver_dir = create_scratch_dir(spark, "silver")
    staging = DailyTable(
        spark,
        create_scratch_dir(spark, "weeks"),
        {**dict(raw_df.dtypes), "week": "date"},
        "week",
    )
    for week_start in sorted(
        staging.replace_days(
            raw_df.withColumn("week", utc_week(F.col("ingested_at")))
        ).days
    ):
        jobs.upsert_records(staging.read([week_start]), PAPERS, silver_dir)
    table = PAPERS.table(spark, silver_dir)
    return table.read(table.days()).select(
        "paper_id",
        "record_id",
        "batch_date",
        "title",
        "primary_category",
        "updated_ts",
        "author_count",
        "is_high_quality",
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for every raw column that the silver jobs read."""
    return audit.null_report(read_all_records(spark, data_dir))


def raw_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete and empty records per source and day, and flag missing and low-volume batches."""
    return audit.compute_batch_quality(read_all_records(spark, data_dir))


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw record excluded from silver, with the reason it was dropped."""
    return audit.dropped_records(read_all_records(spark, data_dir))


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, valid, retained, high-quality and retained late-arriving records per source and day."""
    return audit.quality_funnel(read_all_records(spark, data_dir))


def _load_and_read_silver(
    spark: SparkSession, data_dir: str, listing: Listing
) -> DataFrame:
    silver_dir = create_scratch_dir(spark, "silver")
    jobs.load_daily_partitions(
        read_records(spark, data_dir, listing.source), listing, silver_dir
    )
    return listing.read(spark, silver_dir).select(*listing.columns)
