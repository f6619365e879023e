"""Raw layer queries that run on a directory of input tables, using a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from catalake.operators.partitioning import ensure_parallelism
from catalake.raw import gate, hits, jobs
from catalake.raw.store import raw_table
from catalake.sources.inputs import read_input
from catalake.sources.lake import Lake
from catalake.sources.scratch import create_scratch_dir


def ingest_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest repository hits and return the stored records: the first hit per repository and day."""
    return _ingest_and_read(spark, data_dir, "repos")


def ingest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest model hits and return the stored records, each tagged with the task of its first hit."""
    return _ingest_and_read(spark, data_dir, "models")


def ingest_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest paper hits and return the stored records, each tagged with the category of its first hit."""
    return _ingest_and_read(spark, data_dir, "papers")


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all hits and report the status per source and day."""
    return jobs.ingest_all_sources(
        read_input(spark, data_dir, "search_hits"), create_scratch_dir(spark, "lake")
    ).report


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new items, overlapping hits and unusable hits per search term and day."""
    return hits.compute_search_term_stats(read_input(spark, data_dir, "search_hits"))


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each landed file."""
    return gate.validate_files(_read_landed_files(spark, data_dir))


def validate_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each collector delivered valid files for all three sources per day, including missed days."""
    return gate.get_daily_collector_status(read_input(spark, data_dir, "landed_files"))


def _ingest_and_read(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    lake_dir = create_scratch_dir(spark, "lake")
    jobs.ingest_source(read_input(spark, data_dir, "search_hits"), lake_dir, source)
    return raw_table(spark, Lake(lake_dir).raw, source).read().drop("record_id")


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "landed_files"))
