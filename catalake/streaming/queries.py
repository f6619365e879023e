"""Run each streaming query to completion over a directory of input tables and return its output."""

from pyspark.sql import DataFrame, SparkSession

from catalake.silver.listings import REPOS
from catalake.sources.inputs import stream_input, stream_records
from catalake.sources.schemas import SOURCES
from catalake.sources.scratch import create_scratch_dir
from catalake.streaming.file_gate import StreamingFileValidator
from catalake.streaming.first_hits import HitDeduplicator
from catalake.streaming.landing_volume import LandingVolumeAggregator
from catalake.streaming.silver import start_upsert_stream
from catalake.streaming.task_totals import TaskTotalsAggregator


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed files as a stream and return accepted and rejected totals per source and day."""
    validator = StreamingFileValidator(spark, create_scratch_dir(spark, "stream"))
    validator.start(stream_input(spark, data_dir, "landed_files")).awaitTermination()
    return validator.totals()


def stream_first_seen_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate search hits as a stream and return the first hit per item and day."""
    deduplicator = HitDeduplicator(spark, create_scratch_dir(spark, "stream"))
    deduplicator.start(stream_input(spark, data_dir, "search_hits")).awaitTermination()
    return deduplicator.table.read()


def stream_silver_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert repository records as a stream and return the resulting silver table."""
    silver_dir = create_scratch_dir(spark, "silver")
    records = stream_records(spark, data_dir, "repos")
    start_upsert_stream(
        records, REPOS, silver_dir, create_scratch_dir(spark, "stream")
    ).awaitTermination()
    return REPOS.read(spark, silver_dir).select(
        "repo_id",
        "batch_date",
        "record_id",
        "full_name",
        "owner_login",
        "language",
        "stars",
        "forks",
        "topics_count",
        "is_high_quality",
    )


def stream_task_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model records as a stream and return current download totals per task."""
    aggregator = TaskTotalsAggregator(spark, create_scratch_dir(spark, "stream"))
    aggregator.start(stream_records(spark, data_dir, "models")).awaitTermination()
    return aggregator.table.read()


def stream_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all record streams and return total and late record counts per source and hour."""
    aggregator = LandingVolumeAggregator(spark, create_scratch_dir(spark, "stream"))
    aggregator.start(
        {source: stream_records(spark, data_dir, source) for source in SOURCES}
    ).awaitTermination()
    return aggregator.table.read()
