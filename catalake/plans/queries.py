"""Queries that run the daily pipeline on a directory of input tables, using a scratch lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.plans.daily import run_daily
from catalake.plans.incremental import run_days
from catalake.sources.inputs import read_input
from catalake.sources.scratch import create_scratch_dir
from catalake.sources.tables import distinct_days


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages for the latest batch date with hits and return a report row per stage and table."""
    hits = read_input(spark, data_dir, "search_hits")
    run_date = hits.agg(F.max("batch_date")).first()[0] or datetime.now(UTC).date()
    return run_daily(hits, run_date, create_scratch_dir(spark, "lake")).report


def incremental_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each batch date with hits sequentially in one lake and report rows read, written and stored per run."""
    hits = read_input(spark, data_dir, "search_hits")
    return run_days(hits, distinct_days(hits), create_scratch_dir(spark, "lake")).report
