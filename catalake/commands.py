"""CLI command handlers that run jobs against the data lake directories."""

import os
import re
from datetime import date, timedelta
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalake.catalog import discover_queries
from catalake.gold.jobs import run_gold, run_kpi_history
from catalake.outcomes import JobResult, build_job_result, run_steps_concurrently
from catalake.plans.daily import run_daily
from catalake.plans.incremental import run_days
from catalake.plans.reprocess import run_rebuild, run_reprocess
from catalake.raw.envelopes import read_deliveries
from catalake.raw.jobs import validate_deliveries, ingest_all_sources
from catalake.serving import audit, database
from catalake.serving.dashboard import PANELS
from catalake.serving.health import check_health
from catalake.serving.jobs import fact_table, load_dimensions, load_facts, create_tables
from catalake.serving.schema import SERVING_TABLES
from catalake.silver.jobs import run_backfill, run_silver
from catalake.silver.listings import SILVER_TABLES, Batch
from catalake.sources.inputs import read_input, stream_input, stream_records
from catalake.sources.lake import Lake
from catalake.sources.schemas import SOURCES
from catalake.streaming.file_gate import StreamingFileValidator
from catalake.streaming.first_hits import HitDeduplicator
from catalake.streaming.landing_volume import LandingVolumeAggregator
from catalake.streaming.silver import start_upsert_stream
from catalake.streaming.task_totals import TaskTotalsAggregator
from catalake.views import register_views

STREAMS = ("file_gate", "first_hits", "task_totals", "landing_volume", *SOURCES)

# Database credentials are read from environment variables to keep them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "CATALAKE_DB_USER", "password": "CATALAKE_DB_PASSWORD"}


def daily(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str,
    day: date,
    since: date | None,
    restart: bool,
) -> JobResult:
    """Ingest the search hits, validate one day's records, then build the silver, gold and fact tables."""
    return run_daily(
        _read_hits(spark, input_dir, since), day, lake_dir, resume=not restart
    )


def catch_up(
    spark: SparkSession, input_dir: str, lake_dir: str, start: date, end: date
) -> JobResult:
    """Process a date range one day at a time, updating the dimensions and KPI history."""
    run_dates = [
        start + timedelta(days=offset) for offset in range((end - start).days + 1)
    ]
    return run_days(read_input(spark, input_dir, "search_hits"), run_dates, lake_dir)


def rebuild(spark: SparkSession, lake_dir: str) -> JobResult:
    """Rebuild the silver, gold and fact tables from the lake's raw layer."""
    return run_rebuild(spark, lake_dir)


def reprocess(spark: SparkSession, lake_dir: str) -> JobResult:
    """Rebuild the silver, gold and fact tables from the files in the lake's 'landed' directory."""
    return run_reprocess(spark, lake_dir)


def ingest(
    spark: SparkSession, input_dir: str, lake_dir: str, since: date | None
) -> JobResult:
    """Ingest the search hits from all sources into the raw layer."""
    return ingest_all_sources(_read_hits(spark, input_dir, since), lake_dir)


def validate(spark: SparkSession, input_dir: str, day: date) -> JobResult:
    """Check that every collector delivered a valid file per source for the given day."""
    return validate_deliveries(read_input(spark, input_dir, "landed_files"), day)


def validate_files(spark: SparkSession, lake_dir: str, day: date) -> JobResult:
    """Validate one day's deliveries using the files in the lake's 'landed' directory."""
    return validate_deliveries(read_deliveries(spark, Lake(lake_dir).landed), day)


def silver(spark: SparkSession, input_dir: str, lake_dir: str) -> JobResult:
    """Clean and deduplicate the record tables into the silver tables."""
    return run_silver(spark, input_dir, Lake(lake_dir).silver)


def backfill(
    spark: SparkSession, input_dir: str, lake_dir: str, start: date, end: date
) -> JobResult:
    """Backfill the silver repository and model tables for a date range."""
    return run_backfill(spark, input_dir, Lake(lake_dir).silver, start, end)


def gold(spark: SparkSession, lake_dir: str, batch: Batch) -> JobResult:
    """Recompute the gold tables from the silver tables."""
    lake = Lake(lake_dir)
    return run_gold(spark, lake.silver, lake.gold, batch)


def kpi_history(spark: SparkSession, lake_dir: str, batch: Batch) -> JobResult:
    """Upsert daily KPIs into the KPI history."""
    lake = Lake(lake_dir)
    return run_kpi_history(spark, lake.silver, lake.gold, batch)


def setup(spark: SparkSession, lake_dir: str) -> JobResult:
    """Create the twelve empty serving tables, truncating any that exist."""
    return create_tables(spark, Lake(lake_dir).serving)


def facts(spark: SparkSession, lake_dir: str) -> JobResult:
    """Create any missing serving tables and reload the fact tables from gold."""
    lake = Lake(lake_dir)
    return load_facts(spark, lake.gold, lake.serving)


def dimensions(spark: SparkSession, lake_dir: str, batch: Batch) -> JobResult:
    """Merge silver rows into the repository and model dimensions."""
    lake = Lake(lake_dir)
    return load_dimensions(spark, lake.silver, lake.serving, batch)


def health(spark: SparkSession, lake_dir: str, day: date) -> JobResult:
    """Check that the serving tables exist, are populated and are fresh."""
    return check_health(spark, Lake(lake_dir).serving, day)


def reconcile(spark: SparkSession, lake_dir: str) -> JobResult:
    """Reconcile each fact table with its gold table to detect stale data."""
    lake = Lake(lake_dir)
    return audit.reconcile_facts(spark, lake.gold, lake.serving)


def schema() -> str:
    """Print the DDL that creates the serving tables in a database."""
    return "\n\n".join(map(database.create_statement, SERVING_TABLES.values()))


def export(spark: SparkSession, lake_dir: str, export_dir: str) -> JobResult:
    """Export the serving tables as CSV files for bulk loading into a database."""
    return database.export_tables(spark, Lake(lake_dir).serving, export_dir)


def publish(spark: SparkSession, lake_dir: str, url: str) -> JobResult:
    """Copy the serving tables into a database over JDBC.

    Credentials are read from CATALAKE_DB_USER and CATALAKE_DB_PASSWORD.
    """
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return database.publish_tables(spark, Lake(lake_dir).serving, url, credentials)


def stream(
    spark: SparkSession,
    stream_name: str,
    input_dir: str,
    lake_dir: str,
    every: str | None,
) -> JobResult:
    """Run a stream on its unprocessed input; a source name selects that source's silver upsert stream."""

    def run_stream(name: str) -> None:
        _start_stream(spark, name, input_dir, Lake(lake_dir), every).awaitTermination()

    return build_job_result(
        spark, run_steps_concurrently(spark, [stream_name], run_stream)
    )


def show(
    spark: SparkSession, panel: str, lake_dir: str, limit: int | None, task: str | None
) -> DataFrame:
    """Print a dashboard panel from the stored fact tables."""
    fact, build_panel = PANELS[panel]
    options = {
        name: value
        for name, value in {"limit": limit, "task": task}.items()
        if value is not None
    }
    if unsupported := options.keys() - signature(build_panel).parameters.keys():
        raise SystemExit(f"The panel '{panel}' takes no --{unsupported.pop()}.")
    return build_panel(
        fact_table(spark, Lake(lake_dir).serving, fact).read(), **options
    )


def sql(spark: SparkSession, statement: str, lake_dir: str) -> DataFrame:
    """Run Spark SQL against lake tables such as silver_repos, top_models and dim_models."""
    register_views(spark, lake_dir, re.findall(r"\w+", statement.lower()))
    return spark.sql(statement)


def query(
    spark: SparkSession, query_name: str, input_dir: str, output_dir: str | None
) -> DataFrame:
    """Run a named query directly on the input tables."""
    result = discover_queries()[query_name](spark, input_dir)
    if output_dir is None:
        return result
    result.write.parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def queries() -> str:
    """List the named queries."""
    return "\n".join(
        f"{name:29} {getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in discover_queries().items()
    )


def _read_hits(spark: SparkSession, input_dir: str, since: date | None) -> DataFrame:
    hits = read_input(spark, input_dir, "search_hits")
    return hits.filter(F.col("batch_date") >= since) if since else hits


def _start_stream(
    spark: SparkSession, name: str, input_dir: str, lake: Lake, every: str | None
) -> StreamingQuery:
    stream_dir = f"{lake.streams}/{name}"
    match name:
        case "file_gate":
            return StreamingFileValidator(spark, stream_dir).start(
                stream_input(spark, input_dir, "landed_files"), every
            )
        case "first_hits":
            return HitDeduplicator(spark, stream_dir).start(
                stream_input(spark, input_dir, "search_hits"), every
            )
        case "task_totals":
            return TaskTotalsAggregator(spark, stream_dir).start(
                stream_records(spark, input_dir, "models"), every
            )
        case "landing_volume":
            records = {
                source: stream_records(spark, input_dir, source) for source in SOURCES
            }
            return LandingVolumeAggregator(spark, stream_dir).start(records, every)
        case _:
            records = stream_records(spark, input_dir, name)
            return start_upsert_stream(
                records,
                SILVER_TABLES[name],
                lake.silver,
                f"{stream_dir}/checkpoint",
                every,
            )


COMMANDS = {
    "daily": daily,
    "catch-up": catch_up,
    "rebuild": rebuild,
    "reprocess": reprocess,
    "ingest": ingest,
    "validate": validate,
    "validate-files": validate_files,
    "silver": silver,
    "backfill": backfill,
    "gold": gold,
    "kpi-history": kpi_history,
    "setup": setup,
    "facts": facts,
    "dimensions": dimensions,
    "health": health,
    "reconcile": reconcile,
    "schema": schema,
    "export": export,
    "publish": publish,
    "stream": stream,
    "show": show,
    "sql": sql,
    "query": query,
    "queries": queries,
}
