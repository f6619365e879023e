"""Jobs that create and load the serving tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.functions.times import utc_now
from catalake.gold.jobs import gold_table_exists, read_gold
from catalake.outcomes import (
    JobResult,
    StepRejected,
    StepSkipped,
    build_job_result,
    create_report_df,
    run_steps_concurrently,
    run_concurrently,
)
from catalake.serving.dimensions import DIMENSIONS
from catalake.serving.rules import conform_to_schema, enforce_constraints
from catalake.serving.schema import (
    DETAIL_FACTS,
    FACTS,
    KPI_FACT,
    SERVING_TABLES,
    ServingTable,
)
from catalake.silver.listings import Batch
from catalake.sources import files
from catalake.sources.tables import DailyTable, SnapshotTable


def fact_table(spark: SparkSession, serving_dir: str, name: str) -> SnapshotTable:
    """Return a handle to the named fact table."""
    return SnapshotTable(spark, f"{serving_dir}/{name}", FACTS[name].stored_columns)


def get_serving_table(
    spark: SparkSession, serving_dir: str, name: str
) -> DailyTable | SnapshotTable:
    """Return a handle to the named dimension or fact table."""
    return (
        DIMENSIONS[name].table(spark, serving_dir)
        if name in DIMENSIONS
        else fact_table(spark, serving_dir, name)
    )


def create_tables(spark: SparkSession, serving_dir: str) -> JobResult:
    """Create all twelve tables empty, replacing any that exist, and validate their schemas."""

    def create_table(name: str) -> int:
        get_serving_table(spark, serving_dir, name).clear()
        require_columns(spark, serving_dir, name)
        return 0

    return build_job_result(
        spark, run_steps_concurrently(spark, SERVING_TABLES, create_table)
    )


def create_missing_tables(spark: SparkSession, serving_dir: str) -> None:
    """Create an empty table for each serving table that has no data files yet."""
    tables = (get_serving_table(spark, serving_dir, name) for name in SERVING_TABLES)
    run_concurrently(
        spark,
        *(
            table.clear
            for table in tables
            if not files.has_data_files(spark, table.path)
        ),
    )


def require_columns(spark: SparkSession, serving_dir: str, name: str) -> None:
    """Raise :class:`StepRejected` unless the table's inferred Parquet schema has all expected columns and types."""
    path = get_serving_table(spark, serving_dir, name).path
    if not files.has_data_files(spark, path):
        raise StepRejected("the table has no files")
    if missing_columns := SERVING_TABLES[name].stored_columns.items() - set(
        spark.read.parquet(path).dtypes
    ):
        raise StepRejected(
            f"the table lacks {', '.join(sorted(map(' '.join, missing_columns)))}"
        )


def load_fact(gold_df: DataFrame, fact: ServingTable, serving_dir: str) -> int:
    """Overwrite a fact table with ``gold_df`` and return the row count. The load is all-or-nothing."""
    conformed_df = conform_to_schema(gold_df, fact)
    enforce_constraints(conformed_df, fact)
    fact_df = conformed_df.withColumns(
        {"id": F.monotonically_increasing_id() + 1, "inserted_at": utc_now()}
    )
    return fact_table(gold_df.sparkSession, serving_dir, fact.name).overwrite(fact_df)


def load_facts(spark: SparkSession, gold_dir: str, serving_dir: str) -> JobResult:
    """Reload every fact table whose gold table exists, and report the status of each.

    The KPI table is loaded last because consumers use its date as the layer's freshness marker.
    Tables that have never been loaded are created empty.
    """

    def load_from_gold(name: str) -> int:
        fact = FACTS[name]
        if not gold_table_exists(spark, gold_dir, fact.origin):
            raise StepSkipped(f"there is no gold table {fact.origin}")
        return load_fact(read_gold(spark, gold_dir, fact.origin), fact, serving_dir)

    step_results = run_steps_concurrently(
        spark, [fact.name for fact in DETAIL_FACTS], load_from_gold
    ) + run_steps_concurrently(spark, [KPI_FACT.name], load_from_gold)
    create_missing_tables(spark, serving_dir)
    outcomes = [replace(result, rows=result.rows or 0) for result in step_results]
    report_rows = [
        (outcome.name, FACTS[outcome.name].origin, outcome.status, outcome.rows)
        for outcome in outcomes
    ]
    report_df = create_report_df(
        spark,
        report_rows,
        "fact_table string, gold_table string, status string, rows_loaded bigint",
    )
    return JobResult(report_df, outcomes)


def load_dimensions(
    spark: SparkSession, silver_dir: str, serving_dir: str, batch: Batch = "all"
) -> JobResult:
    """Upsert the silver rows of ``batch`` into both dimensions, and report each dimension's row count."""

    def upsert_dimension(name: str) -> int:
        dimension = DIMENSIONS[name]
        dimension.merge(dimension.listing.read(spark, silver_dir, batch), serving_dir)
        return dimension.read(spark, serving_dir).count()

    return build_job_result(
        spark, run_steps_concurrently(spark, DIMENSIONS, upsert_dimension)
    )
