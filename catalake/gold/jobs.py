"""Jobs that write the gold tables."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalake.gold import kpis, models, papers, repos
from catalake.operators.combine import union_by_name
from catalake.operators.dedupe import deduplicate_by_key
from catalake.outcomes import (
    JobResult,
    StepRejected,
    build_job_result,
    create_report_df,
    run_steps_concurrently,
)
from catalake.silver.listings import SILVER_TABLES, Batch
from catalake.sources import files
from catalake.sources.swap import StagedFileWriter
from catalake.sources.tables import SnapshotTable

CREATED_AT = "gold_created_at"
KPI_HISTORY = "daily_kpis"


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table: its job, build function and silver source tables."""

    job: str
    build: Callable[..., DataFrame]
    sources: tuple[str, ...]


GOLD_TABLES = {
    "top_repos": GoldTable("repo_trends", repos.top_repos, ("repos",)),
    "language_stats": GoldTable("repo_trends", repos.language_stats, ("repos",)),
    "topic_trends": GoldTable("repo_trends", repos.topic_trends, ("repos",)),
    "org_leaderboard": GoldTable("repo_trends", repos.org_leaderboard, ("repos",)),
    "top_models": GoldTable("model_metrics", models.top_models, ("models",)),
    "author_leaderboard": GoldTable(
        "model_metrics", models.author_leaderboard, ("models",)
    ),
    "task_summary": GoldTable("model_metrics", models.task_summary, ("models",)),
    "category_trends": GoldTable(
        "research_trends", papers.category_trends, ("papers",)
    ),
    "prolific_authors": GoldTable(
        "research_trends", papers.prolific_authors, ("papers",)
    ),
    "cross_disciplinary": GoldTable(
        "research_trends", papers.cross_disciplinary, ("papers",)
    ),
    "executive_kpis": GoldTable(
        "executive_metrics", kpis.executive_kpis, ("repos", "models", "papers")
    ),
}


def write_gold(df: DataFrame, gold_dir: str, name: str) -> int:
    """Overwrite a gold table with ``df``, adding a write timestamp, and return the row count.

    If the write fails, the existing rows are preserved.
    """
    spark = df.sparkSession
    path = f"{gold_dir}/{name}"
    observation = Observation()
    output_df = df.withColumn(CREATED_AT, F.current_timestamp()).observe(
        observation, F.count("*").alias("rows")
    )
    writer = StagedFileWriter(spark, path)
    writer.finish()
    if old_files := files.data_files(spark, path):
        writer.replace(old_files, output_df)
    else:
        output_df.write.mode("append").parquet(path)
    return observation.get["rows"]


def gold_table_exists(spark: SparkSession, gold_dir: str, name: str) -> bool:
    """Return whether a gold table has any data files."""
    return files.has_data_files(spark, f"{gold_dir}/{name}")


def read_gold(
    spark: SparkSession,
    gold_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a gold table without its write timestamp. Pass ``schema`` to skip schema inference."""
    if StagedFileWriter(spark, f"{gold_dir}/{name}").is_pending():
        raise StepRejected(f"the replacement of the gold table {name} is unfinished")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{gold_dir}/{name}").drop(CREATED_AT)


def run_gold(
    spark: SparkSession, silver_dir: str, gold_dir: str, batch: Batch = "all"
) -> JobResult:
    """Rebuild all gold tables concurrently from the stored silver tables and report each table's status.

    Each silver table's files are listed once, so all gold tables read the same snapshot.
    """
    silver_dfs: dict[str, DataFrame] = {}

    def load_silver_table(source: str) -> None:
        silver_dfs[source] = SILVER_TABLES[source].read(spark, silver_dir, batch)

    read_errors = {
        outcome.name: outcome.reason
        for outcome in run_steps_concurrently(spark, SILVER_TABLES, load_silver_table)
    }

    def refresh_table(name: str) -> int:
        table = GOLD_TABLES[name]
        for source in table.sources:
            if read_errors[source]:
                raise StepRejected(
                    f"the silver {source} cannot be read: {read_errors[source]}"
                )
        return write_gold(
            table.build(*(silver_dfs[source] for source in table.sources)),
            gold_dir,
            name,
        )

    outcomes = run_steps_concurrently(spark, GOLD_TABLES, refresh_table)
    report_rows = [
        (GOLD_TABLES[outcome.name].job, outcome.name, outcome.status, outcome.rows)
        for outcome in outcomes
    ]
    report_df = create_report_df(
        spark,
        report_rows,
        "job string, table_name string, status string, row_count bigint",
    )
    return JobResult(report_df, outcomes)


def kpi_history(spark: SparkSession, gold_dir: str) -> SnapshotTable:
    """Return the KPI history table, which has one row per day."""
    return SnapshotTable(
        spark, f"{gold_dir}/{KPI_HISTORY}", {"batch_date": "date", **kpis.METRIC_TYPES}
    )


def update_kpi_history(
    daily_df: DataFrame, gold_dir: str, replacing: Collection[date] = ()
) -> int:
    """Upsert ``daily_df`` into the KPI history by ``batch_date`` and return the total number of days.

    Existing rows for other dates are kept unless their date is in ``replacing``.
    """
    history = kpi_history(daily_df.sparkSession, gold_dir)
    history.create()
    existing_df = history.read().filter(
        ~F.col("batch_date").isin(list(replacing)).eqNullSafe(True)
    )
    combined_df = union_by_name(
        [
            daily_df.withColumn("is_stored", F.lit(False)),
            existing_df.withColumn("is_stored", F.lit(True)),
        ]
    )
    return history.overwrite(
        deduplicate_by_key(combined_df, ["batch_date"], ["is_stored"])
    )


def run_kpi_history(
    spark: SparkSession, silver_dir: str, gold_dir: str, batch: Batch = "all"
) -> JobResult:
    """Refresh the KPI history for ``batch``. 'latest' resolves to the latest batch date across all sources."""
    silver_tables = SILVER_TABLES.values()

    def refresh_history(_: str) -> int:
        resolved_batch = batch
        if batch == "latest":
            resolved_batch = max(
                silver_table.table(spark, silver_dir).latest_day() or date.min
                for silver_table in silver_tables
            )
        silver_dfs = [
            silver_table.read(spark, silver_dir, resolved_batch)
            for silver_table in silver_tables
        ]
        return update_kpi_history(kpis.daily_kpis(*silver_dfs), gold_dir)

    return build_job_result(
        spark, run_steps_concurrently(spark, [KPI_HISTORY], refresh_history)
    )
