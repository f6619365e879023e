"""Full rebuilds of all layers from the raw layer or landed files, needed after a cleaning rule changes."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from catalake.outcomes import JobResult, create_report_df
from catalake.plans.daily import load_silver_full
from catalake.plans.inventory import count_stored_rows
from catalake.plans.stages import Stage, build_publishing_stages, run_stages
from catalake.raw.envelopes import read_envelope_files, unpack_records
from catalake.silver.jobs import LoadMetrics, load_sources, rebuild
from catalake.silver.listings import SILVER_TABLES, Listing
from catalake.sources import files
from catalake.sources.lake import Lake
from catalake.sources.schemas import SOURCES
from catalake.sources.scratch import materialize

# Records in landed files have no record ID, so first-seen order is by file, then by position in the file.
_FILE_ORDER = ("file_id", "file_path", "record_pos")


def run_reprocess(spark: SparkSession, lake_dir: str) -> JobResult:
    """Rebuild the silver, gold and fact tables from the envelopes in the lake's ``landed`` directory.

    The files are not modified and bypass the quality gate: every valid envelope is loaded, even without a batch date.
    An interrupted run restarts from the beginning, since the rules may have changed again in the meantime.
    """
    lake = Lake(lake_dir)

    def rebuild_silver_table(listing: Listing) -> LoadMetrics:
        parsed = unpack_records(
            read_envelope_files(spark, lake.landed, listing.source), listing.source
        )
        # The load reads the records twice, and parsing costs far more than materializing them.
        records = materialize(
            parsed.withColumn("record_id", F.lit(None).cast("bigint"))
        )
        return rebuild(records, listing, lake.silver, first_seen=_FILE_ORDER)

    stages = [
        Stage(
            "silver",
            SOURCES,
            lambda: load_sources(spark, rebuild_silver_table).outcomes,
        ),
        *build_publishing_stages(spark, lake),
    ]
    return run_stages(spark, stages, f"{lake.runs}/reprocess.json", resume=False)


def run_rebuild(
    spark: SparkSession, lake_dir: str, listings: Mapping[str, Listing] = SILVER_TABLES
) -> JobResult:
    """Rebuild the silver, gold and fact tables from the lake's raw layer, using the rules in ``listings``.

    The raw layer is not modified and bypasses the quality gate. The report has each table's row count before and
    after, plus high-quality row counts for silver. An interrupted run restarts from the beginning.
    """
    lake = Lake(lake_dir)
    if not files.exists(spark, lake.raw):
        raise FileNotFoundError(f"There is no raw layer at {lake.raw} to rebuild from.")

    def rebuild_silver_table(listing: Listing) -> LoadMetrics:
        return load_silver_full(spark, lake, listings[listing.source])

    counts_before = count_stored_rows(spark, lake)
    stages = [
        Stage(
            "silver",
            SOURCES,
            lambda: load_sources(spark, rebuild_silver_table).outcomes,
        ),
        *build_publishing_stages(spark, lake),
    ]
    outcomes = run_stages(
        spark, stages, f"{lake.runs}/rebuild.json", resume=False
    ).outcomes
    counts_after = count_stored_rows(spark, lake)

    report_rows = []
    for outcome in outcomes:
        old = counts_before[outcome.name]
        new = counts_after[outcome.name]
        report_rows.append(
            (
                *outcome.name.split("/"),
                outcome.status,
                old.rows,
                new.rows,
                old.high_quality,
                new.high_quality,
            )
        )
    schema = """stage string, table_name string, status string, rows_before bigint, rows_after bigint,
        high_quality_before bigint, high_quality_after bigint"""
    return JobResult(create_report_df(spark, report_rows, schema), outcomes)
