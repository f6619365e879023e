"""Daily pipeline from search hits to the serving tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.outcomes import FAILED, JobResult, StepOutcome, run_steps_concurrently
from catalake.plans.stages import Stage, build_publishing_stages, run_stages
from catalake.raw.jobs import validate_daily_record_counts, ingest_sources_in_parallel
from catalake.raw.store import raw_table, read_manifest
from catalake.silver.jobs import LoadMetrics, load_daily_partitions, rebuild
from catalake.silver.listings import SILVER_TABLES, Listing
from catalake.sources import files
from catalake.sources.lake import Lake
from catalake.sources.schemas import SOURCES
from catalake.sources.scratch import materialize, release
from catalake.sources.tables import DailyTable

# Stored in each silver table's directory. Records the manifest of every raw partition the table was built from.
_LANDINGS_STATE_FILE = "_landings.json"


class SilverUpdateResult(NamedTuple):
    """A silver table's row count after an update, the raw partitions read and the silver partitions changed."""

    rows: int
    days_read: list[date]
    days_written: list[date]


def run_daily(
    hits: DataFrame, run_date: date, lake_dir: str, resume: bool = True
) -> JobResult:
    """Ingest ``hits``, validate the records for ``run_date``, then build the silver, gold and fact tables.

    Nothing downstream of the raw layer changes unless every source passes validation. Rerunning an
    interrupted run with the same hits resumes from the incomplete stage, unless ``resume`` is false.
    """
    stages = build_daily_stages(hits, run_date, lake_dir)
    progress_path = f"{Lake(lake_dir).runs}/daily-{run_date}.json"
    return run_stages(
        hits.sparkSession, stages, progress_path, resume, compute_checksum(hits)
    )


def compute_checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum of all rows."""
    return str(df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))).first()[0])


def build_daily_stages(hits: DataFrame, run_date: date, lake_dir: str) -> list[Stage]:
    """Build the stages of a daily run. Silver outcomes include ``days_read`` and ``days_written`` in their details."""
    spark, lake = hits.sparkSession, Lake(lake_dir)

    def ingest_and_validate() -> Sequence[StepOutcome]:
        ingest_outcomes, _ = ingest_sources_in_parallel(hits, lake_dir)
        validations = {
            outcome.name: outcome
            for outcome in validate_daily_record_counts(spark, lake_dir, run_date)
        }
        return [
            outcome if outcome.status == FAILED else validations[outcome.name]
            for outcome in ingest_outcomes
        ]

    def load_silver() -> Sequence[StepOutcome]:
        details: dict[str, dict] = {}

        def load_source(source: str) -> int:
            row_count, days_read, days_written = load_silver_incremental(
                spark, lake, SILVER_TABLES[source]
            )
            details[source] = {
                "days_read": list(map(str, days_read)),
                "days_written": list(map(str, days_written)),
            }
            return row_count

        return [
            replace(step, details=details.get(step.name))
            for step in run_steps_concurrently(spark, SOURCES, load_source)
        ]

    return [
        Stage("raw", SOURCES, ingest_and_validate),
        Stage("silver", SOURCES, load_silver),
        *build_publishing_stages(spark, lake),
    ]


def load_silver_incremental(
    spark: SparkSession, lake: Lake, listing: Listing
) -> SilverUpdateResult:
    """Incrementally load a silver table from the raw layer.

    Only partitions ingested since the last load are read, so the cost scales with the new data rather
    than the full history. This includes partitions that an earlier run ingested but did not load.
    """
    raw = raw_table(spark, lake.raw, listing.source)
    silver = listing.table(spark, lake.silver)
    state_path = f"{silver.path}/{_LANDINGS_STATE_FILE}"
    loaded = files.read_metadata(spark, state_path)
    landed = _landings(spark, lake, listing.source)

    pending = {
        date.fromisoformat(day)
        for day, manifest in landed.items()
        if not manifest or loaded.get(day) != manifest
    }
    if not pending:
        return SilverUpdateResult(silver.read(silver.days()).count(), [], [])

    # The load reads these records several times, and reparsing costs far more than materializing them.
    records = materialize(raw.read(pending))
    silver.recover()
    if not listing.is_snapshot and _has_retracted_record(
        listing, records, silver, pending & silver.days()
    ):
        release(records)
        # Clear the state to force a full reload, even if this run is interrupted and retried.
        files.write_metadata(spark, state_path, {})
        pending = raw.days()
        records = materialize(raw.read(pending))
    metrics = load_daily_partitions(records, listing, lake.silver, pending)
    files.write_metadata(spark, state_path, landed)
    release(records)
    row_count = (
        metrics.silver_count
        if silver.days() <= pending
        else silver.read(silver.days()).count()
    )
    return SilverUpdateResult(row_count, sorted(pending), sorted(metrics.days_written))


def load_silver_full(spark: SparkSession, lake: Lake, listing: Listing) -> LoadMetrics:
    """Rebuild a silver table from all raw partitions and mark them as loaded."""
    raw = raw_table(spark, lake.raw, listing.source)
    landed = _landings(spark, lake, listing.source)
    records = materialize(raw.read(raw.days()))
    metrics = rebuild(records, listing, lake.silver)
    files.write_metadata(
        spark,
        f"{listing.table(spark, lake.silver).path}/{_LANDINGS_STATE_FILE}",
        landed,
    )
    release(records)
    return metrics


def _landings(spark: SparkSession, lake: Lake, source: str) -> dict[str, dict]:
    return {
        str(day): read_manifest(spark, lake.raw, source, day)
        for day in raw_table(spark, lake.raw, source).days()
    }


def _has_retracted_record(
    listing: Listing, records: DataFrame, silver: DailyTable, days: set[date]
) -> bool:
    """Return whether re-ingesting ``days`` removed a record kept in silver or changed its key or precedence.

    The duplicate that should replace it may be in any partition.
    """
    compare_cols = [*listing.key, "record_id", listing.preferred]
    incoming = listing.contenders(records).select(compare_cols)
    return (
        bool(days)
        and not silver.read(days).select(compare_cols).subtract(incoming).isEmpty()
    )
