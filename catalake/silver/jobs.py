"""Jobs that write the silver tables: daily partition loads, full rebuilds, backfills and upserts."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.functions.numbers import percentage
from catalake.operators.combine import union_by_name
from catalake.operators.merge import upsert
from catalake.outcomes import (
    JobResult,
    create_report_df,
    run_steps_concurrently,
    run_concurrently,
)
from catalake.silver.audit import get_input_columns, null_profile
from catalake.silver.listings import (
    BY_RECORD_ID,
    SILVER_TABLES,
    INGESTED_AT_COLUMN,
    Listing,
)
from catalake.sources.inputs import read_records
from catalake.sources.schemas import SOURCES
from catalake.sources.scratch import materialize
from catalake.sources.tables import WriteResult, distinct_days

log = logging.getLogger(__name__)

SNAPSHOT_SOURCES = tuple(
    source for source, listing in SILVER_TABLES.items() if listing.is_snapshot
)


@dataclass(frozen=True)
class LoadMetrics:
    """Row counts and null percentages for one load, and the partitions where it added or removed rows."""

    raw_count: int
    silver_count: int
    null_pct: Mapping[str, float | None]
    days_written: frozenset[date]


def with_ingestion_timestamp(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp column, set to the current time."""
    return df.withColumn(INGESTED_AT_COLUMN, F.current_timestamp())


def load_daily_partitions(
    records: DataFrame, listing: Listing, silver_dir: str, days: Collection[date] = ()
) -> LoadMetrics:
    """Overwrite the daily partitions present in ``records`` with their silver rows.

    Callers that already know the partition dates can pass them in ``days``, along with any to clear.
    If the key spans partitions, as it does for papers, new rows are also deduplicated against
    the other partitions so that each key is stored only once.
    """
    table = listing.table(records.sparkSession, silver_dir)

    def write_partitions() -> WriteResult:
        silver_df = with_ingestion_timestamp(listing.build(records))
        table.recover()
        existing_days = table.days()
        days_to_replace = (
            distinct_days(records) if existing_days and not days else set(days)
        )
        if listing.is_snapshot or existing_days <= days_to_replace:
            write_result = table.replace_days(silver_df, days_to_replace)
            return WriteResult(
                write_result.rows, write_result.days | (existing_days & days_to_replace)
            )
        changed_days = upsert(
            table,
            silver_df,
            listing.key,
            listing.precedence(),
            stamp=INGESTED_AT_COLUMN,
            replacing=days_to_replace,
        )
        return WriteResult(table.read(days_to_replace).count(), changed_days)

    return _load_with_metrics(write_partitions, records, listing)


def rebuild(
    records: DataFrame,
    listing: Listing,
    silver_dir: str,
    first_seen: Sequence[str] = BY_RECORD_ID,
) -> LoadMetrics:
    """Overwrite the entire table with the silver rows built from ``records``."""
    table = listing.table(records.sparkSession, silver_dir)
    return _load_with_metrics(
        lambda: table.overwrite(
            with_ingestion_timestamp(listing.build(records, first_seen))
        ),
        records,
        listing,
    )


def backfill(
    records: DataFrame, listing: Listing, silver_dir: str, start: date, end: date
) -> LoadMetrics:
    """Rebuild the partitions from ``start`` to ``end`` (inclusive) from all their records, including late arrivals."""
    if start > end:
        raise ValueError(f"The range from {start} to {end} holds no day.")
    days = [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
    return load_daily_partitions(
        records.filter(F.col("batch_date").between(start, end)),
        listing,
        silver_dir,
        days,
    )


def upsert_records(records: DataFrame, listing: Listing, silver_dir: str) -> None:
    """Upsert any batch of raw records into the silver table. The operation is idempotent."""
    table = listing.table(records.sparkSession, silver_dir)
    upsert(
        table,
        with_ingestion_timestamp(listing.clean(records)),
        listing.key,
        listing.precedence(),
        stamp=INGESTED_AT_COLUMN,
    )


def run_silver(spark: SparkSession, input_dir: str, silver_dir: str) -> JobResult:
    """Load the three raw record tables in ``input_dir`` into the silver tables in ``silver_dir``."""
    return load_sources(
        spark,
        lambda listing: load_daily_partitions(
            read_records(spark, input_dir, listing.source), listing, silver_dir
        ),
    )


def run_backfill(
    spark: SparkSession, input_dir: str, silver_dir: str, start: date, end: date
) -> JobResult:
    """Backfill repositories and models, and report each partition's row count before and after.

    ``total_after`` sums a partition's stars or downloads. Late-arriving papers are upserted, so they need no backfill.
    """

    def read_snapshot_tables() -> DataFrame:
        return union_by_name(
            SILVER_TABLES[source]
            .read(spark, silver_dir)
            .select(
                F.lit(source).alias("source"),
                "batch_date",
                F.col(SILVER_TABLES[source].preferred).alias("amount"),
            )
            for source in SNAPSHOT_SOURCES
        )

    def backfill_source(source: str) -> int:
        return backfill(
            read_records(spark, input_dir, source),
            SILVER_TABLES[source],
            silver_dir,
            start,
            end,
        ).silver_count

    counts_before_df = materialize(
        read_snapshot_tables()
        .groupBy("source", "batch_date")
        .agg(F.count("*").alias("rows_before"))
    )
    outcomes = run_steps_concurrently(spark, SNAPSHOT_SOURCES, backfill_source)
    report_df = (
        union_by_name([counts_before_df, read_snapshot_tables()])
        .groupBy("source", "batch_date")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.count("amount").alias("rows_after"),
            F.sum("amount").alias("total_after"),
        )
        .fillna(0)
        .withColumn("backfilled", F.col("batch_date").between(start, end))
    )
    return JobResult(report_df, outcomes)


def load_sources(
    spark: SparkSession, load_fn: Callable[[Listing], LoadMetrics]
) -> JobResult:
    """Run ``load_fn`` for all sources concurrently, and report the kept and dropped record counts of each."""
    raw_counts: dict[str, int] = {}

    def load_source(source: str) -> int:
        metrics = load_fn(SILVER_TABLES[source])
        raw_counts[source] = metrics.raw_count
        return metrics.silver_count

    outcomes = run_steps_concurrently(spark, SOURCES, load_source)
    counts_df = create_report_df(
        spark,
        [
            (outcome.name, outcome.status, raw_counts.get(outcome.name), outcome.rows)
            for outcome in outcomes
        ],
        "source string, status string, raw_count bigint, silver_count bigint",
    )
    raw_count = F.col("raw_count")
    silver_count = F.col("silver_count")
    pct_kept = F.when(raw_count == 0, 0.0).otherwise(
        percentage(silver_count, raw_count, 1)
    )
    metric_columns = {
        "dropped": raw_count - silver_count,
        "pct_kept": pct_kept,
        "pct_dropped": F.round(100 - pct_kept, 1),
    }
    return JobResult(counts_df.withColumns(metric_columns), outcomes)


def _load_with_metrics(
    write_fn: Callable[[], WriteResult], records: DataFrame, listing: Listing
) -> LoadMetrics:
    # Profile in a separate pass: metrics observed before a shuffle are double-counted if a task is rerun.
    (silver_count, days_written), profile = run_concurrently(
        records.sparkSession,
        write_fn,
        lambda: null_profile(records, get_input_columns(listing.source)).collect(),
    )
    raw_count = profile[0].total_rows
    null_pct = {row.column_name: row.null_pct for row in profile}
    log.info("%s: percentage of nulls by raw column: %s", listing.source, null_pct)
    log.info(
        "%s: %d raw, %d kept, %d dropped",
        listing.source,
        raw_count,
        silver_count,
        raw_count - silver_count,
    )
    return LoadMetrics(raw_count, silver_count, null_pct, days_written)
