"""Ingestion and validation jobs for the raw layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.outcomes import (
    FAILED,
    SUCCESS,
    JobResult,
    StepOutcome,
    create_report_df,
    run_steps_concurrently,
    run_concurrently,
)
from catalake.raw.gate import GATE_RULES, OK, GateRules, get_daily_collector_status
from catalake.raw.hits import build_raw_records
from catalake.raw.store import (
    count_records,
    write_raw_records,
    raw_table,
    read_manifest,
)
from catalake.sources.lake import Lake
from catalake.sources.schemas import SOURCES
from catalake.sources.scratch import materialize_with_metrics

_INGEST_REPORT_SCHEMA = "batch_date date, source string, hit_count bigint, record_count bigint, status string, day_passed boolean"


def ingest_source(hits: DataFrame, lake_dir: str, source: str) -> dict[date, int]:
    """Ingest one source's hits into the raw layer and return the record count per day."""
    return write_raw_records(
        build_raw_records(hits, source), Lake(lake_dir).raw, source
    )


def ingest_sources_in_parallel(
    hits: DataFrame, lake_dir: str
) -> tuple[list[StepOutcome], dict[str, dict[date, int]]]:
    """Ingest all sources concurrently and return each source's outcome and record counts per day."""
    record_counts: dict[str, dict[date, int]] = {source: {} for source in SOURCES}

    def ingest(source: str) -> int:
        record_counts[source] = ingest_source(hits, lake_dir, source)
        return sum(record_counts[source].values())

    return run_steps_concurrently(hits.sparkSession, SOURCES, ingest), record_counts


def ingest_all_sources(hits: DataFrame, lake_dir: str) -> JobResult:
    """Ingest all sources and report each source's status for every day in ``hits``.

    A source fails for a day if no records are written, either because it had no usable hits or because
    the write failed. Other sources and days are still ingested.
    """
    hits_by_day = (
        hits.select("batch_date", "source", "hit_id")
        .distinct()
        .groupBy("batch_date")
        .agg(
            *(F.count_if(F.col("source") == source).alias(source) for source in SOURCES)
        )
    )
    (source_outcomes, record_counts), daily_hit_counts = run_concurrently(
        hits.sparkSession,
        lambda: ingest_sources_in_parallel(hits, lake_dir),
        hits_by_day.collect,
    )
    errors = {outcome.name: outcome.reason for outcome in source_outcomes}

    report_rows, outcomes = [], []
    for hit_counts in sorted(daily_hit_counts):
        day = hit_counts.batch_date
        day_passed = all(day in record_counts[source] for source in SOURCES)
        for source in SOURCES:
            record_count = record_counts[source].get(day, 0)
            status, reason = (
                (SUCCESS, None)
                if record_count
                else (FAILED, errors[source] or "no usable hits")
            )
            report_rows.append(
                (day, source, hit_counts[source], record_count, status, day_passed)
            )
            outcomes.append(
                StepOutcome(f"{source} on {day}", status, record_count, reason)
            )
    return JobResult(
        create_report_df(hits.sparkSession, report_rows, _INGEST_REPORT_SCHEMA),
        outcomes,
    )


def validate_daily_record_counts(
    spark: SparkSession, lake_dir: str, day: date, rules: GateRules = GATE_RULES
) -> list[StepOutcome]:
    """Check that each source's stored record count for ``day`` meets the minimum and matches its manifest."""
    raw_dir = Lake(lake_dir).raw

    def validate_count(outcome: StepOutcome) -> StepOutcome:
        source = outcome.name
        minimum = rules[outcome.name].min_records
        if outcome.status != SUCCESS:
            return outcome
        if outcome.rows < minimum:
            return StepOutcome(
                source,
                FAILED,
                outcome.rows,
                f"{outcome.rows} records on {day}, needs {minimum}",
            )
        if outcome.rows != read_manifest(spark, raw_dir, source, day).get(
            "record_count", 0
        ):
            return StepOutcome(
                source,
                FAILED,
                outcome.rows,
                f"the records of {day} do not match their manifest",
            )
        return outcome

    count_outcomes = run_steps_concurrently(
        spark,
        rules,
        lambda source: count_records(raw_table(spark, raw_dir, source), [day]).get(
            day, 0
        ),
    )
    return [validate_count(outcome) for outcome in count_outcomes]


def validate_deliveries(
    landed_files: DataFrame, day: date, rules: GateRules = GATE_RULES
) -> JobResult:
    """Validate one day's landed files. A source fails unless every known collector delivered a valid file.

    The report has one row per collector with a missing or invalid file.
    """
    passed_counts = {
        source: F.count_if(F.col(f"{source}_status") == OK) for source in SOURCES
    }
    statuses, metrics = materialize_with_metrics(
        get_daily_collector_status(landed_files, rules, day),
        collectors=F.count("*"),
        **passed_counts,
    )

    def validate_source(source: str) -> StepOutcome:
        valid_count = metrics[source]
        expected_count = metrics["collectors"]
        if 0 < valid_count == expected_count:
            return StepOutcome(source, SUCCESS, valid_count)
        return StepOutcome(
            source,
            FAILED,
            valid_count,
            f"{valid_count} of {expected_count} collectors delivered a good file for {day}",
        )

    return JobResult(
        statuses.filter(~F.col("all_passed")),
        [validate_source(source) for source in SOURCES],
    )
