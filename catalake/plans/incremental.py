"""Run the daily pipeline over multiple dates, incrementally updating the dimensions and KPI history."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.gold.jobs import KPI_HISTORY, update_kpi_history
from catalake.gold.kpis import daily_kpis
from catalake.outcomes import (
    JobResult,
    StepOutcome,
    create_report_df,
    run_steps_concurrently,
)
from catalake.plans.daily import compute_checksum, build_daily_stages
from catalake.plans.inventory import count_stored_rows
from catalake.plans.stages import Stage, run_stages
from catalake.serving.dimensions import DIMENSIONS
from catalake.silver.listings import SILVER_TABLES
from catalake.sources import files
from catalake.sources.lake import Lake
from catalake.sources.tables import DailyTable

_REPORT_SCHEMA = """run_date date, stage string, table_name string, status string, row_count bigint,
    days_read array<string>, days_written array<string>"""

# Stored in each dimension or history table's directory. Records the last processed version of each silver partition.
_VERSIONS_STATE_FILE = "_silver_days.json"


def run_days(hits: DataFrame, run_dates: Iterable[date], lake_dir: str) -> JobResult:
    """Run the daily pipeline on each date's hits in ascending date order, and update the history tables.

    A date that fails validation changes only the raw layer; its records are loaded with the next date that passes.
    Rejected facts do not stop the run. Earlier dates can be backfilled, and dates can be rerun with corrected hits.
    After an interruption, a rerun skips completed dates and stages unless their hits have changed.

    The report has one row per date, stage and table, with the stored row count after that date's run.
    """
    spark = hits.sparkSession
    lake = Lake(lake_dir)
    run_dates = sorted(set(run_dates))
    progress_path = f"{lake.runs}/days.json"
    previous_runs = files.read_metadata(spark, progress_path)
    completed_runs = {}
    report_rows, outcomes = [], []
    for run_date in run_dates:
        daily_hits = hits.filter(F.col("batch_date") == run_date)
        checksum, run = compute_checksum(daily_hits), previous_runs.get(str(run_date))
        if run is None or run["input"] != checksum:
            # Invalidate later dates, which were processed without this date's new hits.
            previous_runs = {}
            files.write_metadata(spark, progress_path, completed_runs)
            run = {
                "input": checksum,
                "outcomes": list(
                    map(asdict, _run_day(daily_hits, run_date, lake, checksum))
                ),
            }
        completed_runs[str(run_date)] = run
        for outcome in (StepOutcome(**fields) for fields in run["outcomes"]):
            stage, table = outcome.name.split("/")
            default_days, details = (
                [] if stage == "silver" else None
            ), outcome.details or {}
            days = (
                details.get(name, default_days)
                for name in ("days_read", "days_written")
            )
            report_rows.append(
                (run_date, stage, table, outcome.status, outcome.rows, *days)
            )
            outcomes.append(replace(outcome, name=f"{outcome.name} on {run_date}"))
    files.write_metadata(spark, progress_path, {})
    return JobResult(create_report_df(spark, report_rows, _REPORT_SCHEMA), outcomes)


def update_history(spark: SparkSession, lake: Lake) -> list[StepOutcome]:
    """Update both dimensions and the daily KPI history from the changed silver partitions."""

    def update_table(name: str) -> None:
        if dimension := DIMENSIONS.get(name):
            table = dimension.listing.table(spark, lake.silver)
            _process_changed_days(
                [table],
                f"{lake.serving}/{name}",
                lambda days: dimension.take_days(table, days, lake.serving),
            )
        else:
            _process_changed_days(silver_tables, f"{lake.gold}/{name}", recompute_kpis)

    def recompute_kpis(days: set[date]) -> None:
        update_kpi_history(
            daily_kpis(*(table.read(days) for table in silver_tables)),
            lake.gold,
            replacing=days,
        )

    silver_tables = [
        listing.table(spark, lake.silver) for listing in SILVER_TABLES.values()
    ]
    return run_steps_concurrently(spark, [*DIMENSIONS, KPI_HISTORY], update_table)


def _process_changed_days(
    tables: Sequence[DailyTable], folder: str, process: Callable[[set[date]], None]
) -> None:
    """Call ``process`` with the days that changed in any of ``tables`` since the last run for ``folder``."""
    spark = tables[0].spark
    state_path = f"{folder}/{_VERSIONS_STATE_FILE}"
    table_versions = [table.day_marks() for table in tables]
    current = {
        day: [versions.get(day) for versions in table_versions]
        for day in set().union(*table_versions)
    }
    previous = files.read_metadata(spark, state_path)
    if changed_days := {
        date.fromisoformat(day)
        for day in current | previous
        if current.get(day) != previous.get(day)
    }:
        process(changed_days)
        files.write_metadata(spark, state_path, current)


def _run_day(
    hits: DataFrame, run_date: date, lake: Lake, input_checksum: str
) -> list[StepOutcome]:
    spark = hits.sparkSession
    history_stage = Stage(
        "history", [*DIMENSIONS, KPI_HISTORY], lambda: update_history(spark, lake)
    )
    stages = [*build_daily_stages(hits, run_date, lake.root), history_stage]
    outcomes = run_stages(
        spark, stages, f"{lake.runs}/daily-{run_date}.json", True, input_checksum
    ).outcomes
    counts = count_stored_rows(spark, lake)
    return [
        replace(step, rows=counts[step.name].rows) if step.name in counts else step
        for step in outcomes
    ]
