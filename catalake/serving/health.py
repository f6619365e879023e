"""Read-only health checks for the serving layer, meant to run far more often than the loads."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from operator import ge, le

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from catalake.outcomes import (
    FAILED,
    SUCCESS,
    JobResult,
    StepOutcome,
    create_report_df,
    run_steps_concurrently,
)
from catalake.serving.jobs import fact_table, require_columns
from catalake.serving.schema import KPI_FACT, SERVING_TABLES

# Health thresholds: maximum data age in days and minimum row counts for the main fact tables.
MAX_AGE_DAYS = 2
MIN_ROWS = {
    "fact_repo_trends": 50,
    "fact_model_metrics": 10,
    "fact_research_trends": 4,
    "fact_executive_kpis": 1,
}


@dataclass(frozen=True)
class _HealthCheck:
    observe: Callable[[], int | None]
    holds: Callable[[int, int], bool]
    threshold: int


def check_health(
    spark: SparkSession,
    serving_dir: str,
    as_of: date,
    max_age_days: int = MAX_AGE_DAYS,
    min_rows: Mapping[str, int] = MIN_ROWS,
) -> JobResult:
    """Check every table's expected columns, KPI freshness on ``as_of`` and the main fact tables' row counts.

    All checks always run. A check whose table is missing or unreadable reports null and fails.
    """

    def count_valid_tables() -> int:
        schema_outcomes = run_steps_concurrently(
            spark, SERVING_TABLES, partial(require_columns, spark, serving_dir)
        )
        return sum(outcome.status == SUCCESS for outcome in schema_outcomes)

    def get_kpi_age_days() -> int | None:
        kpis = fact_table(spark, serving_dir, KPI_FACT.name).read()
        return kpis.agg(F.datediff(F.lit(as_of), F.max("batch_date"))).first()[0]

    def count_rows(name: str) -> int:
        return fact_table(spark, serving_dir, name).read().count()

    checks = {
        "tables_present": _HealthCheck(count_valid_tables, ge, len(SERVING_TABLES)),
        "freshness": _HealthCheck(get_kpi_age_days, le, max_age_days),
        **{
            name: _HealthCheck(partial(count_rows, name), ge, minimum)
            for name, minimum in min_rows.items()
        },
    }

    report_rows, outcomes = [], []
    for result in run_steps_concurrently(
        spark, checks, lambda name: checks[name].observe()
    ):
        check, observed = checks[result.name], result.rows
        passed = observed is not None and check.holds(observed, check.threshold)
        reason = (
            None
            if passed
            else result.reason or f"observed {observed}, threshold {check.threshold}"
        )
        report_rows.append((result.name, observed, check.threshold, passed))
        outcomes.append(
            StepOutcome(result.name, SUCCESS if passed else FAILED, observed, reason)
        )
    report = create_report_df(
        spark,
        report_rows,
        "check_name string, observed bigint, threshold bigint, passed boolean",
    )
    return JobResult(report, outcomes)
