"""Run independent steps concurrently and report their outcomes."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"


class StepRejected(Exception):
    """Raised when a step rejects its input for a known reason, as opposed to failing unexpectedly."""


class StepSkipped(Exception):
    """Raised when a step has no input to process."""


class JobFailed(RuntimeError):
    """Raised when at least one step of a job failed."""


@dataclass(frozen=True)
class StepOutcome:
    """A step's status, with the number of rows written or counted, or the reason it failed or was skipped."""

    name: str
    status: str
    rows: int | None = None
    reason: str | None = None
    details: Mapping[str, Any] | None = None


@dataclass(frozen=True)
class JobResult:
    """The result of a job: a report to display or persist, and the outcome of each step."""

    report: DataFrame
    outcomes: Sequence[StepOutcome]

    @property
    def failures(self) -> list[StepOutcome]:
        """The outcomes of the failed steps."""
        return [outcome for outcome in self.outcomes if outcome.status == FAILED]

    def raise_on_failure(self) -> None:
        """Raise :class:`JobFailed` listing the failed steps, if there are any."""
        if self.failures:
            raise JobFailed(
                "; ".join(
                    f"{failure.name}: {failure.reason}" for failure in self.failures
                )
            )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so their Spark jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(
    spark: SparkSession, names: Iterable[str], step: Callable[[str], int | None]
) -> list[StepOutcome]:
    """Run ``step`` concurrently for each name. An exception in one step does not stop the others."""

    def run_step(name: str) -> StepOutcome:
        try:
            return StepOutcome(name, SUCCESS, step(name))
        except StepSkipped as reason:
            log.warning("%s skipped: %s", name, reason)
            return StepOutcome(name, SKIPPED, reason=str(reason))
        except StepRejected as reason:
            log.error("%s rejected: %s", name, reason)
            return StepOutcome(name, FAILED, reason=str(reason))
        except Exception as error:
            log.exception("%s failed", name)
            return StepOutcome(
                name, FAILED, reason=f"{type(error).__name__}: {error}".splitlines()[0]
            )

    return run_concurrently(spark, *(partial(run_step, name) for name in names))


def build_job_result(spark: SparkSession, outcomes: Sequence[StepOutcome]) -> JobResult:
    """Build a job result whose report has one row per step outcome."""
    schema = "name string, status string, rows bigint, reason string"
    report_rows = [
        (outcome.name, outcome.status, outcome.rows, outcome.reason)
        for outcome in outcomes
    ]
    return JobResult(create_report_df(spark, report_rows, schema), outcomes)


def create_report_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small report DataFrame, passing the rows as Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
