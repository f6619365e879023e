"""Sequential execution of pipeline stages, with a checkpoint for resuming interrupted runs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from catalake.gold.jobs import GOLD_TABLES, run_gold
from catalake.outcomes import FAILED, SKIPPED, JobResult, StepOutcome, create_report_df
from catalake.serving.jobs import load_facts
from catalake.serving.schema import FACTS
from catalake.sources import files
from catalake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage for one layer. It reads only data persisted by upstream stages.

    A failure blocks downstream stages only if ``vital`` is set.
    """

    name: str
    tables: Sequence[str]
    run: Callable[[], Sequence[StepOutcome]]
    vital: bool = True


def build_publishing_stages(spark: SparkSession, lake: Lake) -> list[Stage]:
    """Build the gold and serving stages, which follow silver in every run."""
    return [
        Stage(
            "gold",
            list(GOLD_TABLES),
            lambda: run_gold(spark, lake.silver, lake.gold).outcomes,
        ),
        Stage(
            "serving",
            list(FACTS),
            lambda: load_facts(spark, lake.gold, lake.serving).outcomes,
            vital=False,
        ),
    ]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    progress_path: str,
    resume: bool,
    input_mark: str = "",
) -> JobResult:
    """Run the stages in order. If a ``vital`` stage fails, mark the tables of all later stages as 'skipped'.

    With ``resume``, stages completed by an unfinished previous attempt with the same ``input_mark`` are
    reported from the checkpoint instead of rerun. Finishing the last stage, even with failures in it, clears
    the checkpoint, so the next run starts from the beginning.
    """
    checkpoint = files.read_metadata(spark, progress_path)
    if not resume or checkpoint.get("input") != input_mark:
        checkpoint = {"input": input_mark, "completed": {}}
    files.write_metadata(spark, progress_path, checkpoint)
    completed_stages = checkpoint["completed"]
    report_rows, outcomes, halted = [], [], False
    for stage in stages:
        if halted:
            results = [StepOutcome(table, SKIPPED) for table in stage.tables]
        elif stage.name in completed_stages:
            log.info("Stage %s was completed by an earlier attempt", stage.name)
            results = [
                StepOutcome(**saved_outcome)
                for saved_outcome in completed_stages[stage.name]
            ]
        else:
            results = stage.run()
            halted = stage.vital and any(result.status == FAILED for result in results)
            if not halted:
                completed_stages[stage.name] = [asdict(result) for result in results]
            files.write_metadata(
                spark, progress_path, {} if stage is stages[-1] else checkpoint
            )
        report_rows += [
            (stage.name, result.name, result.status, result.rows) for result in results
        ]
        outcomes += [
            replace(result, name=f"{stage.name}/{result.name}") for result in results
        ]

    report = create_report_df(
        spark,
        report_rows,
        "stage string, table_name string, status string, row_count bigint",
    )
    return JobResult(report, outcomes)
