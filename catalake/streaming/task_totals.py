"""Streaming download totals per task, counting only the latest listing of each model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalake.operators.combine import union_by_name
from catalake.operators.merge import upsert
from catalake.outcomes import create_report_df
from catalake.silver.listings import MODELS
from catalake.sources.tables import FILE_COLUMN, DailyTable, SnapshotTable
from catalake.streaming import runner

_MODEL_COLUMNS = {
    "model_id": "string",
    "batch_date": "date",
    "record_id": "bigint",
    "pipeline_tag": "string",
    "downloads": "bigint",
    "likes": "bigint",
    "is_high_quality": "boolean",
}
_TOTAL_COLUMNS = {
    "pipeline_tag": "string",
    "model_count": "bigint",
    "total_downloads": "bigint",
    "total_likes": "bigint",
}


@dataclass(frozen=True)
class TaskTotalsAggregator:
    """Maintains per-task totals and the narrow table of current listings they are computed from.

    Subtotals are stored per data file, so a micro-batch aggregates only new or modified files.
    They are overwritten rather than incremented, which makes micro-batch replays idempotent.
    """

    spark: SparkSession
    output_dir: str

    @property
    def current_models(self) -> DailyTable:
        """Latest listing per model, including low-quality listings because they still supersede older ones."""
        return DailyTable(
            self.spark, f"{self.output_dir}/current_models", _MODEL_COLUMNS
        )

    @property
    def table(self) -> SnapshotTable:
        """Output table of per-task totals."""
        return SnapshotTable(
            self.spark, f"{self.output_dir}/task_totals", _TOTAL_COLUMNS
        )

    @property
    def subtotals(self) -> SnapshotTable:
        """Subtotals per data file version; low-quality listings are grouped under a null task."""
        columns = {FILE_COLUMN: "string", "mark": "string", **_TOTAL_COLUMNS}
        return SnapshotTable(self.spark, f"{self.output_dir}/subtotals", columns)

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over model records."""
        self.table.create()
        return runner.start(
            records,
            lambda df, _: self.apply_batch(df),
            f"{self.output_dir}/checkpoint",
            every,
        )

    def apply_batch(self, records: DataFrame) -> None:
        """Upsert a micro-batch of model records and refresh the totals."""
        upsert(
            self.current_models, MODELS.clean(records), ["model_id"], MODELS.recency()
        )
        self._update_subtotals()
        sums = (
            F.sum(name).alias(name) for name in _TOTAL_COLUMNS if name != "pipeline_tag"
        )
        self.table.overwrite(
            self.subtotals.read()
            .filter("pipeline_tag IS NOT NULL")
            .groupBy("pipeline_tag")
            .agg(*sums)
        )

    def _update_subtotals(self) -> None:
        self.subtotals.create()
        current_files = self.current_models.data_files(
            self.current_models.days()
        ).items()
        aggregated_files = set(
            map(
                tuple,
                self.subtotals.read().select(FILE_COLUMN, "mark").distinct().collect(),
            )
        )
        new_subtotals_df = (
            self.current_models.read_files(
                [name for name, _ in current_files - aggregated_files]
            )
            .groupBy(
                FILE_COLUMN,
                F.when(F.col("is_high_quality"), F.col("pipeline_tag")).alias(
                    "pipeline_tag"
                ),
            )
            .agg(
                F.count("*").alias("model_count"),
                F.sum("downloads").alias("total_downloads"),
                F.sum("likes").alias("total_likes"),
            )
        )
        versions_df = create_report_df(
            self.spark, current_files, f"{FILE_COLUMN} string, mark string"
        )
        self.subtotals.overwrite(
            union_by_name(
                [
                    new_subtotals_df.join(versions_df, FILE_COLUMN),
                    self.subtotals.read().join(versions_df, [FILE_COLUMN, "mark"]),
                ]
            )
        )
