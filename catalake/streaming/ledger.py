"""Append-only tables written by streaming queries."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.sources.schemas import Columns
from catalake.sources.tables import DailyTable, rebalance_for_write


@dataclass(frozen=True)
class MicroBatchTable:
    """A table partitioned by ``partitions`` (date column first), then by micro-batch ID.

    Writes are idempotent: a replayed micro-batch overwrites only the partitions with its own ID.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partitions: tuple[str, ...] = ("batch_date",)

    def read(
        self, days: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``days`` and to micro-batch IDs lower than ``before``."""
        df = self._numbered(days)
        return (df if before is None else df.filter(F.col("batch_id") < before)).drop(
            "batch_id"
        )

    def added_by(self, days: Collection[date], batch_id: int) -> DataFrame:
        """Read the rows that one micro-batch wrote to the partitions for ``days``."""
        return (
            self._numbered(days).filter(F.col("batch_id") == batch_id).drop("batch_id")
        )

    def add(self, df: DataFrame, days: Collection[date], batch_id: int) -> None:
        """Write a micro-batch's rows; ``days`` lists the dates they cover."""
        (
            rebalance_for_write(df.select(*self.columns), days, *self.partitions)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partitions, "batch_id")
            .parquet(self.path)
        )

    def _numbered(self, days: Collection[date] | None) -> DataFrame:
        table = DailyTable(
            self.spark,
            self.path,
            {**self.columns, "batch_id": "bigint"},
            self.partitions[0],
        )
        return table.read(table.days() if days is None else days)
