"""File-backed tables that support safe overwrites.

New files are staged and committed only after every task succeeds: whole partitions by dynamic partition
overwrite, and individual files by renaming. Each table supports only one writer at a time.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalake.sources import files
from catalake.sources.schemas import Columns, to_ddl
from catalake.sources.swap import StagedFileWriter

# Each task writes one file per day. Above this many days, shuffle by day first to avoid small files.
FEW_DAYS_THRESHOLD = 3

# Column added by :meth:`DailyTable.read_files` with each row's relative file path.
FILE_COLUMN = "_file"

# Spark's partition value for rows with a null partition column.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteResult(NamedTuple):
    """The row count and partition dates of a write."""

    rows: int
    days: frozenset[date]


def distinct_days(df: DataFrame, column: str = "batch_date") -> set[date]:
    """Return the distinct dates in a column. Dates have low cardinality, so they are safe to collect."""
    return set(df.agg(F.collect_set(column)).first()[0])


def rebalance_for_write(
    df: DataFrame, days: Collection[date], *partition_columns: str
) -> DataFrame:
    """Rebalance ``df`` to avoid writing many small files. ``days`` holds its dates, or is empty if unknown.

    Rebalancing merges small partitions and splits large ones. A typical single-day load does not need it.
    """
    return (
        df
        if 0 < len(days) <= FEW_DAYS_THRESHOLD
        else df.hint("rebalance", *partition_columns)
    )


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by day."""

    spark: SparkSession
    path: str
    columns: Columns
    day_column: str = "batch_date"
    file_format: str = "parquet"

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        files.make_dirs(self.spark, self.path)

    def clear(self) -> None:
        """Truncate the table, leaving a zero-row file so readers can still infer the schema."""
        empty_df = self.read([])
        self.overwrite(empty_df)
        empty_df.drop(self.day_column).write.format(self.file_format).save(
            f"{self.path}/{self.day_column}={_HIVE_DEFAULT_PARTITION}"
        )

    def day_path(self, day: date) -> str:
        """Return the partition directory for ``day``."""
        return f"{self.path}/{self.day_column}={day.isoformat()}"

    def days(self) -> set[date]:
        """List the partition dates without opening any data files."""
        prefix = f"{self.day_column}="
        names = files.list_dir(self.spark, self.path)
        partition_values = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return set(
            map(date.fromisoformat, partition_values - {_HIVE_DEFAULT_PARTITION})
        )

    def latest_day(self) -> date | None:
        """Return the date of the latest non-empty partition, if any."""
        newest_first = sorted(self.days(), reverse=True)
        return next(
            (day for day in newest_first if not self.read([day]).isEmpty()), None
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing files in other partitions."""
        return self._scan(None if days is None else self._day_paths(days)).select(
            *self.columns
        )

    def files_holding(self, keys_df: DataFrame, days: Iterable[date]) -> list[str]:
        """Find the :meth:`data_files` for ``days`` with rows matching ``keys_df``, reading only the join keys."""
        matched_df = self._with_file(self._scan(self._day_paths(days))).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return matched_df.agg(F.collect_set(FILE_COLUMN)).first()[0]

    def data_files(self, days: Iterable[date]) -> dict[str, str]:
        """Return a change-detection fingerprint for each file in ``days``, keyed by table-relative path."""
        return {
            f"{self.day_column}={day}/{name}": fingerprint
            for day in days
            for name, fingerprint in files.data_files(
                self.spark, self.day_path(day)
            ).items()
        }

    def day_marks(self) -> dict[str, str]:
        """Map each partition's ISO date to a fingerprint that changes whenever the partition is written."""
        files_by_day = {
            str(day): sorted(self.data_files([day]).items()) for day in self.days()
        }
        return {
            day: sha256(repr(day_files).encode()).hexdigest()
            for day, day_files in files_by_day.items()
        }

    def read_files(self, file_names: Collection[str]) -> DataFrame:
        """Read the given :meth:`data_files`, adding each row's relative file path as ``FILE_COLUMN``."""
        return self._with_file(
            self._scan([f"{self.path}/{name}" for name in sorted(file_names)])
        )

    def overwrite(self, df: DataFrame) -> WriteResult:
        """Overwrite the whole table, dropping partitions that are absent from ``df``."""
        return self._write(df, "static")

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> WriteResult:
        """Overwrite the partitions present in ``df`` and truncate any of ``days`` that receive no rows."""
        self.recover()
        days = set(days)
        result = self._write(df, "dynamic", days)
        for day in days - result.days:
            if files.exists(self.spark, self.day_path(day)):
                empty_df = self.read([]).drop(self.day_column)
                empty_df.write.format(self.file_format).mode("overwrite").save(
                    self.day_path(day)
                )
        return result

    def replace_files(
        self, file_names: Collection[str], df: DataFrame
    ) -> frozenset[date]:
        """Replace the given Parquet :meth:`data_files` with ``df`` and return all affected partition dates."""
        observation = Observation()
        rebalanced_df = rebalance_for_write(
            df.select(*self.columns), (), self.day_column
        )
        observed_df = rebalanced_df.observe(
            observation, F.collect_set(self.day_column).alias("days")
        )
        StagedFileWriter(self.spark, self.path).replace(
            file_names, observed_df, self.day_column
        )
        partition_values = {
            name.partition("/")[0].removeprefix(f"{self.day_column}=")
            for name in file_names
        }
        return frozenset(
            [*observation.get["days"], *map(date.fromisoformat, partition_values)]
        )

    def recover(self) -> None:
        """Complete any interrupted file replacement. Call this before reading data that will be rewritten."""
        StagedFileWriter(self.spark, self.path).finish()

    def _day_paths(self, days: Iterable[date]) -> list[str]:
        return [self.day_path(day) for day in sorted(self.days().intersection(days))]

    def _scan(self, paths: list[str] | None) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(to_ddl(self.columns))
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.load(self.path if paths is None else paths)

    def _with_file(self, df: DataFrame) -> DataFrame:
        file_path = F.concat(
            F.lit(f"{self.day_column}="),
            self.day_column,
            F.lit("/"),
            "_metadata.file_name",
        )
        return df.select(*self.columns, file_path.alias(FILE_COLUMN))

    def _write(
        self, df: DataFrame, overwrite_mode: str, days: Collection[date] = ()
    ) -> WriteResult:
        observation = Observation()
        (
            rebalance_for_write(df.select(*self.columns), days, self.day_column)
            .observe(
                observation,
                F.count("*").alias("rows"),
                F.collect_set(self.day_column).alias("days"),
            )
            .write.format(self.file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(self.day_column)
            .save(self.path)
        )
        metrics = observation.get
        return WriteResult(metrics["rows"], frozenset(metrics["days"]))


@dataclass(frozen=True)
class SnapshotTable:
    """A full-refresh table that keeps its existing rows if a write fails.

    All rows are stored in the single partition ``snapshot=current`` to allow dynamic partition overwrite.
    A static overwrite would delete the old files before writing the new ones.
    """

    spark: SparkSession
    path: str
    columns: Columns

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        files.make_dirs(self.spark, self._current_path)

    def clear(self) -> None:
        """Truncate the table, leaving a zero-row file so readers can still infer the schema."""
        self.spark.read.schema(to_ddl(self.columns)).parquet().write.mode(
            "overwrite"
        ).parquet(self._current_path)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.spark.read.schema(to_ddl(self.columns)).parquet(self._current_path)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the snapshot and return the number of rows written."""
        df = df.select(*self.columns)
        observation = Observation()
        (
            df.observe(observation, F.count("*").alias("rows"))
            .withColumn("snapshot", F.lit("current"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot")
            .parquet(self.path)
        )
        row_count = observation.get["rows"]
        if row_count == 0:
            self.clear()
        return row_count

    @property
    def _current_path(self) -> str:
        return f"{self.path}/snapshot=current"
