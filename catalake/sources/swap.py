"""Staged replacement of a table's Parquet files, safe even when the new rows are derived from those files."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import zip_longest
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from catalake.sources import files


@dataclass(frozen=True)
class StagedFileWriter:
    """Writes new files once to a hidden staging directory under ``path``, then renames them over the old files.

    A failed write leaves the table unchanged. Renames are logged first so :meth:`finish` can resume after a crash.
    """

    spark: SparkSession
    path: str

    def replace(
        self, old_files: Collection[str], rows: DataFrame, *partition_columns: str
    ) -> None:
        """Replace ``old_files``, given as paths relative to the table root, with ``rows``."""
        staging_dir = files.TempDirectory(self.spark, self.path, "_staged")
        try:
            rows.write.mode("append").partitionBy(*partition_columns).parquet(
                staging_dir.path
            )
            moves = self._moves(
                old_files, staging_dir.path, rows.drop(*partition_columns)
            )
        except Exception:
            staging_dir.remove()
            raise
        files.write_metadata(
            self.spark, self._note_path, {"folder": staging_dir.name, "moves": moves}
        )
        self.finish()
        staging_dir.remove()

    def is_pending(self) -> bool:
        """Return whether an interrupted commit may have left a mix of old and new files."""
        return bool(files.read_metadata(self.spark, self._note_path))

    def finish(self) -> None:
        """Apply any pending renames."""
        if manifest := files.read_metadata(self.spark, self._note_path):
            for target, source in manifest["moves"].items():
                staged_file = f"{self.path}/{manifest['folder']}/{source}"
                if files.exists(self.spark, staged_file):
                    files.put_in_place(self.spark, staged_file, f"{self.path}/{target}")
            files.write_metadata(self.spark, self._note_path, {})

    @property
    def _note_path(self) -> str:
        return f"{self.path}/_renames.json"

    def _moves(
        self, old_files: Collection[str], staging_path: str, rows: DataFrame
    ) -> dict[str, str]:
        """Map each target path to its staged file, staging zero-row files for old files with no replacement."""
        new_files, moves = files.data_files(self.spark, staging_path), {}
        for folder in sorted(set(map(dirname, [*old_files, *new_files]))):
            old, new = (
                sorted(name for name in names if dirname(name) == folder)
                for names in (old_files, new_files)
            )
            moves |= {
                target or source: source for target, source in zip_longest(old, new)
            }

        if unmatched_targets := [
            target for target, source in moves.items() if source is None
        ]:
            self.spark.read.schema(rows.schema).parquet().write.parquet(
                f"{staging_path}/_empty"
            )
            [empty_file] = files.data_files(self.spark, f"{staging_path}/_empty")
            for index, target in enumerate(unmatched_targets):
                moves[target] = f"_empty/{index}"
                files.copy(
                    self.spark,
                    f"{staging_path}/_empty/{empty_file}",
                    f"{staging_path}/{moves[target]}",
                )
        return moves
