"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from catalake.sources.files import TempDirectory

_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, TempDirectory] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that is accessible to all executors and deleted when the application exits."""
    return _create_temp_dir(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates lineage in a way that survives executor loss, avoids recomputation across
    consumers, and gives the optimizer accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    temp_dir = _create_temp_dir(spark, "table")
    rows.write.mode("append").parquet(temp_dir.path)
    materialized_df = spark.read.schema(rows.schema).parquet(temp_dir.path)
    _MATERIALIZED_DIRS[materialized_df] = temp_dir
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed, ignoring DataFrames not returned by :func:`materialize`."""
    for df in dfs:
        if df in _MATERIALIZED_DIRS:
            _MATERIALIZED_DIRS.pop(df).remove()


def _create_temp_dir(spark: SparkSession, label: str) -> TempDirectory:
    temp_dir = TempDirectory(spark, _get_scratch_root(spark), f"catalake-{label}")
    temp_dir.remove_at_exit()
    return temp_dir


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    # Local mode runs in a single process, so shared storage is not required.
    return f"file:{Path(tempfile.gettempdir()).resolve()}"
