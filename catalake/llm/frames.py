"""DataFrame and SparkSession helpers shared by the text operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_valid_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ensure_parallelism_native(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few non-empty partitions, using only the DataFrame API.

    Counting the partitions reads no columns. A scan that already uses over half of the cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(parallelism) if 2 * non_empty_partitions <= parallelism else df
    )


def add_computed_columns(
    df: DataFrame, input_col: Column, schema_ddl: str, func: Callable[[Any], tuple]
) -> DataFrame:
    """Apply ``func`` to each value of ``input_col`` and add the results as the columns declared in ``schema_ddl``.

    Only ``input_col`` is sent to the Python workers, in Arrow batches, and values are deserialized one at a time.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batch(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    # The inline() generator makes Spark evaluate the UDF once, however many filters and projections use its fields.
    return df.drop(*schema.names).select(
        "*", F.inline(F.array(F.arrow_udf(compute_batch, schema)(input_col)))
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each write to limit disk usage across a chain of materialized steps."""
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")
