"""Readers for input tables. Each ``<name>.parquet`` is a single file or an optionally partitioned directory."""

from pyspark.sql import DataFrame, SparkSession

from catalake.sources import files
from catalake.sources.schemas import (
    LANDED_FILE_COLUMNS,
    SEARCH_HIT_COLUMNS,
    to_ddl,
    record_columns,
)

RECORD_TABLES = {
    "repos": "repo_records",
    "models": "model_records",
    "papers": "paper_records",
}

INPUT_TABLES = {
    "search_hits": SEARCH_HIT_COLUMNS,
    "landed_files": LANDED_FILE_COLUMNS,
    **{table: record_columns(source) for source, table in RECORD_TABLES.items()},
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the raw records of 'repos', 'models' or 'papers'."""
    return read_input(spark, data_dir, RECORD_TABLES[source])


def read_all_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all raw record tables, keyed by source."""
    return {source: read_records(spark, data_dir, source) for source in RECORD_TABLES}


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches.

    Files are included regardless of age, since backfilled files may keep their original modification times.
    """
    path = f"{data_dir}/{table}.parquet"
    if files.is_file(spark, path):
        # The file source requires a directory or glob; braces turn a single file name into a glob.
        path = f"{data_dir}/{{{table}.parquet}}"
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def stream_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the raw records of a source as a stream."""
    return stream_input(spark, data_dir, RECORD_TABLES[source])
