"""Storage for raw records.

Records are stored as JSON Lines, partitioned by source and day, so tasks can read and write in parallel.
Each partition directory holds a manifest of its metadata, which is removed when the partition is overwritten.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from catalake.sources import files
from catalake.sources.schemas import RECORD_FIELDS
from catalake.sources.tables import DailyTable

MANIFEST_NAME = "_manifest.json"


def raw_table(spark: SparkSession, raw_dir: str, source: str) -> DailyTable:
    """Return the raw table for a source."""
    columns = {"record_id": "bigint", "batch_date": "date", **RECORD_FIELDS[source]}
    return DailyTable(spark, f"{raw_dir}/source={source}", columns, file_format="json")


def count_records(table: DailyTable, days: Iterable[date]) -> dict[date, int]:
    """Count the records in each non-empty partition in ``days``. Each record is one line, so no JSON is parsed."""
    text_table = replace(
        table, columns={"value": "string", "batch_date": "date"}, file_format="text"
    )
    days_with_data = [
        day for day in days if files.has_data_files(table.spark, table.day_path(day))
    ]
    return (
        dict(text_table.read(days_with_data).groupBy("batch_date").count().collect())
        if days_with_data
        else {}
    )


def write_raw_records(records: DataFrame, raw_dir: str, source: str) -> dict[date, int]:
    """Overwrite only the date partitions present in ``records`` and return the record count of each."""
    spark = records.sparkSession
    table = raw_table(spark, raw_dir, source)
    days = table.replace_days(records).days
    counts = count_records(table, days)
    ingested_at = datetime.now(UTC).isoformat()
    for day, count in counts.items():
        manifest = {
            "source": source,
            "batch_date": day,
            "record_count": count,
            "ingested_at": ingested_at,
        }
        files.write_metadata(spark, f"{table.day_path(day)}/{MANIFEST_NAME}", manifest)
    return counts


def read_manifest(spark: SparkSession, raw_dir: str, source: str, day: date) -> dict:
    """Return a partition's manifest, or an empty dict if its ingestion has not completed."""
    return files.read_metadata(
        spark, f"{raw_table(spark, raw_dir, source).day_path(day)}/{MANIFEST_NAME}"
    )
