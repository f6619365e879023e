"""Count the rows stored in the lake, so reports reflect actual table contents rather than job-reported counts."""

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from catalake.gold.jobs import GOLD_TABLES, KPI_HISTORY
from catalake.operators.combine import union_by_name
from catalake.serving.dimensions import DIMENSIONS
from catalake.serving.schema import FACTS
from catalake.sources import files
from catalake.sources.lake import Lake
from catalake.sources.schemas import SOURCES


class TableCounts(NamedTuple):
    """A table's total row count and, for silver tables, its high-quality row count."""

    rows: int
    high_quality: int | None


def count_stored_rows(spark: SparkSession, lake: Lake) -> dict[str, TableCounts]:
    """Count the rows of all non-raw tables in one job, keyed by ``<stage>/<table>``. Missing tables count as 0."""
    layers = [
        ("silver", lake.silver, SOURCES),
        ("gold", lake.gold, GOLD_TABLES),
        ("serving", lake.serving, FACTS),
        ("history", lake.serving, DIMENSIONS),
        ("history", lake.gold, [KPI_HISTORY]),
    ]
    paths = {
        f"{stage}/{name}": f"{folder}/{name}"
        for stage, folder, names in layers
        for name in names
    }
    # Read only the quality flag; tables without that column are counted from their Parquet footers.
    flag_dfs = [
        spark.read.schema("is_high_quality boolean")
        .parquet(path)
        .select("is_high_quality", F.lit(key).alias("table"))
        for key, path in paths.items()
        if files.exists(spark, path)
    ]
    counts = dict.fromkeys(paths, (0, 0))
    if flag_dfs:
        counts_df = (
            union_by_name(flag_dfs)
            .groupBy("table")
            .agg(F.count("*"), F.count_if("is_high_quality"))
        )
        counts |= {
            key: (total, high_quality)
            for key, total, high_quality in counts_df.collect()
        }
    return {
        key: TableCounts(total, high_quality if key.startswith("silver/") else None)
        for key, (total, high_quality) in counts.items()
    }
