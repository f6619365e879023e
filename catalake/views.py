"""Expose lake tables as temporary views for ad hoc SQL queries."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catalake.gold.jobs import GOLD_TABLES, KPI_HISTORY, kpi_history, read_gold
from catalake.raw.store import raw_table
from catalake.serving.database import read_served
from catalake.serving.schema import SERVING_TABLES
from catalake.silver.listings import SILVER_TABLES
from catalake.sources.lake import Lake


def table_readers(
    spark: SparkSession, lake_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    """Map the name of each supported lake table to a function that reads it."""
    lake = Lake(lake_dir)
    return {
        **{
            f"raw_{source}": raw_table(spark, lake.raw, source).read
            for source in SILVER_TABLES
        },
        **{
            f"silver_{source}": listing.table(spark, lake.silver).read
            for source, listing in SILVER_TABLES.items()
        },
        **{name: partial(read_gold, spark, lake.gold, name) for name in GOLD_TABLES},
        KPI_HISTORY: kpi_history(spark, lake.gold).read,
        **{
            name: partial(read_served, spark, lake.serving, name)
            for name in SERVING_TABLES
        },
    }


def register_views(spark: SparkSession, lake_dir: str, names: Iterable[str]) -> None:
    """Register a temporary view for each lake table in ``names``. No other tables are opened."""
    readers = table_readers(spark, lake_dir)
    for name in readers.keys() & set(names):
        readers[name]().createOrReplaceTempView(name)
