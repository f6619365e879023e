"""Dimension tables (SCD Type 1): one current row per repository and per model, maintained by upserts."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from catalake.functions.times import utc_now
from catalake.operators.merge import upsert
from catalake.serving.rules import with_defaults
from catalake.serving.schema import DIM_MODELS, DIM_REPOSITORIES, ServingTable
from catalake.silver.listings import MODELS, REPOS, Listing
from catalake.sources.tables import DailyTable


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its silver source table."""

    schema: ServingTable
    listing: Listing
    renamed: Mapping[str, str]

    def table(self, spark: SparkSession, serving_dir: str) -> DailyTable:
        """Return the dimension table, partitioned by the date each item was last listed.

        Each row retains its deduplication ordering columns, so late-arriving data can be compared against it.
        """
        tiebreak_column = self.listing.preferred
        columns = {
            **self.schema.stored_columns,
            "batch_date": "date",
            tiebreak_column: self.listing.columns[tiebreak_column],
            "record_id": "bigint",
        }
        return DailyTable(spark, f"{serving_dir}/{self.schema.name}", columns)

    def read(self, spark: SparkSession, serving_dir: str) -> DataFrame:
        """Read the current attributes of every item ever listed."""
        return self.table(spark, serving_dir).read().select(*self.schema.columns)

    def current(self, silver_df: DataFrame) -> DataFrame:
        """Compute the dimension's rows from ``silver_df`` alone, ignoring the stored table."""
        return (
            self.listing.current(silver_df)
            .withColumnsRenamed(self.renamed)
            .select(*self.schema.columns)
        )

    def merge(
        self, silver_df: DataFrame, serving_dir: str, replacing: Collection[date] = ()
    ) -> None:
        """Upsert listings into the dimension. An older listing never overwrites a newer one.

        The exception is existing rows in the ``replacing`` partitions, which are dropped.
        """
        updates = with_defaults(silver_df.withColumnsRenamed(self.renamed), self.schema)
        upsert(
            self.table(silver_df.sparkSession, serving_dir),
            updates.withColumn("inserted_at", utc_now()),
            [self.listing.item_id],
            self.listing.recency(),
            keep_earliest="inserted_at",
            replacing=replacing,
        )

    def take_days(
        self, silver_table: DailyTable, days: Collection[date], serving_dir: str
    ) -> None:
        """Merge new or corrected silver partitions. Items removed by a correction revert to their latest remaining listing."""
        target_table = self.table(silver_table.spark, serving_dir)
        listings = silver_table.read(days)
        id_column = self.listing.item_id
        target_table.recover()
        if corrected_days := target_table.days().intersection(days):
            removed_items = target_table.read(corrected_days).join(
                listings, [id_column, "batch_date"], "left_anti"
            )
            listings = listings.unionByName(
                silver_table.read(silver_table.days()).join(
                    removed_items, id_column, "left_semi"
                )
            )
        self.merge(listings, serving_dir, replacing=corrected_days)


REPOSITORY_DIMENSION = Dimension(
    DIM_REPOSITORIES, REPOS, renamed={"owner_login": "owner"}
)
MODEL_DIMENSION = Dimension(DIM_MODELS, MODELS, renamed={})

DIMENSIONS = {
    dimension.schema.name: dimension
    for dimension in (REPOSITORY_DIMENSION, MODEL_DIMENSION)
}
