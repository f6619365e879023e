"""Streaming deduplication of overlapping search results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catalake.operators.merge import upsert
from catalake.operators.partitioning import ensure_parallelism
from catalake.raw.hits import extract_item_ids
from catalake.sources.tables import DailyTable
from catalake.streaming import runner

_COLUMNS = {
    "source": "string",
    "batch_date": "date",
    "item_id": "string",
    "hit_id": "bigint",
    "search_term": "string",
    "fetched_at": "timestamp",
}


@dataclass(frozen=True)
class HitDeduplicator:
    """Keeps the first hit per item and day, by fetch order rather than arrival order."""

    spark: SparkSession
    output_dir: str

    @property
    def table(self) -> DailyTable:
        """The output table of deduplicated hits."""
        return DailyTable(self.spark, f"{self.output_dir}/first_hits", _COLUMNS)

    def start(self, hits_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start deduplicating a stream of search hits."""
        self.table.create()
        return runner.start(
            hits_df,
            lambda df, _: self.apply_batch(df),
            f"{self.output_dir}/checkpoint",
            every,
        )

    def apply_batch(self, batch_df: DataFrame) -> None:
        """Upsert a micro-batch of hits into the table. Payloads are parsed once and not stored."""
        valid_df = extract_item_ids(ensure_parallelism(batch_df)).filter(
            "item_id IS NOT NULL"
        )
        upsert(self.table, valid_df, ["item_id", "source", "batch_date"], ["hit_id"])
