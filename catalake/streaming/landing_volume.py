"""Hourly ingestion volume and late-arrival metrics for all sources."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalake.functions.times import utc_date, utc_hour
from catalake.operators.combine import union_by_name
from catalake.sources.tables import SnapshotTable
from catalake.streaming import runner
from catalake.streaming.ledger import MicroBatchTable

_ARRIVAL_COLUMNS = {
    "source": "string",
    "record_id": "bigint",
    "batch_date": "date",
    "window_start": "timestamp",
    "landing_date": "date",
}
_HOURLY_COLUMNS = {
    "source": "string",
    "window_start": "timestamp",
    "record_count": "bigint",
    "late_records": "bigint",
    "max_delay_days": "int",
    "newest_batch": "date",
}


@dataclass(frozen=True)
class LandingVolumeAggregator:
    """Maintains hourly landing metrics and the deduplicated arrivals table they are computed from.

    Duplicates of a record share its ingestion time, so deduplication only needs to check the hours a micro-batch spans.
    Each micro-batch aggregates its own new records, and those subtotals are rolled up into the hourly metrics.
    """

    spark: SparkSession
    output_dir: str

    @property
    def arrivals(self) -> MicroBatchTable:
        """Narrow table with one row per record, partitioned by landing date."""
        return MicroBatchTable(
            self.spark,
            f"{self.output_dir}/arrivals",
            _ARRIVAL_COLUMNS,
            ("landing_date",),
        )

    @property
    def subtotals(self) -> MicroBatchTable:
        """Hourly subtotals per micro-batch, partitioned by landing date."""
        columns = {**_HOURLY_COLUMNS, "landing_date": "date"}
        return MicroBatchTable(
            self.spark, f"{self.output_dir}/subtotals", columns, ("landing_date",)
        )

    @property
    def table(self) -> SnapshotTable:
        """Output table of hourly metrics."""
        return SnapshotTable(self.spark, f"{self.output_dir}/hourly", _HOURLY_COLUMNS)

    def start(
        self, records: Mapping[str, DataFrame], every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the union of the per-source record streams."""
        self.table.create()
        arrivals_df = union_by_name(
            _to_arrival_events(stream, source) for source, stream in records.items()
        )
        return runner.start(
            arrivals_df, self.apply_batch, f"{self.output_dir}/checkpoint", every
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store and aggregate previously unseen records, then refresh the metrics for their landing dates."""
        window_seconds = F.unix_seconds("window_start")
        days, *bounds = batch_df.agg(
            F.collect_set("landing_date"), F.min(window_seconds), F.max(window_seconds)
        ).first()
        in_range = F.col("window_start").between(
            *(F.timestamp_seconds(F.lit(bound).cast("bigint")) for bound in bounds)
        )
        existing_df = self.arrivals.read(days, before=batch_id).filter(in_range)
        dedup_keys = ["source", "record_id"]
        self.arrivals.add(
            batch_df.dropDuplicates(dedup_keys).join(
                existing_df, dedup_keys, "left_anti"
            ),
            days,
            batch_id,
        )

        delay_days = F.datediff("landing_date", "batch_date")
        record_metrics_df = self.arrivals.added_by(days, batch_id).withColumns(
            {
                "record_count": F.lit(1),
                "late_records": F.when(delay_days > 0, 1).otherwise(0),
                "max_delay_days": delay_days,
                "newest_batch": F.col("batch_date"),
            }
        )
        self.subtotals.add(_aggregate_by_hour(record_metrics_df), days, batch_id)

        # An interrupted overwrite can leave the table empty; in that case, recompute all dates.
        current_df = self.table.read()
        updated_df = _aggregate_by_hour(
            self.subtotals.read(days if current_df.inputFiles() else None)
        )
        self.table.overwrite(
            union_by_name(
                [
                    updated_df,
                    current_df.filter(~utc_date(F.col("window_start")).isin(days)),
                ]
            )
        )


def _aggregate_by_hour(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("source", "window_start", "landing_date").agg(
        *(F.sum(name).alias(name) for name in ("record_count", "late_records")),
        *(F.max(name).alias(name) for name in ("max_delay_days", "newest_batch")),
    )


def _to_arrival_events(records: DataFrame, source: str) -> DataFrame:
    return records.select(
        F.lit(source).alias("source"),
        "record_id",
        "batch_date",
        utc_hour(F.col("ingested_at")).alias("window_start"),
        utc_date(F.col("ingested_at")).alias("landing_date"),
    )
