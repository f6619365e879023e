"""Validate landed files as they arrive and pass only records from accepted files downstream."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalake.operators.partitioning import ensure_parallelism
from catalake.raw.gate import (
    GATE_RULES,
    OK,
    VERDICT_COLUMNS,
    GateRules,
    with_validation_status,
)
from catalake.sources.tables import distinct_days
from catalake.streaming import runner
from catalake.streaming.ledger import MicroBatchTable

_RECORD_COLUMNS = {
    "file_id": "bigint",
    "record_pos": "int",
    "record": "string",
    "source": "string",
    "batch_date": "date",
}


@dataclass(frozen=True)
class StreamingFileValidator:
    """Validates landed files, storing results, accepted records and its checkpoint under ``output_dir``."""

    spark: SparkSession
    output_dir: str
    rules: GateRules = field(default_factory=lambda: GATE_RULES)

    @property
    def verdicts(self) -> MicroBatchTable:
        """Validation results for every processed file, accepted or rejected."""
        return MicroBatchTable(
            self.spark, f"{self.output_dir}/verdicts", VERDICT_COLUMNS
        )

    @property
    def records(self) -> MicroBatchTable:
        """Records from accepted files as JSON strings, partitioned by day and source."""
        return MicroBatchTable(
            self.spark,
            f"{self.output_dir}/records",
            _RECORD_COLUMNS,
            ("batch_date", "source"),
        )

    def start(self, landed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start validating a stream of landed files."""
        return runner.start(
            landed_df, self.apply_batch, f"{self.output_dir}/checkpoint", every
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate files not processed by an earlier micro-batch, then write results and accepted records."""
        days = distinct_days(batch_df)
        new_df = ensure_parallelism(batch_df).join(
            self.verdicts.read(days, before=batch_id), "file_id", "left_anti"
        )
        validated_df = (
            with_validation_status(new_df, self.rules)
            .select(*VERDICT_COLUMNS, "records")
            .persist()
        )
        try:
            accepted_df = validated_df.filter(F.col("verdict") == OK)
            records_df = accepted_df.select(
                "*", F.posexplode("records").alias("record_pos", "record")
            )
            self.records.add(records_df, days, batch_id)
            self.verdicts.add(validated_df, days, batch_id)
        finally:
            validated_df.unpersist()

    def totals(self) -> DataFrame:
        """Count accepted files, rejected files and accepted records per source and day."""
        is_accepted = F.col("verdict") == OK
        return (
            self.verdicts.read()
            .groupBy("source", "batch_date")
            .agg(
                F.count_if(is_accepted).alias("accepted_files"),
                F.count_if(~is_accepted).alias("rejected_files"),
                F.sum(F.when(is_accepted, F.col("record_count")).otherwise(0)).alias(
                    "accepted_records"
                ),
            )
        )
