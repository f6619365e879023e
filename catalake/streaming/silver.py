"""Streaming upserts of raw records into silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from catalake.silver.jobs import upsert_records
from catalake.silver.listings import Listing
from catalake.streaming import runner


def start_upsert_stream(
    records: DataFrame,
    listing: Listing,
    silver_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of records into the same table that the batch jobs write.

    A late record updates its own date partition; partitions with no new records are left untouched.
    """
    listing.table(records.sparkSession, silver_dir).create()
    return runner.start(
        records,
        lambda df, _: upsert_records(df, listing, silver_dir),
        checkpoint_dir,
        every,
    )
