"""Start ``foreachBatch`` streaming queries that write to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. '5 minutes'); if unset, process available input and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()
