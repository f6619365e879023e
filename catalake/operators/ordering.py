"""Global row numbers and running totals over a totally ordered table.

An unpartitioned window runs in a single task, so it is used only when the row count is known to be small.
Larger inputs are range-partitioned and sorted, then offset by the totals of the preceding partitions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from catalake.operators.combine import lookup_join
from catalake.operators.dedupe import SortOrder
from catalake.sources.scratch import materialize, materialize_with_metrics

MAX_WINDOW_ROWS = 100_000


def fits_single_partition(row_count: int) -> bool:
    """Return whether ``row_count`` is small enough to sort in a single task."""
    return row_count <= MAX_WINDOW_ROWS


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend the frame of ``window`` to the whole partition. Reusing its ordering avoids a second sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(column: Column | str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_row_number(
    rows: DataFrame, order_by: SortOrder, row_count: int, output_col: str
) -> DataFrame:
    """Add a global 1-based row number, using ``row_count`` to choose a single-task or distributed sort."""
    if fits_single_partition(row_count):
        return rows.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    return with_distributed_row_number(rows, order_by, output_col)


def with_distributed_row_number(
    rows: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a global 1-based row number to an input of any size, numbering one range partition per task."""
    # Every job resamples the range boundaries, so materialize the sorted rows to keep them stable.
    sorted_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, regardless of data size.
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    offset = sum_before("_size", Window.orderBy("_range")) - F.col("_first") + 1
    return (
        sorted_df.join(
            F.broadcast(partition_stats.select("_range", offset.alias("_shift"))),
            "_range",
        )
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_range", "_serial", "_shift")
    )


def with_ranking_stats(totals: DataFrame, value: str, name: str) -> DataFrame:
    """Add ranking statistics to an aggregate, ordered by ``value`` descending and then by its unique ``name``.

    Adds ``dense_rank``, ``previous_value``, ``running_total`` and ``grand_total``. ``value`` must not be null.
    """
    totals, metrics = materialize_with_metrics(
        totals, rows=F.count("*"), grand_total=F.sum(value)
    )
    totals = totals.withColumn(
        "grand_total", F.lit(metrics["grand_total"]).cast("bigint")
    )
    order_by = [F.desc(value), F.asc(name)]
    if fits_single_partition(metrics["rows"]):
        window = Window.orderBy(*order_by)
        return totals.select(
            "*",
            F.dense_rank().over(Window.orderBy(F.desc(value))).alias("dense_rank"),
            F.lag(value).over(window).alias("previous_value"),
            F.sum(value).over(window).alias("running_total"),
        )

    numbered = with_row_number(totals, order_by, metrics["rows"], "_number")
    lagged = numbered.select(
        (F.col("_number") + 1).alias("_number"), F.col(value).alias("previous_value")
    )
    block_rows = numbered.join(lagged, "_number", "left").withColumns(
        {
            "_block": F.expr(f"_number div {MAX_WINDOW_ROWS}"),
            "_drop": (~F.col(value).eqNullSafe(F.col("previous_value"))).cast("int"),
        }
    )
    by_block = Window.orderBy("_block")
    within_block = Window.partitionBy("_block").orderBy("_number")
    offsets = (
        block_rows.groupBy("_block")
        .agg(F.sum("_drop").alias("_drops"), F.sum(value).alias("_sum"))
        .select(
            "_block",
            sum_before("_drops", by_block).alias("_drops"),
            sum_before("_sum", by_block).alias("_sum"),
        )
    )
    return lookup_join(block_rows, offsets, ["_block"]).select(
        *totals.columns,
        (F.col("_drops") + F.sum("_drop").over(within_block))
        .cast("int")
        .alias("dense_rank"),
        "previous_value",
        (F.col("_sum") + F.sum(value).over(within_block)).alias("running_total"),
    )
