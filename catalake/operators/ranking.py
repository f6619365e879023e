"""Exact global ranks without a single-partition sort.

Ranks are computed on a *histogram*, which has one row per distinct value, and joined back. Counts are
pre-aggregated before the shuffle, so a heavily skewed value costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalake.operators.combine import lookup_join
from catalake.operators.dedupe import SortOrder, top_n_per_key
from catalake.operators.ordering import (
    fits_single_partition,
    sum_before,
    unbounded_frame,
    with_row_number,
)
from catalake.sources.scratch import materialize_with_metrics

# Each log-scale band spans about 0.1% of its values' magnitude, so the bigint range needs under 90,000 bands.
_BANDS_PER_LOG_UNIT = 1000


def histogram(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count in ``ties``."""
    return df.groupBy(*columns).agg(F.count("*").alias("ties"))


def build_rank_table(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the integer values in a histogram of ``by`` and ``value_col``, descending within each group.

    Returns ``ties``, ``dense_rank``, ``rows_above`` and the group's ``total_rows``. Nulls rank last.

    There can be billions of distinct values, so they are bucketed into narrow log-scale bands. Running
    totals are computed within each band in parallel, and the group-wide window processes only one
    summary row per band.
    """
    value = F.col(value_col).cast("double")
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    banded = counts.withColumn("_band", band)

    group_window = Window.partitionBy(*by).orderBy(F.desc("_band"))
    offsets = (
        banded.groupBy(*by, "_band")
        .agg(F.count("*").alias("_steps"), F.sum("ties").alias("_rows"))
        .select(
            *by,
            "_band",
            sum_before("_steps", group_window).alias("_steps_above"),
            sum_before("_rows", group_window).alias("_rows_above"),
            F.sum("_rows").over(unbounded_frame(group_window)).alias("total_rows"),
        )
    )

    band_window = Window.partitionBy(*by, "_band").orderBy(F.desc(value_col))
    return lookup_join(banded, offsets, [*by, "_band"]).select(
        *by,
        value_col,
        "ties",
        (F.col("_steps_above") + F.row_number().over(band_window)).alias("dense_rank"),
        (F.col("_rows_above") + sum_before("ties", band_window)).alias("rows_above"),
        "total_rows",
    )


def build_top_rank_table(
    counts: DataFrame, value_col: str, max_rank: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``max_rank`` values of each group, with ``ties``, ``dense_rank`` and ``rows_above``.

    ``counts`` is the histogram of ``by`` and ``value_col``. Much cheaper than building the full rank table.
    """
    top_df = top_n_per_key(counts, by, [F.desc(value_col)], max_rank, "dense_rank")
    return top_df.withColumn(
        "rows_above",
        sum_before("ties", Window.partitionBy(*by).orderBy(F.desc(value_col))),
    )


def rows_below() -> Column:
    """Return the number of rows with a lower value than a rank table entry."""
    return F.expr("total_rows - rows_above - ties")


def percent_rank() -> Column:
    """Return the fraction of other rows with a lower value than a rank table entry; 0 for a single-row group."""
    return rows_below() / F.greatest(F.col("total_rows") - 1, F.lit(1))


def with_dense_rank(
    df: DataFrame, value_col: str, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank by descending ``value_col`` to an aggregate, which is materialized and counted first."""
    df, metrics = materialize_with_metrics(df, rows=F.count("*"))
    if fits_single_partition(metrics["rows"]):
        return df.withColumn(
            rank_col,
            F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc(value_col))),
        )
    ranks = build_rank_table(histogram(df, *by, value_col), value_col, by)
    return lookup_join(
        df,
        ranks.select(*by, value_col, F.col("dense_rank").cast("int").alias(rank_col)),
        [*by, value_col],
    )


def top_n_with_rank(
    df: DataFrame, value_col: str, tie_breakers: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows by ``value_col``, with their global dense rank.

    Any row that outranks a selected row is also selected, so the window processes at most ``limit`` rows.
    """
    top_df = df.orderBy(F.desc(value_col), *tie_breakers).limit(limit)
    return top_df.withColumn(
        rank_col, F.dense_rank().over(Window.orderBy(F.desc(value_col)))
    )


def ntile(
    df: DataFrame,
    ranks: DataFrame,
    value_col: str,
    tie_breakers: Sequence[str],
    num_tiles: int,
) -> Column:
    """Return each row's tile number within ``df``, ordered by ``value_col`` and then ``tie_breakers``, ascending.

    Use the column on rows joined to ``ranks``, the rank table of ``df`` or the relevant subset of it.
    The rank table determines the tile of every value except those that span a tile boundary, at most
    ``num_tiles - 1``. Only rows with those values are sorted, to collect the row at each boundary.
    The ordering columns must be non-null and uniquely identify a row.
    """
    # Start offset of each tile after the first, relative to a value's tied rows. Larger tiles come first.
    start_offsets = [
        F.expr(
            f"total_rows div {num_tiles} * {tile} + least({tile}, total_rows % {num_tiles})"
        )
        - rows_below()
        for tile in range(1, num_tiles)
    ]
    tile_number = sum(((offset <= 0).cast("int") for offset in start_offsets), F.lit(1))

    boundaries = F.filter(
        F.array(*start_offsets), lambda offset: (offset > 0) & (offset < F.col("ties"))
    )
    splits = (
        ranks.select(value_col, "ties", boundaries.alias("cuts"))
        .filter("size(cuts) > 0")
        .distinct()
        .collect()
    )
    if not splits:
        return tile_number

    boundary_row_numbers, tied_count = [], 0
    for _, ties, offsets in sorted(splits):
        boundary_row_numbers += [tied_count + offset + 1 for offset in offsets]
        tied_count += ties
    tied_df = df.filter(
        F.col(value_col).isin([split[value_col] for split in splits])
    ).select(value_col, *tie_breakers)
    numbered = with_row_number(
        tied_df, [value_col, *tie_breakers], tied_count, "_number"
    )
    for row in numbered.filter(F.col("_number").isin(boundary_row_numbers)).collect():
        boundary_key = F.struct(
            *(F.lit(row[name]).alias(name) for name in tie_breakers)
        )
        tile_number += (
            (F.col(value_col) == row[value_col])
            & (F.struct(*tie_breakers) >= boundary_key)
        ).cast("int")
    return tile_number
