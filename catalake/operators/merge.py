"""Upserts into a table that is partitioned by day."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalake.operators.combine import union_by_name
from catalake.operators.dedupe import SortOrder, deduplicate_by_key
from catalake.sources.scratch import materialize_with_metrics, release
from catalake.sources.tables import FILE_COLUMN, DailyTable


def upsert(
    table: DailyTable,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *,
    stamp: str | None = None,
    keep_earliest: str | None = None,
    replacing: Iterable[date] = (),
) -> frozenset[date]:
    """Merge ``source_df`` into ``table``, keeping the first row per key according to ``order_by``.

    Existing and incoming rows are ranked together, so the result does not depend on how loads are batched,
    ordered or repeated. An incoming row that ties with an existing row is treated as a correction. If the
    day is not part of the key, a row is removed from its partition when a row from another day supersedes it.

    Only changes are written. An incoming row is ignored if it ranks below the existing row or differs only
    in the ``stamp`` column. New keys are inserted, and only files containing superseded rows are rewritten.

    ``keep_earliest`` names a column, such as an insertion timestamp, that retains its minimum value across
    updates. Existing rows in the ``replacing`` partitions are dropped regardless of rank. Returns the
    partition dates in which rows were added or removed.
    """
    table.recover()
    stored_days = table.days()
    replacing = set(replacing)
    deduped = deduplicate_by_key(source_df.select(*table.columns), keys, order_by)
    if not stored_days or (stored_days <= replacing and not keep_earliest):
        return table.replace_days(deduped, replacing).days | stored_days

    deduped, metrics = materialize_with_metrics(
        deduped, days=F.collect_set(table.day_column)
    )
    paths = table.files_holding(
        deduped.select(*keys),
        metrics["days"] if table.day_column in keys else stored_days,
    )
    matched = table.read_files(paths).join(
        deduped.select(*keys), list(keys), "left_semi"
    )

    upserts, upsert_metrics = materialize_with_metrics(
        _find_rows_to_upsert(
            table,
            union_by_name([matched, deduped]),
            keys,
            order_by,
            stamp,
            keep_earliest,
            replacing,
        ),
        rows=F.count("*"),
        beaten_files=F.collect_set(FILE_COLUMN),
    )
    dropped_files = set(table.data_files(replacing))
    stale_files = set(upsert_metrics["beaten_files"])
    changed_days: frozenset[date] = frozenset()
    if upsert_metrics["rows"] or dropped_files:
        unchanged = table.read_files(stale_files - dropped_files).join(
            upserts.select(*keys), list(keys), "left_anti"
        )
        changed_days = table.replace_files(
            stale_files | dropped_files, union_by_name([unchanged, upserts])
        )
    release(deduped, upserts)
    return changed_days


def _find_rows_to_upsert(
    table: DailyTable,
    candidates: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    stamp: str | None,
    keep_earliest: str | None,
    replacing: Collection[date],
) -> DataFrame:
    """Return the incoming rows that change the table, each with the file of the row it supersedes.

    ``candidates`` must have at most two rows per key.
    """
    is_stored = F.col(FILE_COLUMN).isNotNull()
    is_dropped = is_stored & F.col(table.day_column).isin(replacing)
    content = F.struct(
        is_dropped,
        *(name for name in table.columns if name not in (stamp, keep_earliest)),
    )
    window = Window.partitionBy(*keys).orderBy(is_dropped, *order_by, is_stored)
    derived_cols = {
        "_wins": ~is_stored
        & (F.row_number().over(window) == 1)
        & ~content.eqNullSafe(F.lead(content).over(window)),
        FILE_COLUMN: F.lead(FILE_COLUMN).over(window),
    }
    if keep_earliest:
        derived_cols[keep_earliest] = F.least(
            keep_earliest, F.lead(keep_earliest).over(window)
        )
    return candidates.withColumns(derived_cols).filter("_wins").drop("_wins")
