"""Tests for table storage: partition overwrites, upserts and failure recovery."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from catalake.operators.merge import upsert
from catalake.sources import files
from catalake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    create_scratch_dir,
)
from catalake.sources.tables import DailyTable, SnapshotTable
from tests.comparing import collect_sorted_rows
from tests.samples import day, get_file_mtimes, frame

COLUMNS = {"item": "string", "batch_date": "date", "version": "bigint"}
INITIAL_ROWS = [("a", day(1), 1), ("b", day(2), 1), ("c", day(3), 1)]


@pytest.fixture
def table(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path / "items"), COLUMNS)
    table.overwrite(frame(spark, COLUMNS, INITIAL_ROWS))
    return table


def merge(table, rows, **options):
    return upsert(
        table,
        frame(table.spark, COLUMNS, rows),
        ["item"],
        [F.desc("version")],
        **options,
    )


def make_failing_df(spark):
    """Return a DataFrame that raises inside a Spark task, after the write has started."""
    return spark.range(1).select(
        F.lit("a").alias("item"),
        F.lit(day(1)).alias("batch_date"),
        F.raise_error(F.concat(F.lit("made to fail "), "id"))
        .cast("bigint")
        .alias("version"),
    )


def test_replace_days_leaves_other_partitions_untouched(spark, table):
    mtimes_before = get_file_mtimes(table.day_path(day(1)))
    write_result = table.replace_days(
        frame(spark, COLUMNS, [("x", day(2), 2), ("y", day(4), 2)])
    )
    assert write_result == (2, {day(2), day(4)})
    assert collect_sorted_rows(table.read(), "item") == [("a",), ("c",), ("x",), ("y",)]
    assert get_file_mtimes(table.day_path(day(1))) == mtimes_before


def test_replace_days_with_no_rows_clears_partition_and_updates_latest_day(
    spark, table
):
    table.replace_days(frame(spark, COLUMNS, []), [day(3), day(9)])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS[:2]
    assert table.latest_day() == day(2)


def test_overwrite_drops_partitions_missing_from_input(spark, table):
    table.overwrite(frame(spark, COLUMNS, INITIAL_ROWS[:1]))
    assert table.days() == {day(1)}


def test_null_date_rows_appear_only_in_full_table_reads(spark, table):
    table.replace_days(frame(spark, COLUMNS, [("undated", None, 1)]))
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, ("undated", None, 1)]
    assert collect_sorted_rows(table.read(table.days())) == INITIAL_ROWS


def test_read_by_date_prunes_partitions(table):
    assert all(
        f"batch_date={day(2)}" in name
        for name in table.read([day(2), day(9)]).inputFiles()
    )
    assert collect_sorted_rows(table.read([day(2), day(9)])) == INITIAL_ROWS[1:2]
    assert table.read([]).isEmpty()


def test_failed_replace_days_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="made to fail"):
        table.replace_days(make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_snapshot_overwrite_is_atomic(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path / "items"), COLUMNS)
    snapshot.create()
    assert snapshot.read().isEmpty()
    assert snapshot.overwrite(frame(spark, COLUMNS, INITIAL_ROWS)) == 3
    with pytest.raises(Exception, match="made to fail"):
        snapshot.overwrite(make_failing_df(spark))
    assert collect_sorted_rows(snapshot.read()) == INITIAL_ROWS
    assert snapshot.overwrite(frame(spark, COLUMNS, [])) == 0
    assert snapshot.read().isEmpty()


def test_upsert_moves_key_and_rewrites_only_affected_partitions(table):
    mtimes_before = get_file_mtimes(table.day_path(day(3)))
    merge(table, [("a", day(4), 2), ("b", day(4), 0), ("d", day(4), 1)])
    assert collect_sorted_rows(table.read()) == [
        ("a", day(4), 2),
        *INITIAL_ROWS[1:],
        ("d", day(4), 1),
    ]
    assert get_file_mtimes(table.day_path(day(3))) == mtimes_before


def test_upsert_is_idempotent_and_independent_of_batching(table):
    rng = Random(5)
    rows = [
        (rng.choice("abcdef"), day(rng.randint(1, 4)), version)
        for version in range(2, 40)
    ]
    latest_by_key = {row[0]: row for row in INITIAL_ROWS + rows}
    rng.shuffle(rows)
    for batch in (rows[:10], rows[25:], [], rows[5:25], rows[:10]):
        merge(table, batch)
    assert collect_sorted_rows(table.read()) == sorted(latest_by_key.values())


def test_upsert_interrupted_during_file_swap_recovers_without_data_loss(
    spark, table, monkeypatch
):
    put_in_place = files.put_in_place

    def rename_and_interrupt(*args):
        put_in_place(*args)
        raise KeyboardInterrupt

    merge(table, [("z", day(1), 1)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "put_in_place", rename_and_interrupt)
        merge(table, [("a", day(2), 2)])
    merge(table, [])
    assert collect_sorted_rows(table.read()) == [
        ("a", day(2), 2),
        *INITIAL_ROWS[1:],
        ("z", day(1), 1),
    ]


def test_upsert_skips_duplicate_and_stale_rows_and_appends_new_keys(table):
    mtimes_before = get_file_mtimes(table.path)
    assert merge(table, [*INITIAL_ROWS, ("b", day(2), 0), ("c", day(9), 0)]) == set()
    assert get_file_mtimes(table.path) == mtimes_before
    assert merge(table, [("new", day(1), 1)]) == {day(1)}
    assert mtimes_before.items() < get_file_mtimes(table.path).items()


@pytest.mark.parametrize("keys", [["item"], ["item", "batch_date"]])
def test_single_row_update_rewrites_one_file_of_large_partition_once(
    spark, tmp_path, monkeypatch, keys
):
    table = DailyTable(spark, str(tmp_path / "large day"), COLUMNS)
    initial_df = frame(
        spark, COLUMNS, [(str(number), day(1), 1) for number in range(1000)]
    )
    table.replace_days(initial_df.repartition(10), [day(1)])
    files_before = table.data_files([day(1)])
    staged_inodes = []
    put_in_place = files.put_in_place

    def record_inode_and_rename(spark, source, target):
        staged_inodes.append(Path(source).stat().st_ino)
        put_in_place(spark, source, target)

    monkeypatch.setattr(files, "put_in_place", record_inode_and_rename)
    updates_df = frame(
        spark, COLUMNS, [("7", day(1), 2), ("8", day(1), 0), ("9", day(1), 1)]
    )
    upsert(table, updates_df, keys, [F.desc("version")])
    [(rewritten_file, _)] = table.data_files([day(1)]).items() - files_before.items()
    assert staged_inodes == [Path(table.path, rewritten_file).stat().st_ino]
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (1, 999),
        (2, 1),
    ]


def test_release_deletes_only_scratch_tables(spark, table):
    materialized_df = materialize(spark.range(5))
    path = materialized_df.inputFiles()[0]
    release(materialized_df, table.read())
    assert not files.exists(spark, path)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_truncated_metadata_is_treated_as_missing(spark, tmp_path):
    path = tmp_path / "notes" / "progress.json"
    assert files.read_metadata(spark, str(path)) == {}
    files.write_metadata(spark, str(path), {"day": day(1), "name": "Zoë"})
    assert files.read_metadata(spark, str(path)) == {"day": "2025-03-01", "name": "Zoë"}
    (tmp_path / "cut.json").write_text('{"day": "2025')
    assert files.read_metadata(spark, str(tmp_path / "cut.json")) == {}


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert metrics == {"total": 10}
    assert materialized_df.count() == 5
    assert all(name.startswith(checkpoint_uri) for name in materialized_df.inputFiles())


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "table")
