"""Streams end with the same tables however their input is cut, and across restarts and replays."""

import os
import time
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from catalake.catalog import load_sql_definitions
from catalake.silver.listings import REPOS
from catalake.sources.inputs import INPUT_TABLES, stream_input, stream_records
from catalake.sources.schemas import SOURCES
from catalake.sources.tables import DailyTable
from catalake.streaming import runner
from catalake.streaming.file_gate import StreamingFileValidator
from catalake.streaming.first_hits import HitDeduplicator
from catalake.streaming.landing_volume import LandingVolumeAggregator
from catalake.streaming.silver import start_upsert_stream
from catalake.streaming.task_totals import TaskTotalsAggregator
from tests.comparing import assert_same_result, collect_sorted_rows, run_sql
from tests.samples import (
    append_input_files,
    day,
    envelope,
    get_file_mtimes,
    make_landed_file,
    model,
    make_records_df,
    repo,
)


def stream_landed_files(spark, inputs, output):
    gate = StreamingFileValidator(spark, output)
    gate.start(stream_input(spark, inputs, "landed_files")).awaitTermination()
    return gate.totals()


def stream_first_seen_hits(spark, inputs, output):
    first_hits = HitDeduplicator(spark, output)
    first_hits.start(stream_input(spark, inputs, "search_hits")).awaitTermination()
    return first_hits.table.read()


def stream_silver_repos(spark, inputs, output):
    start_upsert_stream(
        stream_records(spark, inputs, "repos"), REPOS, output, f"{output}/checkpoint"
    ).awaitTermination()
    return REPOS.read(spark, output)


def stream_task_totals(spark, inputs, output):
    totals = TaskTotalsAggregator(spark, output)
    totals.start(stream_records(spark, inputs, "models")).awaitTermination()
    return totals.table.read()


def stream_landing_volume(spark, inputs, output):
    volume = LandingVolumeAggregator(spark, output)
    volume.start(
        {source: stream_records(spark, inputs, source) for source in SOURCES}
    ).awaitTermination()
    return volume.table.read()


def with_stop_before_commit(start):
    """A way to start streams that stop after a micro-batch has been applied, so that it is replayed."""

    def start_and_stop(stream, apply_batch, *settings, **named_settings):
        def apply_and_stop(batch, batch_id):
            apply_batch(batch, batch_id)
            raise InterruptedError("stopped by the test")

        return start(stream, apply_and_stop, *settings, **named_settings)

    return start_and_stop


@pytest.mark.parametrize(
    "follow",
    [
        stream_landed_files,
        stream_first_seen_hits,
        stream_silver_repos,
        stream_task_totals,
        stream_landing_volume,
    ],
)
def test_result_survives_shuffled_portions_old_files_and_a_stop(
    spark, data_dirs, tmp_path, monkeypatch, follow
):
    tables = {
        name: pq.read_table(f"{data_dirs['odd']}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }
    for rows in tables.values():
        Random(6).shuffle(rows)

    def deliver(portion):
        return append_input_files(
            tmp_path / "inputs",
            **{name: rows[portion::3] for name, rows in tables.items()},
        )

    output = str(tmp_path / "output")
    follow(spark, deliver(0), output)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(runner, "start", with_stop_before_commit(runner.start))
        follow(spark, deliver(1), output)

    # The last portion is a backlog that was moved in with its times kept.
    earlier = get_file_mtimes(tmp_path / "inputs")
    inputs = deliver(2)
    month_ago = time.time() - 30 * 86_400
    for path in get_file_mtimes(inputs).keys() - earlier.keys():
        os.utime(path, (month_ago, month_ago))
    result = follow(spark, inputs, output)

    expected = run_sql(load_sql_definitions()[follow.__name__], data_dirs["odd"])
    assert_same_result(result.select(*expected.column_names).toArrow(), expected)


def test_gate_passes_on_good_records_once_and_notes_rejected_files(spark, tmp_path):
    # The error page is made up for the test.
    good = make_landed_file(1, "repos", envelope("repos", 50))
    bad = make_landed_file(2, "models", "<html>502</html>")
    for delivery in ([good], [good, bad]):
        stream_landed_files(
            spark,
            append_input_files(tmp_path / "inputs", landed_files=delivery),
            str(tmp_path),
        )
    gate = StreamingFileValidator(spark, str(tmp_path))
    assert collect_sorted_rows(gate.verdicts.read(), "file_id", "verdict") == [
        (1, "ok"),
        (2, "invalid_json"),
    ]
    assert collect_sorted_rows(gate.records.read(), "file_id", "record_pos") == [
        (1, position) for position in range(50)
    ]
    assert (tmp_path / "records" / "batch_date=2025-03-01" / "source=repos").is_dir()


def test_late_record_corrects_its_day_and_touches_no_other(spark, tmp_path):
    inputs = tmp_path / "inputs"
    stream_silver_repos(
        spark,
        append_input_files(inputs, repo_records=[repo(1), repo(2, batch_date=day(9))]),
        str(tmp_path),
    )
    untouched = get_file_mtimes(tmp_path / "repos" / f"batch_date={day(9)}")
    silver = stream_silver_repos(
        spark,
        append_input_files(inputs, repo_records=[repo(3, repo_id=1, stars=11)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(silver, "repo_id", "record_id") == [(1, 3), (2, 2)]
    assert get_file_mtimes(tmp_path / "repos" / f"batch_date={day(9)}") == untouched


def test_hourly_figures_that_a_stop_wiped_out_are_counted_anew(spark, tmp_path):
    inputs = append_input_files(
        tmp_path / "inputs", repo_records=[repo(1)], model_records=[], paper_records=[]
    )
    stream_landing_volume(spark, inputs, str(tmp_path))
    for path in (tmp_path / "hourly").rglob("*.parquet"):
        path.unlink()
    append_input_files(tmp_path / "inputs", model_records=[model(1, batch_date=day(2))])
    hourly = stream_landing_volume(spark, inputs, str(tmp_path))
    assert collect_sorted_rows(hourly, "source", "record_count") == [
        ("models", 1),
        ("repos", 1),
    ]


def test_input_may_be_partitioned_by_day_and_is_worked_off_in_portions(spark, tmp_path):
    records = make_records_df(spark, "repos", [repo(1), repo(2, batch_date=day(2))])
    records.write.partitionBy("batch_date").parquet(
        str(tmp_path / "repo_records.parquet")
    )
    stream = stream_input(spark, str(tmp_path), "repo_records", files_per_batch=1)
    query = start_upsert_stream(
        stream, REPOS, str(tmp_path), str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1
    assert collect_sorted_rows(
        REPOS.read(spark, str(tmp_path)), "repo_id", "batch_date"
    ) == [(1, day(1)), (2, day(2))]


def test_model_takes_its_downloads_along_to_a_new_task_and_away_when_it_fades(
    spark, tmp_path
):
    def after(record):
        inputs = append_input_files(tmp_path / "inputs", model_records=[record])
        return collect_sorted_rows(stream_task_totals(spark, inputs, str(tmp_path)))

    assert after(model(1, model_id="m", batch_date=day(2))) == [
        ("translation", 1, 500, 0)
    ]
    assert after(
        model(2, model_id="m", batch_date=day(3), pipeline_tag="robotics")
    ) == [("robotics", 1, 500, 0)]
    assert after(model(3, model_id="m", batch_date=day(1), downloads=9000)) == [
        ("robotics", 1, 500, 0)
    ]
    assert after(model(4, model_id="m", batch_date=day(4), downloads=None)) == []


def test_task_totals_sum_only_the_files_that_changed(spark, tmp_path, monkeypatch):
    totals = TaskTotalsAggregator(spark, str(tmp_path))
    read = []
    read_files = DailyTable.read_files
    totals.apply_batch(
        make_records_df(
            spark,
            "models",
            [model(number, batch_date=day(number)) for number in (1, 2, 3)],
        )
    )
    monkeypatch.setattr(
        DailyTable,
        "read_files",
        lambda table, names: read.append(names) or read_files(table, names),
    )
    correction = model(4, model_id="acme/net2", batch_date=day(2), downloads=600)
    totals.apply_batch(make_records_df(spark, "models", [correction]))
    assert [name.split("/")[0] for name in read[-1]] == [f"batch_date={day(2)}"]
    assert collect_sorted_rows(totals.table.read()) == [("translation", 3, 1600, 0)]
