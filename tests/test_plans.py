"""Tests for multi-layer pipeline runs: quality gates, resuming, reruns and reprocessing."""

import pytest

from catalake.gold.jobs import kpi_history, read_gold
from catalake.outcomes import FAILED, SUCCESS, StepOutcome
from catalake.plans import incremental, queries, stages
from catalake.plans.daily import load_silver_incremental, run_daily
from catalake.plans.reprocess import run_rebuild, run_reprocess
from catalake.plans.stages import Stage, run_stages
from catalake.raw.jobs import ingest_source
from catalake.serving.dimensions import REPOSITORY_DIMENSION
from catalake.serving.jobs import fact_table
from catalake.silver.jobs import load_daily_partitions
from catalake.silver.listings import SILVER_TABLES, PAPERS, REPOS
from catalake.sources.lake import Lake
from tests.comparing import get_expected_rows, collect_sorted_rows
from tests.samples import (
    day,
    envelope,
    get_file_mtimes,
    make_valid_hits,
    make_hit,
    make_input_df,
    make_records_df,
    repo,
    drop_landing_columns,
    write_files,
)


def daily(spark, lake_dir, hits, run_date):
    return run_daily(make_input_df(spark, "search_hits", hits), run_date, str(lake_dir))


def test_run_resumes_from_failed_stage_and_restarts_after_success(spark, tmp_path):
    calls = []
    statuses = {"first": SUCCESS, "second": FAILED, "third": SUCCESS}

    def make_stage(name):
        def run():
            calls.append(name)
            return [StepOutcome("table", statuses[name], len(calls))]

        return Stage(name, ["table"], run)

    def run_pipeline(resume=True):
        calls.clear()
        return collect_sorted_rows(
            run_stages(
                spark,
                list(map(make_stage, statuses)),
                str(tmp_path / "run.json"),
                resume,
            ).report
        )

    assert run_pipeline() == [
        ("first", "table", SUCCESS, 1),
        ("second", "table", FAILED, 2),
        ("third", "table", "skipped", None),
    ]
    run_pipeline(resume=False)
    assert calls == ["first", "second"]
    statuses["second"] = SUCCESS
    assert run_pipeline()[0] == ("first", "table", SUCCESS, 1)
    assert calls == ["second", "third"]
    run_pipeline()
    assert calls == ["first", "second", "third"]


def test_daily_runs_enforce_quality_gate_catch_up_and_skip_processed_partitions(
    spark, tmp_path
):
    def read_serving_kpis():
        kpis_df = fact_table(
            spark, Lake(str(tmp_path)).serving, "fact_executive_kpis"
        ).read()
        return collect_sorted_rows(
            kpis_df, "batch_date", "total_repos", "total_models", "total_papers"
        )

    low_volume_result = daily(spark, tmp_path, make_valid_hits(day(1))[:-1], day(1))
    assert [failure.name for failure in low_volume_result.failures] == ["raw/papers"]
    assert (
        collect_sorted_rows(
            low_volume_result.report.filter("stage <> 'raw'"), "status", "row_count"
        )
        == [("skipped", None)] * 24
    )
    assert not (tmp_path / "silver").exists()

    report = collect_sorted_rows(
        daily(spark, tmp_path, make_valid_hits(day(2)), day(2)).report
    )
    assert {status for _, _, status, _ in report} == {SUCCESS}
    assert read_serving_kpis() == [(day(2), 100, 100, 99)]

    mtimes_before = get_file_mtimes(
        tmp_path / "silver" / "repos" / f"batch_date={day(1)}"
    )
    assert (
        collect_sorted_rows(
            daily(spark, tmp_path, make_valid_hits(day(2)), day(2)).report
        )
        == report
    )
    assert read_serving_kpis() == [(day(2), 100, 100, 99)]
    assert (
        get_file_mtimes(tmp_path / "silver" / "repos" / f"batch_date={day(1)}")
        == mtimes_before
    )


def test_previous_paper_version_is_restored_when_reingested_day_omits_revision(
    spark, tmp_path
):
    lake = Lake(str(tmp_path))

    def ingest_and_load(hit_id, batch_date, **payload):
        ingest_source(
            make_input_df(
                spark, "search_hits", [make_hit(hit_id, "papers", payload, batch_date)]
            ),
            lake.root,
            "papers",
        )
        row_count = load_silver_incremental(spark, lake, PAPERS).rows
        return row_count, collect_sorted_rows(
            PAPERS.read(spark, lake.silver), "paper_id", "title"
        )

    ingest_and_load(1, day(1), entry_id="a", title="draft")
    assert ingest_and_load(
        2, day(2), entry_id="a", title="final", updated="2025-01-01"
    ) == (1, [("a", "final")])

    first_partition_path = PAPERS.table(spark, lake.silver).day_path(day(1))
    mtimes_before = get_file_mtimes(first_partition_path)
    assert ingest_and_load(
        2, day(2), entry_id="a", title="final", updated="2025-01-01"
    ) == (1, [("a", "final")])
    assert get_file_mtimes(first_partition_path) == mtimes_before

    assert ingest_and_load(3, day(2), entry_id="b", title="other") == (
        2,
        [("a", "draft"), ("b", "other")],
    )


def test_reprocess_replaces_existing_data_and_preserves_landed_files(spark, tmp_path):
    lake = Lake(str(tmp_path))
    load_daily_partitions(
        make_records_df(spark, "repos", [repo(1, batch_date=day(9))]),
        REPOS,
        lake.silver,
    )
    duplicates = [
        drop_landing_columns(repo(1, full_name=name))
        for name in ("first/seen", "also/first", "also/later")
    ]
    # The truncated file is synthetic test data.
    write_files(
        tmp_path / "landed",
        {
            "a/repos_2025-03-01.10.json": envelope("repos", duplicates[2:]),
            "b/repos_2025-03-01.9.json": envelope("repos", duplicates[:2]),
            "b/repos_2025-03-02.11.json": envelope("repos", 3, day(2))[:-9],
            "b/models_2025-03-01.12.json": envelope("models", 2),
        },
    )
    mtimes_before = get_file_mtimes(lake.landed)

    for _ in range(2):
        run_reprocess(spark, lake.root).raise_on_failure()
        kpis_df = read_gold(spark, lake.gold, "executive_kpis")
        kpi_rows = collect_sorted_rows(
            kpis_df, "batch_date", "top_repo_name", "total_models", "total_papers"
        )
        assert kpi_rows == [(day(1), "first/seen", 2, 0)]
    assert get_file_mtimes(lake.landed) == mtimes_before


def test_rerun_after_failed_fact_load_uses_corrected_hits(spark, tmp_path):
    empty_id_hit = make_hit(1, "models", {"id": "", "downloads": 9000})
    failures = daily(
        spark, tmp_path, [empty_id_hit, *make_valid_hits(day(1))], day(1)
    ).failures
    assert [failure.name for failure in failures] == [
        "serving/fact_model_metrics",
        "serving/fact_author_leaderboard",
    ]
    daily(spark, tmp_path, make_valid_hits(day(1), 70), day(1)).raise_on_failure()
    leaderboard_df = fact_table(
        spark, Lake(str(tmp_path)).serving, "fact_author_leaderboard"
    ).read()
    assert collect_sorted_rows(leaderboard_df, "author", "model_count") == [
        ("acme", 70)
    ]


def test_interrupted_run_resumes_only_if_input_is_unchanged(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    def get_raw_mtimes_after_interrupted_run(hits_per_source):
        with pytest.raises(KeyboardInterrupt):
            daily(spark, tmp_path, make_valid_hits(day(1), hits_per_source), day(1))
        return get_file_mtimes(tmp_path / "raw")

    monkeypatch.setattr(stages, "run_gold", interrupt)
    assert (
        get_raw_mtimes_after_interrupted_run(50)
        == get_raw_mtimes_after_interrupted_run(50)
        != get_raw_mtimes_after_interrupted_run(51)
    )
    assert REPOS.read(spark, Lake(str(tmp_path)).silver).count() == 51


def test_rebuild_applies_new_rules_to_processed_partitions(spark, tmp_path):
    lake = Lake(str(tmp_path))
    daily(spark, tmp_path, make_valid_hits(day(1)) + make_valid_hits(day(2)), day(2))
    mtimes_before = get_file_mtimes(lake.raw)
    result = run_rebuild(
        spark, lake.root, SILVER_TABLES | {"repos": REPOS.with_quality_limit(40)}
    )
    report = {row[:2]: row[2:] for row in collect_sorted_rows(result.report)}
    assert len(report) == 24 and not result.failures
    assert report["silver", "repos"] == (SUCCESS, 100, 100, 100, 20)
    assert (
        report["gold", "top_repos"]
        == report["serving", "fact_repo_trends"]
        == (SUCCESS, 100, 20, None, None)
    )
    assert get_file_mtimes(lake.raw) == mtimes_before
    assert load_silver_incremental(spark, lake, REPOS).days_read == []
    with pytest.raises(FileNotFoundError):
        run_rebuild(spark, str(tmp_path / "elsewhere"))


def test_incremental_runs_catch_up_resume_and_apply_corrections(
    spark, tmp_path, monkeypatch
):
    lake = Lake(str(tmp_path))
    update_history = incremental.update_history
    revised_hit = make_hit(
        1,
        "papers",
        {"entry_id": "abs/1.0", "title": "Short", "updated": "2025-03-03"},
        day(3),
    )
    hits = [
        *make_valid_hits(day(1), 51),
        *make_valid_hits(day(2))[:-1],
        *make_valid_hits(day(3), 52),
        revised_hit,
    ]

    def run(hits, *day_numbers):
        result = incremental.run_days(
            make_input_df(spark, "search_hits", hits), map(day, day_numbers), lake.root
        )
        return result, {
            (row[0].day, *row[1:3]): row[3:]
            for row in collect_sorted_rows(result.report)
        }

    def interrupt_on_third_day(spark, lake):
        if day(3) in REPOS.table(spark, lake.silver).days():
            raise KeyboardInterrupt
        return update_history(spark, lake)

    def format_dates(*day_numbers):
        return [str(day(n)) for n in day_numbers]

    def get_daily_paper_counts():
        return [
            count
            for _, count in collect_sorted_rows(
                kpi_history(spark, lake.gold).read(), "batch_date", "total_papers"
            )
        ]

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(incremental, "update_history", interrupt_on_third_day)
        run(hits, 1, 2, 3)
    mtimes_before = get_file_mtimes(lake.raw) | get_file_mtimes(lake.silver)
    result, report = run(hits, 1, 2, 3)
    assert get_file_mtimes(lake.raw) | get_file_mtimes(lake.silver) == mtimes_before
    assert len(report) == 90 and [failure.name for failure in result.failures] == [
        f"raw/papers on {day(2)}"
    ]
    assert report[2, "silver", "repos"] == ("skipped", 51, [], [])
    assert report[2, "history", "daily_kpis"] == ("skipped", 1, None, None)
    assert report[3, "silver", "repos"] == (
        SUCCESS,
        153,
        format_dates(2, 3),
        format_dates(2, 3),
    )
    assert report[3, "silver", "papers"] == (
        SUCCESS,
        152,
        format_dates(2, 3),
        format_dates(1, 2, 3),
    )
    assert report[3, "history", "dim_repositories"] == (SUCCESS, 52, None, None)
    assert get_daily_paper_counts() == [50, 49, 52]

    # The corrected batch omits the paper revision, one previously seen repository and one new repository.
    _, report = run(make_valid_hits(day(3)), 3)
    assert report[3, "silver", "repos"] == (
        SUCCESS,
        151,
        format_dates(3),
        format_dates(3),
    )
    assert get_daily_paper_counts() == [51, 49, 50]
    dimension_df = REPOSITORY_DIMENSION.table(spark, lake.serving).read()
    assert collect_sorted_rows(dimension_df.groupBy("batch_date").count()) == [
        (day(1), 1),
        (day(3), 50),
    ]
    assert dimension_df.select("inserted_at").distinct().count() == 1


def test_incremental_run_matches_full_run_on_sample_data(spark, data_dirs):
    report = queries.incremental_daily_run(spark, data_dirs["sample"]).collect()
    latest_date = max(row.run_date for row in report)
    latest_rows = {
        (row.stage, row.table_name): row
        for row in report
        if row.run_date == latest_date
    }
    for expected in get_expected_rows("daily_run", data_dirs["sample"]):
        actual = latest_rows[expected["stage"], expected["table_name"]]
        assert actual.status == expected["status"]
        assert actual.status == FAILED or actual.row_count == expected["row_count"]
