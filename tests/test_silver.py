"""Tests for the silver layer's cleaning rules and load jobs."""

import logging

import pytest

from catalake.outcomes import JobFailed
from catalake.silver import jobs
from catalake.silver.listings import MODELS, PAPERS, REPOS
from tests.comparing import collect_sorted_rows
from tests.samples import (
    append_input_files,
    day,
    get_file_mtimes,
    model,
    paper,
    make_records_df,
    repo,
    make_silver_df,
)


def load(spark, silver_table, records, silver_dir):
    return jobs.load_daily_partitions(
        make_records_df(spark, silver_table.source, records),
        silver_table,
        str(silver_dir),
    )


def stored(spark, silver_table, silver_dir, *columns):
    return collect_sorted_rows(silver_table.read(spark, str(silver_dir)), *columns)


def test_repo_cleaning_fills_nulls_normalizes_strings_and_flags_quality(spark):
    records = [
        repo(1, language=" PyThon ", owner_login=" ABC ", topics=["b", None, "b"]),
        repo(2, stars=None),
        repo(3, language=None, owner_login=None),
        repo(4, repo_id=None),
        repo(5, full_name=None),
    ]
    columns = (
        "repo_id",
        "stars",
        "language",
        "owner_login",
        "license",
        "topics",
        "topics_count",
        "is_high_quality",
    )
    assert collect_sorted_rows(make_silver_df(spark, "repos", records), *columns) == [
        (1, 10, "python", "abc", "Unknown", ["b", None, "b"], 3, True),
        (2, 0, "python", "acme", "Unknown", [], 0, False),
        (3, 10, "unknown", None, "Unknown", [], 0, False),
    ]


def test_repo_deduplication_keeps_most_starred_record_per_day_regardless_of_quality(
    spark,
):
    records = [
        repo(1, repo_id=7, stars=10),
        repo(3, repo_id=7, stars=30),
        repo(2, repo_id=7, stars=30, language=None),
        repo(4, repo_id=7, stars=99, full_name=None),
        repo(6, repo_id=7, stars=0, batch_date=day(2)),
        repo(5, repo_id=7, stars=None, batch_date=day(2)),
    ]
    assert collect_sorted_rows(
        make_silver_df(spark, "repos", records), "record_id", "is_high_quality"
    ) == [(2, False), (5, False)]


def test_model_cleaning_drops_technical_tags_and_requires_over_100_downloads_for_high_quality(
    spark,
):
    tags = [
        "pytorch",
        None,
        "pytorch",
        "region:us",
        "deploy:cloud",
        "base_model:x",
        "en",
        None,
    ]
    records = [
        model(1, tags=tags, downloads=101),
        model(2, downloads=100, author=None),
        model(3, pipeline_tag=None),
    ]
    columns = (
        "record_id",
        "author",
        "tags",
        "clean_tags",
        "tags_count",
        "is_high_quality",
    )
    assert collect_sorted_rows(make_silver_df(spark, "models", records), *columns) == [
        (
            1,
            "acme",
            ["pytorch", None, "region:us", "deploy:cloud", "base_model:x", "en"],
            ["pytorch", "en"],
            2,
            True,
        ),
        (2, "unknown", [], [], 0, False),
        (3, "acme", [], [], 0, False),
    ]


def test_paper_deduplication_keeps_latest_version_across_batches(spark):
    records = [
        paper(1, paper_id="p", updated="n/a", batch_date=day(3)),
        paper(2, paper_id="p", updated="2025-02-01T01:00:00+02:00", batch_date=day(2)),
        paper(
            3,
            paper_id="p",
            updated="2025-02-01",
            authors=["Bo", None, "Ada"],
            categories=["b", "a", "b"],
        ),
        paper(4, authors=None, published="2024-12-31T23:00:00-02:00"),
    ]
    columns = (
        "record_id",
        "pub_year",
        "author_count",
        "authors_str",
        "is_cross_disciplinary",
        "is_high_quality",
    )
    assert collect_sorted_rows(make_silver_df(spark, "papers", records), *columns) == [
        (3, 2025, 3, "Bo, Ada", True, True),
        (4, 2025, 0, "", False, False),
    ]


def test_load_reports_metrics_and_adds_ingestion_timestamp(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "catalake")
    metrics = load(spark, REPOS, [repo(1), repo(1), repo(2, full_name=None)], tmp_path)
    assert (metrics.raw_count, metrics.silver_count, metrics.null_pct["full_name"]) == (
        3,
        1,
        33.33,
    )
    assert "repos: 3 raw, 1 kept, 2 dropped" in caplog.text
    assert (tmp_path / "repos" / "batch_date=2025-03-01").is_dir()
    assert stored(spark, REPOS, tmp_path, "silver_ingested_at") != [(None,)]


def test_load_overwrites_only_partitions_present_in_input(spark, tmp_path):
    load(
        spark,
        MODELS,
        [model(1), model(2, batch_date=day(2)), model(3, batch_date=day(3))],
        tmp_path,
    )
    for _ in range(2):
        load(
            spark,
            MODELS,
            [model(4, batch_date=day(2)), model(5, model_id=None, batch_date=day(3))],
            tmp_path,
        )
        assert stored(spark, MODELS, tmp_path, "record_id") == [(1,), (4,)]
    assert collect_sorted_rows(
        MODELS.read(spark, str(tmp_path), "latest"), "record_id"
    ) == [(4,)]
    assert collect_sorted_rows(
        MODELS.read(spark, str(tmp_path), day(1)), "record_id"
    ) == [(1,)]


def test_incremental_load_deduplicates_papers_across_partitions(spark, tmp_path):
    load(
        spark,
        PAPERS,
        [paper(1, paper_id="a"), paper(2, paper_id="b", updated="2025-02-01")],
        tmp_path,
    )
    next_batch = [
        paper(3, paper_id="a", updated="2025-01-01", batch_date=day(2)),
        paper(4, paper_id="b", updated="2025-01-01", batch_date=day(2)),
    ]
    for _ in range(2):
        assert load(spark, PAPERS, next_batch, tmp_path).silver_count == 1
        assert stored(spark, PAPERS, tmp_path, "paper_id", "batch_date") == [
            ("a", day(2)),
            ("b", day(1)),
        ]


def test_backfill_loads_late_records_only_within_date_range(spark, tmp_path):
    silver_dir = tmp_path / "silver"
    on_time_records = [repo(1), repo(2, batch_date=day(2)), repo(3, batch_date=day(4))]
    late_records = [
        repo(4),
        repo(5, repo_id=2, stars=50, batch_date=day(2)),
        repo(6, batch_date=day(3)),
    ]
    load(spark, REPOS, on_time_records, silver_dir)
    load(spark, MODELS, [model(1)], silver_dir)
    mtimes_before = get_file_mtimes(silver_dir / "repos" / "batch_date=2025-03-01")
    input_dir = append_input_files(
        tmp_path / "inputs",
        repo_records=on_time_records + late_records,
        model_records=[model(1)],
    )

    result = jobs.run_backfill(spark, input_dir, str(silver_dir), day(2), day(3))
    assert collect_sorted_rows(result.report) == [
        ("models", day(1), 1, 1, 500, False),
        ("repos", day(1), 1, 1, 10, False),
        ("repos", day(2), 1, 1, 50, True),
        ("repos", day(3), 0, 1, 10, True),
        ("repos", day(4), 1, 1, 10, False),
    ]
    jobs.run_backfill(spark, input_dir, str(silver_dir), day(2), day(3))
    assert stored(spark, REPOS, silver_dir, "record_id") == [(1,), (3,), (5,), (6,)]
    assert (
        get_file_mtimes(silver_dir / "repos" / "batch_date=2025-03-01") == mtimes_before
    )


def test_backfill_rejects_reversed_date_range(spark, tmp_path):
    with pytest.raises(ValueError, match="holds no day"):
        jobs.backfill(
            make_records_df(spark, "repos", []), REPOS, str(tmp_path), day(2), day(1)
        )


def test_unreadable_source_failure_is_isolated_and_empty_source_succeeds(
    spark, tmp_path
):
    input_dir = append_input_files(
        tmp_path / "inputs", repo_records=[repo(1), repo(1), repo(2)], paper_records=[]
    )
    result = jobs.run_silver(spark, input_dir, str(tmp_path / "silver"))
    assert collect_sorted_rows(result.report) == [
        ("models", "failed", None, None, None, None, None),
        ("papers", "success", 0, 0, 0, 0.0, 100.0),
        ("repos", "success", 3, 2, 1, 66.7, 33.3),
    ]
    assert PAPERS.read(spark, str(tmp_path / "silver")).isEmpty()
    with pytest.raises(JobFailed, match="models"):
        result.raise_on_failure()
