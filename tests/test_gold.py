"""Tests for the gold tables, using hand-computed cases, and for the jobs that write them."""

import pytest

from catalake.gold import jobs, kpis, models, papers, queries, repos
from catalake.silver.jobs import run_silver
from tests.comparing import collect_sorted_rows
from tests.samples import append_input_files, day, model, paper, repo, make_silver_df


@pytest.fixture(scope="module")
def silver_dir(spark, tmp_path_factory):
    """Write silver tables for two days and return their directory. The second day has no models."""
    lake_dir = tmp_path_factory.mktemp("lake")
    input_dir = append_input_files(
        lake_dir,
        repo_records=[
            repo(1, repo_id=7),
            repo(2, repo_id=7, stars=20, batch_date=day(2)),
        ],
        model_records=[model(1)],
        paper_records=[paper(1), paper(2, batch_date=day(2))],
    )
    run_silver(spark, input_dir, str(lake_dir / "silver")).raise_on_failure()
    return str(lake_dir / "silver")


def test_top_repos_are_ranked_before_applying_limit(spark):
    records = [
        repo(1, stars=5, forks=2),
        repo(2, stars=5),
        repo(4, stars=2),
        repo(3, stars=2),
        repo(5, stars=1),
    ]
    top_df = repos.top_repos(
        make_silver_df(spark, "repos", [*records, repo(6, stars=99, language=None)]),
        limit=3,
    )
    assert collect_sorted_rows(
        top_df,
        "full_name",
        "engagement_score",
        "engagement_rank",
        "engagement_percentile",
    ) == [
        ("acme/tool1", 9, 1, 1.0),
        ("acme/tool2", 5, 2, 0.75),
        ("acme/tool3", 2, 3, 0.25),
    ]


def test_single_repo_has_percentile_zero(spark):
    assert collect_sorted_rows(
        repos.top_repos(make_silver_df(spark, "repos", [repo(1)])),
        "engagement_percentile",
    ) == [(0.0,)]


def test_cumulative_language_share_breaks_ties_by_name(spark):
    records = [
        repo(i, language=language) for i, language in enumerate(["Rust", "Go", "C"])
    ]
    stats_df = repos.language_stats(make_silver_df(spark, "repos", records))
    assert collect_sorted_rows(
        stats_df, "language", "language_rank", "cumulative_share"
    ) == [
        ("c", 1, 0.3333),
        ("go", 1, 0.6667),
        ("rust", 1, 1.0),
    ]


def test_topic_averages_are_truncated_and_org_averages_rounded(spark):
    records = [
        repo(i, stars=stars, topics=["ai", "nlp"], owner_type="Organization")
        for i, stars in enumerate([1, 2, 4, 4])
    ]
    silver_df = make_silver_df(spark, "repos", records)
    assert collect_sorted_rows(repos.topic_trends(silver_df)) == [("nlp", 4, 11, 2, 1)]
    assert collect_sorted_rows(repos.org_leaderboard(silver_df)) == [
        ("acme", 4, 11, 0, 4, 3.0, 1)
    ]


def test_top_models_keep_ties_and_split_them_between_quartiles(spark):
    downloads = {1: 900, 2: 900, 3: 900, 4: 200, 5: 300}
    records = [model(i, downloads=count) for i, count in downloads.items()]
    records.append(model(6, downloads=250, pipeline_tag="summarization"))
    top_df = models.top_models(
        make_silver_df(spark, "models", records), ranks_per_task=1
    )
    assert collect_sorted_rows(
        top_df, "model_id", "rank_in_category", "global_rank", "download_quartile"
    ) == [
        ("acme/net1", 1, 1, 2),
        ("acme/net2", 1, 1, 3),
        ("acme/net3", 1, 1, 4),
        ("acme/net6", 1, 3, 1),
    ]


def test_influence_score_weights_likes_by_log_downloads(spark):
    records = [
        model(1, downloads=999, likes=5),
        model(2, author="bot", downloads=10**9, likes=1),
    ]
    leaderboard_df = models.author_leaderboard(make_silver_df(spark, "models", records))
    assert collect_sorted_rows(
        leaderboard_df, "author", "influence_score", "download_rank"
    ) == [("acme", 15.0, 2), ("bot", 9.0, 1)]


def test_categories_are_labeled_and_combinations_preserve_case(spark):
    records = [
        paper(1, categories=["cs.CV", "cs.AI", "cs.CV"]),
        paper(
            2,
            categories=["cs.AI", "cs.CV"],
            primary_category="cs.RO",
            authors=["Ada", "Bo"],
        ),
    ]
    silver_df = make_silver_df(spark, "papers", records)
    assert collect_sorted_rows(papers.category_trends(silver_df), "category_label") == [
        ("Artificial Intelligence",),
        ("CS.RO",),
    ]
    assert collect_sorted_rows(papers.cross_disciplinary(silver_df)) == [
        ("cs.AI + cs.CV", 2, 1, 1)
    ]
    assert collect_sorted_rows(papers.prolific_authors(silver_df)) == [
        ("Ada", 2, 2, 1, ["CS.AI", "CS.RO"], "CS.AI, CS.RO")
    ]


def test_kpi_row_is_returned_when_source_has_no_high_quality_rows(spark):
    kpis_df = kpis.executive_kpis(
        make_silver_df(
            spark, "repos", [repo(2), repo(1), repo(3, stars=0, batch_date=day(5))]
        ),
        make_silver_df(spark, "models", [model(1, downloads=1)]),
        make_silver_df(spark, "papers", []),
    )
    columns = (
        "batch_date",
        "top_repo_name",
        "total_models",
        "total_downloads",
        "top_model_id",
        "unique_categories",
    )
    assert collect_sorted_rows(kpis_df, *columns) == [
        (day(5), "acme/tool1", 0, None, None, 0)
    ]


def test_latest_batch_top_repos_accepts_explicit_date(spark, tmp_path):
    input_dir = append_input_files(
        tmp_path, repo_records=[repo(1), repo(2, batch_date=day(2))]
    )
    assert collect_sorted_rows(
        queries.latest_batch_top_repos(spark, input_dir, day(1)), "repo_id"
    ) == [(1,)]


def test_gold_run_overwrites_and_timestamps_unpartitioned_tables(
    spark, silver_dir, tmp_path
):
    jobs.run_gold(spark, silver_dir, str(tmp_path)).raise_on_failure()
    assert jobs.read_gold(spark, str(tmp_path), "top_repos").count() == 2

    jobs.run_gold(spark, silver_dir, str(tmp_path), batch="latest").raise_on_failure()
    assert collect_sorted_rows(
        jobs.read_gold(spark, str(tmp_path), "top_repos"), "stars"
    ) == [(20,)]
    for name in jobs.GOLD_TABLES:
        assert not any(path.is_dir() for path in (tmp_path / name).iterdir())
        assert (
            spark.read.parquet(str(tmp_path / name))
            .filter("gold_created_at IS NULL")
            .isEmpty()
        )


def test_missing_silver_table_fails_only_dependent_gold_tables(spark, tmp_path):
    run_silver(
        spark,
        append_input_files(tmp_path, repo_records=[repo(1)], paper_records=[]),
        str(tmp_path / "silver"),
    )
    result = jobs.run_gold(spark, str(tmp_path / "silver"), str(tmp_path / "gold"))
    assert set(collect_sorted_rows(result.report, "job", "status")) == {
        ("repo_trends", "success"),
        ("model_metrics", "failed"),
        ("research_trends", "success"),
        ("executive_metrics", "failed"),
    }
    assert len(result.failures) == 4


def test_kpi_history_upserts_by_batch_date(spark, silver_dir, tmp_path):
    history = jobs.kpi_history(spark, str(tmp_path))
    jobs.run_kpi_history(spark, silver_dir, str(tmp_path), "latest").raise_on_failure()
    assert collect_sorted_rows(
        history.read(), "batch_date", "total_stars", "total_models"
    ) == [(day(2), 20, 0)]
    for batch in (day(1), "all"):
        jobs.run_kpi_history(spark, silver_dir, str(tmp_path), batch).raise_on_failure()
        daily_kpis = collect_sorted_rows(
            history.read(), "batch_date", "total_stars", "total_models"
        )
        assert daily_kpis == [(day(1), 10, 1), (day(2), 20, 0)]


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    jobs.write_gold(spark.range(6, numPartitions=3), str(tmp_path), "table")
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "if(id < 8, id, raise_error('made to fail')) AS id"
    )
    with pytest.raises(Exception, match="made to fail"):
        jobs.write_gold(failing_df, str(tmp_path), "table")
    assert jobs.read_gold(spark, str(tmp_path), "table").count() == 6
    for row_count in (1, 0):
        assert (
            jobs.write_gold(spark.range(row_count), str(tmp_path), "table") == row_count
        )
        assert spark.read.parquet(str(tmp_path / "table")).count() == row_count
