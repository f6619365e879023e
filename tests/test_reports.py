"""Tests for report queries, using small synthetic inputs and manually calculated expected rows."""

from datetime import UTC, datetime

import pytest

from catalake.catalog import discover_queries
from catalake.sources.inputs import INPUT_TABLES
from tests.comparing import collect_sorted_rows
from tests.samples import append_input_files, day, make_hit, model, paper, repo


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query and collects its sorted rows. Omitted input tables default to empty."""

    def run_query(query_name, **tables):
        return collect_sorted_rows(
            discover_queries()[query_name](
                spark,
                append_input_files(
                    tmp_path, **dict.fromkeys(INPUT_TABLES, ()) | tables
                ),
            )
        )

    return run_query


def listed(repo_id, day_number, **fields):
    return repo(
        100 * repo_id + day_number,
        **{
            "repo_id": repo_id,
            "batch_date": day(day_number),
            "full_name": f"r/{repo_id}",
        }
        | fields,
    )


def test_task_summary(report):
    records = [
        model(1, pipeline_tag=" B", downloads=101, likes=None),
        model(2, pipeline_tag="b", downloads=200, likes=3),
        model(3, pipeline_tag="a", downloads=301, likes=1),
        model(4, pipeline_tag="c", downloads=198),
        model(5, pipeline_tag="c", downloads=100),
        model(6, pipeline_tag=None),
    ]
    assert report("task_summary", model_records=records) == [
        ("a", 1, 301, 1, 301, 301, 1, None, 37.63),
        ("b", 2, 301, 3, 150, 200, 1, 301, 37.63),
        ("c", 1, 198, 0, 198, 198, 2, 301, 24.75),
    ]


def test_kpis_long(report):
    repos = [
        repo(1, full_name="b", forks=None),
        repo(2, full_name="a", forks=4, owner_login=None),
        repo(3, stars=0),
    ]
    papers = [
        paper(1, authors=["x", "y"], categories=["p", "q"]),
        paper(2, primary_category=None),
    ]
    assert report(
        "kpis_long",
        repo_records=repos,
        model_records=[model(1, downloads=100)],
        paper_records=papers,
    ) == [
        ("models", "max_model_downloads", None, None),
        ("models", "top_model_downloads_val", None, None),
        ("models", "top_model_id", None, None),
        ("models", "total_downloads", None, None),
        ("models", "total_likes", None, None),
        ("models", "total_models", 0, None),
        ("models", "unique_authors", 0, None),
        ("models", "unique_pipeline_types", 0, None),
        ("papers", "avg_authors_per_paper", 1.5, None),
        ("papers", "cross_disciplinary_papers", 1, None),
        ("papers", "top_research_category", None, "CS.AI"),
        ("papers", "total_papers", 2, None),
        ("papers", "unique_categories", 1, None),
        ("repos", "max_repo_stars", 10, None),
        ("repos", "top_repo_name", None, "a"),
        ("repos", "top_repo_stars", 10, None),
        ("repos", "total_forks", 4, None),
        ("repos", "total_repos", 2, None),
        ("repos", "total_stars", 20, None),
        ("repos", "unique_languages", 1, None),
        ("repos", "unique_owners", 1, None),
    ]


def test_dropped_records(report):
    repos = [
        repo(1),
        repo(1),
        repo(1),
        repo(2, repo_id=1),
        repo(2, repo_id=1),
        repo(3, full_name=None),
        repo(4),
    ]
    papers = [
        paper(1, paper_id="p"),
        paper(2, paper_id="p", updated="2025-01-01", batch_date=day(2)),
    ]
    assert report("dropped_records", repo_records=repos, paper_records=papers) == [
        ("papers", 1, day(1), "superseded", 1, 2),
        ("repos", 1, day(1), "repeated", 2, 1),
        ("repos", 2, day(1), "superseded", 2, 1),
        ("repos", 3, day(1), "missing_key", 1, None),
    ]


def test_raw_batch_quality(report):
    blank_fields = {
        "model_id": "",
        "author": None,
        "pipeline_tag": None,
        "downloads": 0,
        "tags": [],
        "batch_date": day(3),
    }
    models = [model(1, **blank_fields), model(2, **blank_fields | {"author": " "})]
    tables = {
        "repo_records": [repo(1)] * 50,
        "model_records": models,
        "paper_records": [paper(1)] * 49,
    }
    assert report("raw_batch_quality", **tables) == [
        ("models", day(1), 0, 0, 0, "missing"),
        ("models", day(2), 0, 0, 0, "missing"),
        ("models", day(3), 2, 1, 1, "too_few_records"),
        ("papers", day(1), 49, 0, 0, "too_few_records"),
        ("papers", day(2), 0, 0, 0, "missing"),
        ("papers", day(3), 0, 0, 0, "missing"),
        ("repos", day(1), 50, 0, 0, "ok"),
        ("repos", day(2), 0, 0, 0, "missing"),
        ("repos", day(3), 0, 0, 0, "missing"),
    ]


def test_quality_funnel(report):
    end_of_day = datetime(2025, 3, 1, 23, 59, 59, tzinfo=UTC)
    midnight = datetime(2025, 3, 2, tzinfo=UTC)
    records = [
        repo(1, ingested_at=end_of_day),
        repo(2, repo_id=1, ingested_at=midnight),
        repo(3, stars=None, ingested_at=midnight),
        repo(4, repo_id=None),
    ]
    assert report("quality_funnel", repo_records=records) == [
        ("repos", day(1), 4, 3, 2, 1, 1)
    ]


def test_search_term_yield(report):
    first_hit = make_hit(1, "repos", {"id": 7}, term="a")
    hits = [
        make_hit(2, "repos", {"id": 7}, term="b"),
        first_hit,
        first_hit,
        make_hit(3, "repos", {"id": None}, term="b"),
    ]
    hits += [
        make_hit(4, "repos", '{"id": 8', term="a"),
        make_hit(5, "repos", {"id": 7}, day(2), "b"),
    ]
    assert report("search_term_yield", search_hits=hits) == [
        ("repos", day(1), "a", 2, 1, 0, 1),
        ("repos", day(1), "b", 2, 0, 1, 1),
        ("repos", day(2), "b", 1, 1, 0, 0),
    ]


def test_daily_topic_trends(report):
    records = [
        listed(1, 1, topics=["nlp", "web", "ai", None]),
        listed(1, 3, topics=["nlp", "nlp", "new"]),
        listed(2, 3, topics=["web"], stars=1),
        listed(1, 4, topics=None),
        listed(1, 5, topics=["nlp"]),
    ]
    assert report("daily_topic_trends", repo_records=records) == [
        ("new", day(3), 1, 10, 2, 1),
        ("nlp", day(1), 1, 10, 1, None),
        ("nlp", day(3), 2, 20, 1, 1),
        ("nlp", day(5), 1, 10, 1, 1),
        ("web", day(1), 1, 10, 1, None),
        ("web", day(3), 1, 1, 2, 0),
    ]


def test_trending_repos(report):
    stars = {
        (2, 1): 10,
        (2, 9): 26,
        (1, 1): 1,
        (1, 2): 10,
        (1, 3): 99,
        (1, 9): 24,
        (3, 2): 8,
        (3, 9): 1,
    }
    stars |= {(4, 1): None, (4, 3): 1, (4, 9): 500}
    assert report(
        "trending_repos",
        repo_records=[listed(*key, stars=count) for key, count in stars.items()],
    ) == [
        (day(9), 1, "r/1", 24, day(2), 10, 2.0, 1),
        (day(9), 2, "r/2", 26, day(1), 10, 2.0, 2),
        (day(9), 3, "r/3", 1, day(2), 8, -1.0, 3),
    ]


def test_repo_batch_changes(report):
    records = [
        listed(1, 1),
        listed(2, 1),
        listed(1, 3, stars=None),
        listed(3, 3),
        listed(3, 3),
        listed(2, 4),
    ]
    assert report("repo_batch_changes", repo_records=records) == [
        (day(1), None, 2, 0, 0, 0, 0),
        (day(3), day(1), 1, 0, 1, 1, -10),
        (day(4), day(3), 0, 1, 0, 2, 0),
    ]


def test_repo_attribute_history(report):
    owners = {1: "acme", 3: " ACME", 4: None, 5: None, 6: "acme"}
    records = [
        listed(1, day_number, owner_login=owner) for day_number, owner in owners.items()
    ]
    later_duplicate = repo(999, repo_id=1, batch_date=day(6), owner_login="other")
    assert report(
        "repo_attribute_history", repo_records=[later_duplicate, *records]
    ) == [
        (1, 1, "r/1", "acme", "python", "Unknown", day(1), day(4), 2),
        (1, 2, "r/1", None, "python", "Unknown", day(4), day(6), 2),
        (1, 3, "r/1", "acme", "python", "Unknown", day(6), None, 1),
    ]


def test_model_download_growth(report):
    downloads = {6: 150, 1: 200, 2: 100, 3: None, 5: 150}
    records = [
        model(day_number, model_id="m", batch_date=day(day_number), downloads=count)
        for day_number, count in downloads.items()
    ]
    assert report("model_download_growth", model_records=records * 2) == [
        ("m", day(1), 200, None, None, None),
        ("m", day(5), 150, day(1), 200, -0.25),
        ("m", day(6), 150, day(5), 150, 0.0),
    ]


def test_task_downloads_pivot(report):
    records = [
        model(1, pipeline_tag="Text-Generation", downloads=101),
        model(2, model_id="acme/net1", downloads=101),
        model(3, pipeline_tag="text_to_image"),
        model(4, pipeline_tag="text-to-image", batch_date=day(2)),
        model(5, pipeline_tag=None, batch_date=day(2)),
        model(6, downloads=100, batch_date=day(3)),
    ]
    assert report("task_downloads_pivot", model_records=records) == [
        (day(1), 101, *[None] * 9, 500),
        (day(2), *[None] * 9, 500, None),
    ]


def test_publisher_footprint(report):
    repos = [
        listed(1, 1, owner_login="old"),
        listed(1, 2),
        listed(2, 1, stars=None),
        listed(3, 1, owner_login="solo"),
    ]
    repos += [listed(4, 1), listed(4, 2, owner_login=None)]
    models = [
        model(1, author=" Acme "),
        model(2, model_id="acme/net1", author="tied"),
        model(3, author=None),
    ]
    assert report(
        "publisher_footprint",
        repo_records=repos,
        model_records=[*models, model(4, author="lab")],
    ) == [
        ("acme", 2, 10, 1, 500, "both"),
        ("lab", 0, 0, 1, 500, "models_only"),
        ("solo", 1, 10, 0, 0, "repos_only"),
    ]


def test_paper_model_adoption(report):
    models = [
        model(1, tags=["paper:1", "paper:1", "Paper:3", "paper:01"]),
        model(2, tags=["paper:1"], downloads=None),
    ]
    updated_by_id = {
        "abs/1v3": "2025-02-01",
        "abs/1v2": "2025-02-01",
        "1": None,
        "abs/3v1": None,
    }
    papers = [
        paper(record_id, paper_id=paper_id, updated=updated_by_id[paper_id])
        for record_id, paper_id in enumerate(updated_by_id)
    ]
    assert report(
        "paper_model_adoption", model_records=models, paper_records=papers
    ) == [
        ("01", None, None, None, 1, 500),
        ("1", "abs/1v2", "A long enough title", "CS.AI", 2, 500),
    ]


def test_monthly_paper_trend(report):
    timestamps = [
        "2025-01-01T00:30:00+01:00",
        "2024-12-31T23:59:59Z",
        "2025-01-01",
        "2025-13-01",
        None,
    ]
    records = [
        paper(record_id, published=timestamp)
        for record_id, timestamp in enumerate(timestamps)
    ]
    assert report(
        "monthly_paper_trend",
        paper_records=records + [paper(9, primary_category=None)] * 2,
    ) == [
        (2024, 12, "cs.AI", 2),
        (2025, 1, None, 2),
        (2025, 1, "cs.AI", 1),
    ]


def test_repo_size_categories(report):
    counts = [(999, 1), (1000, 0), (9999, None), (10_000, 3), (None, 5), (1, 2**62)]
    records = [
        repo(record_id, stars=stars, forks=forks)
        for record_id, (stars, forks) in enumerate(counts)
    ]
    assert [
        row[-2:]
        for row in report("repo_size_categories", repo_records=[records[0], *records])
    ] == [
        (1001, "small"),
        (1001, "small"),
        (1000, "medium"),
        (None, "medium"),
        (10_006, "large"),
        (None, "small"),
        (None, "small"),
    ]


def test_overflowing_score_is_null_and_ranks_last(report):
    ranked_rows = report("top_repos", repo_records=[repo(1, forks=2**62), repo(2)])
    assert [(row[5], *row[-2:]) for row in ranked_rows] == [
        (None, 2, 0.0),
        (10, 1, 1.0),
    ]
