"""Tests for loading, validating, querying and exporting the serving layer."""

import csv
from datetime import datetime

import duckdb
import pytest

from catalake.gold.jobs import write_gold
from catalake.outcomes import JobFailed, StepRejected
from catalake.serving import audit, dashboard, database, jobs, queries, rules
from catalake.serving.dimensions import MODEL_DIMENSION, REPOSITORY_DIMENSION
from catalake.serving.health import check_health
from catalake.serving.schema import FACTS, KPI_FACT, SERVING_TABLES
from catalake.sources.bulk import export_csv, read_csv_export
from tests.comparing import get_expected_rows, collect_sorted_rows
from tests.samples import day, get_file_mtimes, frame, model, repo, make_silver_df

TOPICS = FACTS["fact_topic_trends"]
AUTHORS = FACTS["fact_author_metrics"]
EDGE_CASE_STRINGS = [
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "back\\slash\\",
    "cr\r\nlf",
    "#hash",
    "Zoë 😀",
    "null",
]


def topics(spark, *names):
    return frame(spark, TOPICS.columns, [{"topic": name} for name in names]).drop(
        "batch_date"
    )


def make_kpi_df(spark, *batch_dates):
    return frame(
        spark,
        KPI_FACT.columns,
        [{"batch_date": batch_date} for batch_date in batch_dates],
    )


def test_conform_to_schema_normalizes_names_types_and_empty_strings(spark):
    numeric_columns = ["repo_count", "total_stars", "avg_stars_per_repo", "topic_rank"]
    column_names = [" TOPIC ", "Batch_Date", "gold_created_at", *numeric_columns]
    input_df = frame(
        spark,
        dict.fromkeys(column_names, "string"),
        [("", "2025-03-01", "now", "1", "2", "3", "4")],
    )
    conformed_df = rules.conform_to_schema(input_df, TOPICS)
    assert dict(conformed_df.dtypes) == TOPICS.columns
    assert collect_sorted_rows(conformed_df) == [(day(1), None, 1, 2, 3, 4)]


def test_length_constraint_counts_characters_and_unique_constraint_counts_duplicates(
    spark,
):
    topics_df = topics(spark, "😀" * 100, "x" * 101, "x" * 101, "", None)
    assert collect_sorted_rows(
        rules.count_violations(topics_df, TOPICS), "rule", "violations"
    ) == [("required", 2), ("width", 2)]
    assert collect_sorted_rows(
        rules.refused_values(topics_df, TOPICS), "value", "row_count"
    ) == [(None, 1), ("", 1), ("x" * 101, 2)]
    with pytest.raises(StepRejected, match="2 rows break batch_date unique"):
        rules.enforce_constraints(
            make_kpi_df(spark, day(1), day(1), day(1), day(2)), KPI_FACT
        )


def test_load_fact_overwrites_table_and_adds_ids_and_timestamps(spark, tmp_path):
    jobs.load_fact(topics(spark, "old"), TOPICS, str(tmp_path))
    assert (
        jobs.load_fact(
            topics(spark, "a", "b", "c").repartition(3), TOPICS, str(tmp_path)
        )
        == 3
    )
    rows = jobs.fact_table(spark, str(tmp_path), TOPICS.name).read().collect()
    assert sorted((row.topic, row.batch_date) for row in rows) == [
        ("a", None),
        ("b", None),
        ("c", None),
    ]
    assert len({row.id for row in rows}) == 3
    assert all(
        isinstance(row.inserted_at, datetime) and row.inserted_at.tzinfo is None
        for row in rows
    )


def test_rejected_fact_load_preserves_existing_rows_and_missing_gold_is_skipped(
    spark, tmp_path
):
    gold_dir = str(tmp_path / "gold")
    serving_dir = str(tmp_path / "serving")
    jobs.load_fact(topics(spark, "old"), TOPICS, serving_dir)
    write_gold(topics(spark, "fine", "x" * 101), gold_dir, TOPICS.origin)
    write_gold(
        frame(spark, AUTHORS.columns, [{"author": "Ada"}]), gold_dir, AUTHORS.origin
    )
    write_gold(make_kpi_df(spark, day(1)), gold_dir, KPI_FACT.origin)

    result = jobs.load_facts(spark, gold_dir, serving_dir)
    assert collect_sorted_rows(
        result.report.filter("status <> 'skipped'"),
        "gold_table",
        "status",
        "rows_loaded",
    ) == [
        ("executive_kpis", "success", 1),
        ("prolific_authors", "success", 1),
        ("topic_trends", "failed", 0),
    ]
    topic_row, author_row, kpi_row = (
        jobs.fact_table(spark, serving_dir, fact.name).read().first()
        for fact in (TOPICS, AUTHORS, KPI_FACT)
    )
    assert topic_row.topic == "old"
    assert kpi_row.inserted_at > author_row.inserted_at
    with pytest.raises(JobFailed, match="fact_topic_trends: 1 rows break topic width"):
        result.raise_on_failure()


def test_dimension_upsert_replaces_full_rows_and_ignores_stale_records(spark, tmp_path):
    def upsert_and_collect(*records):
        REPOSITORY_DIMENSION.merge(
            make_silver_df(spark, "repos", records), str(tmp_path)
        )
        return {
            row.repo_id: row
            for row in REPOSITORY_DIMENSION.table(spark, str(tmp_path)).read().collect()
        }

    initial_rows = upsert_and_collect(
        repo(1, batch_date=day(2)), repo(2, batch_date=day(2))
    )
    updates = [
        repo(3, repo_id=1, owner_login=None, batch_date=day(3)),
        repo(4, batch_date=day(3)),
    ]
    updated_rows = upsert_and_collect(*updates)
    assert {repo_id: row.owner for repo_id, row in updated_rows.items()} == {
        1: None,
        2: "acme",
        4: "acme",
    }
    assert (
        updated_rows[4].inserted_at
        > updated_rows[1].inserted_at
        == initial_rows[1].inserted_at
    )
    assert (
        upsert_and_collect(repo(5, repo_id=1, stars=99, batch_date=day(1)))
        == updated_rows
    )
    assert upsert_and_collect(*updates) == updated_rows


def test_dimension_upsert_applies_reprocessed_record(spark, tmp_path):
    for library in ("before the fix", "after the fix"):
        MODEL_DIMENSION.merge(
            make_silver_df(spark, "models", [model(1, library_name=library)]),
            str(tmp_path),
        )
    assert collect_sorted_rows(
        MODEL_DIMENSION.read(spark, str(tmp_path)), "library_name"
    ) == [("after the fix",)]


@pytest.mark.parametrize(
    ("as_of", "age", "fresh"), [(day(3), 2, True), (day(4), 3, False)]
)
def test_health_check_reports_freshness_without_modifying_files(
    spark, tmp_path, as_of, age, fresh
):
    jobs.create_tables(spark, str(tmp_path))
    jobs.load_fact(make_kpi_df(spark, day(1)), KPI_FACT, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    result = check_health(spark, str(tmp_path), as_of, min_rows={KPI_FACT.name: 1})
    assert collect_sorted_rows(result.report) == [
        ("fact_executive_kpis", 1, 1, True),
        ("freshness", age, 2, fresh),
        ("tables_present", 12, 12, True),
    ]
    assert bool(result.failures) != fresh
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_all_health_checks_run_when_tables_are_missing(spark, tmp_path):
    result = check_health(spark, str(tmp_path / "absent"), day(1))
    assert collect_sorted_rows(result.report, "observed", "passed") == [
        (None, False)
    ] * 5 + [(0, False)]
    assert not (tmp_path / "absent").exists()


def test_dashboard_model_queries_use_consistent_ordering_across_task_filters(spark):
    column_names = ("model_id", "pipeline_tag", "rank_in_category", "global_rank")
    ranked_rows = [
        ("c", "x", 1, 1),
        ("b", "x", 1, 1),
        ("a", "x", 2, 3),
        ("d", "y", 1, 2),
    ]
    metrics_df = frame(
        spark,
        FACTS["fact_model_metrics"].columns,
        [dict(zip(column_names, row, strict=True)) for row in ranked_rows],
    )
    top_models = collect_sorted_rows(
        dashboard.get_top_models_by_task(metrics_df, limit=2),
        "task_filter",
        "list_pos",
        "model_id",
    )
    assert top_models == [
        ("All", 1, "b"),
        ("All", 2, "c"),
        ("x", 1, "b"),
        ("x", 2, "c"),
        ("y", 1, "d"),
    ]
    assert [
        row.model_id for row in dashboard.best_models(metrics_df, limit=3).collect()
    ] == ["b", "c", "d"]
    assert [
        row.model_id for row in dashboard.best_models(metrics_df, "x").collect()
    ] == ["b", "c", "a"]


def test_csv_export_preserves_special_characters_and_overwrites_existing_files(
    spark, tmp_path
):
    columns = {"name": "string", "items": "array<string>"}
    export_csv(frame(spark, columns, [("old", [])]), str(tmp_path))
    rows = [(text, []) for text in EDGE_CASE_STRINGS] + [("", ['a"b', "c\\d"])]
    exported = export_csv(frame(spark, columns, rows), str(tmp_path))

    expected = [
        (None, '{"a\\"b","c\\\\d"}'),
        *sorted((text, "{}") for text in EDGE_CASE_STRINGS),
    ]
    assert (
        collect_sorted_rows(read_csv_export(spark, str(tmp_path), exported)) == expected
    )
    csv_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_rows += map(tuple, csv.reader(file))
    assert sorted(csv_rows) == [(name or "", items) for name, items in expected]


def test_exported_files_match_table_ddl(spark, tmp_path):
    serving_dir = str(tmp_path / "serving")
    jobs.create_tables(spark, serving_dir)
    jobs.load_fact(topics(spark, *EDGE_CASE_STRINGS), TOPICS, serving_dir)
    REPOSITORY_DIMENSION.merge(
        make_silver_df(spark, "repos", [repo(1, created_at="1970-01-01T00:01:00Z")]),
        serving_dir,
    )
    MODEL_DIMENSION.merge(
        make_silver_df(spark, "models", [model(1, author="a" * 101)]), serving_dir
    )

    result = database.export_tables(spark, serving_dir, str(tmp_path))
    assert [failure.name for failure in result.failures] == ["dim_models"]
    with duckdb.connect() as connection:
        for table in SERVING_TABLES.values():
            connection.execute(database.create_statement(table))
        for name in (TOPICS.name, "dim_repositories"):
            connection.execute(
                f"COPY {name} FROM '{tmp_path}/{name}/*.csv' (AUTO_DETECT false, NEW_LINE '\\n')"
            )
        assert {
            topic
            for (topic,) in connection.sql(
                f"SELECT topic FROM {TOPICS.name}"
            ).fetchall()
        } == {*EDGE_CASE_STRINGS}
        assert connection.sql(
            "SELECT repo_id, epoch(created_at) FROM dim_repositories"
        ).fetchall() == [(1, 60)]


def test_publish_skips_rejected_tables_and_writes_kpis_last(
    spark, tmp_path, monkeypatch
):
    published_tables = []
    monkeypatch.setattr(
        database,
        "copy_to_database",
        lambda df, url, name, properties: published_tables.append(name),
    )
    jobs.create_tables(spark, str(tmp_path))
    MODEL_DIMENSION.merge(
        make_silver_df(spark, "models", [model(1, model_id="")]), str(tmp_path)
    )

    database.publish_tables(spark, str(tmp_path), "jdbc:none")
    assert set(published_tables) == SERVING_TABLES.keys() - {"dim_models"}
    assert published_tables[-1] == KPI_FACT.name


def test_csv_export_preserves_leading_byte_order_mark(spark, tmp_path):
    df = frame(spark, {"name": "string", "other": "string"}, [("\ufeffAda", None)])
    assert collect_sorted_rows(
        read_csv_export(spark, str(tmp_path), export_csv(df, str(tmp_path)))
    ) == [("\ufeffAda", None)]
    assert (
        "".join(path.read_text("utf-8") for path in tmp_path.glob("*.csv"))
        == '"\ufeffAda",\n'
    )


def test_create_tables_truncates_data_and_exposes_schema_to_external_readers(
    spark, tmp_path
):
    jobs.load_fact(topics(spark, "old"), TOPICS, str(tmp_path))
    MODEL_DIMENSION.merge(make_silver_df(spark, "models", [model(1)]), str(tmp_path))
    jobs.create_tables(spark, str(tmp_path)).raise_on_failure()
    for table in SERVING_TABLES.values():
        relation = duckdb.read_parquet(f"{tmp_path}/{table.name}/*/*.parquet")
        assert (
            set(relation.columns) >= table.stored_columns.keys()
            and not relation.fetchall()
        )


def test_empty_directory_or_mismatched_schema_counts_as_missing_table(spark, tmp_path):
    (tmp_path / AUTHORS.name).mkdir()
    spark.range(1).write.parquet(str(tmp_path / "dim_models"))
    jobs.load_fact(topics(spark, "real"), TOPICS, str(tmp_path))
    assert collect_sorted_rows(check_health(spark, str(tmp_path), day(1)).report)[
        -1
    ] == ("tables_present", 1, 12, False)


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark, tmp_path):
    jobs.create_tables(spark, str(tmp_path))
    df = frame(
        spark,
        {"batch_date": "date", "full_name": "string", "stars": "bigint"},
        [(day(1), "a/b", None)],
    )
    jobs.load_fact(df, FACTS["fact_repo_trends"], str(tmp_path))
    REPOSITORY_DIMENSION.merge(
        make_silver_df(spark, "repos", [repo(1)]).drop("is_fork"), str(tmp_path)
    )
    profiles = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(audit.profile_columns(spark, str(tmp_path)))
    }
    assert profiles.keys() == {
        (table.name, name)
        for table in SERVING_TABLES.values()
        for name in table.stored_columns
    }
    assert [
        profiles["fact_repo_trends", name]
        for name in ("id", "stars", "forks", "is_high_quality")
    ] == [
        (True, None, 1, 0),
        (False, "0", 1, 1),
        (False, "0", 1, 0),
        (False, None, 1, 1),
    ]
    assert profiles["dim_repositories", "is_fork"] == (False, "false", 1, 0)
    assert profiles["dim_models", "inserted_at"] == (False, "now", 0, 0)


def test_reconciliation_matches_rows_one_to_one(spark, tmp_path):
    def make_repos_df(*rows):
        columns = {"batch_date": "date", "full_name": "string", "owner": "string"}
        return frame(spark, columns, [(day(1), *row) for row in rows])

    gold_dir = str(tmp_path / "gold")
    serving_dir = str(tmp_path / "serving")
    fact = FACTS["fact_repo_trends"]
    jobs.load_fact(
        make_repos_df(("same", None), ("twice", "x"), ("twice", "old"), ("gone", "x")),
        fact,
        serving_dir,
    )
    write_gold(
        make_repos_df(("same", ""), *[("twice", "x")] * 3, ("new", None)),
        gold_dir,
        fact.origin,
    )
    before = audit.reconcile_facts(spark, gold_dir, serving_dir)
    assert (
        collect_sorted_rows(before.report) == [(fact.name, 2, 1, 2, 1, False)]
        and before.failures
    )
    jobs.load_facts(spark, gold_dir, serving_dir)
    after = audit.reconcile_facts(spark, gold_dir, serving_dir)
    assert (
        collect_sorted_rows(after.report) == [(fact.name, 5, 0, 0, 0, True)]
        and not after.failures
    )


def test_initial_sample_load_populates_all_non_rejected_tables(spark, data_dirs):
    sample_dir = data_dirs["sample"]
    expected_counts = {
        row["fact_table"]: row["rows_loaded"]
        for row in get_expected_rows("load_serving", sample_dir)
    }
    expected_counts |= {
        name: len(get_expected_rows(name, sample_dir))
        for name in ("dim_repositories", "dim_models")
    }
    profiles = queries.setup_serving(spark, sample_dir).collect()
    assert {
        (row.table_name, row.row_count) for row in profiles
    } == expected_counts.items()
    assert not any(row.is_required and row.null_count for row in profiles)
