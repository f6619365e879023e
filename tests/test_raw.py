"""Tests for search hit ingestion, delivered file parsing and validation of both. Malformed inputs are synthetic."""

from datetime import UTC, datetime

import pytest

from catalake.outcomes import JobFailed
from catalake.raw import gate, jobs
from catalake.raw.hits import build_raw_records
from catalake.raw.store import raw_table, read_manifest
from catalake.sources.lake import Lake
from catalake.sources.schemas import SOURCES
from tests.comparing import collect_sorted_rows
from tests.samples import (
    day,
    envelope,
    get_file_mtimes,
    make_valid_hits,
    make_hit,
    make_input_df,
    make_landed_file,
    write_files,
)


def make_hits_df(spark, hits):
    return make_input_df(spark, "search_hits", hits)


def make_landed_files_df(spark, landed_files):
    return make_input_df(spark, "landed_files", landed_files)


def test_missing_keys_get_defaults_and_explicit_nulls_are_preserved(spark):
    hits = [
        make_hit(1, "repos", {"id": 1, "owner": {"login": "acme", "size": 9}}),
        make_hit(
            2,
            "repos",
            {"id": 2, "size": None, "topics": None, "fork": None, "owner": None},
        ),
    ]
    records_df = build_raw_records(make_hits_df(spark, hits), "repos")
    assert collect_sorted_rows(
        records_df, "repo_id", "size_kb", "topics", "is_fork", "owner_login"
    ) == [
        (1, 0, [], False, "acme"),
        (2, None, None, None, None),
    ]


def test_first_valid_hit_determines_pipeline_tag(spark):
    hits = [
        make_hit(3, "models", {"id": "acme/big/net"}, term="later"),
        make_hit(
            2,
            "models",
            {"modelId": "acme/big/net", "id": "other", "gated": "auto"},
            term="first",
        ),
        make_hit(1, "models", '{"modelId": "acme/big/net", "lik', term="cut off"),
        make_hit(4, "models", {"modelId": "", "id": "bare"}, term="first"),
        make_hit(5, "models", {"id": "bare"}, on=day(2), term="next day"),
    ]
    records_df = build_raw_records(make_hits_df(spark, hits), "models")
    assert collect_sorted_rows(
        records_df, "author", "model_name", "pipeline_tag", "gated"
    ) == [
        ("acme", "net", "first", "auto"),
        ("bare", "bare", "first", "false"),
        ("bare", "bare", "next day", "false"),
    ]


def test_reingestion_overwrites_partition_and_manifest(spark, tmp_path):
    lake = Lake(str(tmp_path))
    table = raw_table(spark, lake.raw, "repos")
    initial_hits = [
        make_hit(1, "repos", {"id": 1}),
        make_hit(2, "repos", {"id": 2}),
        make_hit(3, "repos", {"id": 3}, on=day(2)),
    ]
    assert jobs.ingest_source(
        make_hits_df(spark, initial_hits), lake.root, "repos"
    ) == {day(1): 2, day(2): 1}
    mtimes_before = get_file_mtimes(table.day_path(day(2)))

    rerun_hits = [
        make_hit(4, "repos", {"id": 9}),
        make_hit(5, "repos", "{", on=day(2)),
        make_hit(6, "repos", "{", on=day(3)),
    ]
    assert jobs.ingest_source(make_hits_df(spark, rerun_hits), lake.root, "repos") == {
        day(1): 1
    }
    assert collect_sorted_rows(table.read(), "batch_date", "repo_id") == [
        (day(1), 9),
        (day(2), 3),
    ]
    assert get_file_mtimes(table.day_path(day(2))) == mtimes_before
    assert table.days() == {day(1), day(2)}

    manifest = read_manifest(spark, lake.raw, "repos", day(1))
    assert datetime.fromisoformat(manifest.pop("ingested_at")) <= datetime.now(UTC)
    assert manifest == {
        "source": "repos",
        "batch_date": "2025-03-01",
        "record_count": 1,
    }


def test_write_failure_does_not_block_other_sources(spark, tmp_path):
    write_files(tmp_path, {"raw/source=models": "a file where a folder should be"})
    result = jobs.ingest_all_sources(
        make_hits_df(spark, make_valid_hits(day(1), 2)), str(tmp_path)
    )
    assert collect_sorted_rows(
        result.report, "source", "hit_count", "record_count", "status", "day_passed"
    ) == [
        ("models", 2, 0, "failed", False),
        ("papers", 2, 2, "success", False),
        ("repos", 2, 2, "success", False),
    ]
    with pytest.raises(JobFailed, match="models on 2025-03-01"):
        result.raise_on_failure()


def test_daily_record_count_must_match_manifest_and_meet_minimum(spark, tmp_path):
    jobs.ingest_sources_in_parallel(
        make_hits_df(spark, make_valid_hits(day(1))[:-1]), str(tmp_path)
    )
    write_files(
        tmp_path,
        {
            f"raw/source=models/batch_date={day(1)}/stray.json": '{"model_id": "stray"}\n'
        },
    )
    outcomes = {
        outcome.name: outcome
        for outcome in jobs.validate_daily_record_counts(spark, str(tmp_path), day(1))
    }
    assert outcomes["repos"].status == "success"
    assert "manifest" in outcomes["models"].reason
    assert outcomes["papers"].reason == "49 records on 2025-03-01, needs 50"


def test_file_validation_reports_first_failed_check(spark):
    complete_record = {"repo_id": 1, "name": None, "stars": None}
    blank_record = {
        "repo_id": 0,
        "name": "",
        "stars": None,
        "topics": [],
        "is_fork": False,
    }
    cases = [
        ("{ not valid json }", (None, None, None, "invalid_json")),
        (envelope("repos", 60)[:-2], (None, None, None, "invalid_json")),
        ('{"message": "try later"}', (0, [], 0, "too_few_records")),
        (
            envelope("repos", [{"name": "x"}] * 49, record_count=60),
            (49, ["repo_id", "stars"], 0, "too_few_records"),
        ),
        (
            envelope("repos", [{}] + [complete_record] * 49),
            (50, ["repo_id", "name", "stars"], 1, "missing_fields"),
        ),
        (
            envelope("repos", [complete_record] + [blank_record, {}] * 25),
            (51, [], 50, "ok"),
        ),
        (envelope("repos", 50), (50, [], 0, "ok")),
    ]
    files_df = make_landed_files_df(
        spark,
        [
            make_landed_file(file_id, "repos", body)
            for file_id, (body, _) in enumerate(cases)
        ],
    )
    actual = collect_sorted_rows(
        gate.validate_files(files_df),
        "file_id",
        "record_count",
        "missing_fields",
        "empty_records",
        "verdict",
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_validation_rules_are_configurable_per_source(spark):
    body = envelope("repos", [{"name": "x"}] * 10)
    files_df = make_landed_files_df(
        spark,
        [
            make_landed_file(file_id, source, body)
            for file_id, source in enumerate(SOURCES)
        ],
    )
    rules = {"repos": gate.GateRule(2, ("license",)), "models": gate.GateRule(11)}
    assert collect_sorted_rows(
        gate.validate_files(files_df, rules), "source", "verdict"
    ) == [
        ("models", "too_few_records"),
        ("papers", "ok"),
        ("repos", "missing_fields"),
    ]


def test_delivery_validation_fails_sources_with_invalid_or_missing_files(spark):
    deliveries = [
        (collector, source, batch_date)
        for batch_date in (day(1), day(2))
        for collector in (1, 2)
        for source in SOURCES
    ]
    landed_files = [
        make_landed_file(file_id, source, envelope(source, 50), batch_date, collector)
        for file_id, (collector, source, batch_date) in enumerate(deliveries)
    ]
    landed_files[-2:] = [landed_files[-2] | {"body": envelope("models", 5)}]

    assert not jobs.validate_deliveries(
        make_landed_files_df(spark, landed_files), day(1)
    ).failures
    result = jobs.validate_deliveries(make_landed_files_df(spark, landed_files), day(2))
    assert [failure.name for failure in result.failures] == ["models", "papers"]
    assert collect_sorted_rows(result.report) == [
        (2, day(2), "ok", "too_few_records", "missing", False)
    ]
    assert (
        len(jobs.validate_deliveries(make_landed_files_df(spark, []), day(1)).failures)
        == 3
    )


def test_non_object_author_does_not_affect_other_author_names(spark):
    hits = [
        make_hit(
            1,
            "papers",
            {"entry_id": "p", "authors": [{"name": "A"}, "B", {"name": "C"}]},
        )
    ]
    assert collect_sorted_rows(
        build_raw_records(make_hits_df(spark, hits), "papers"), "authors"
    ) == [(["A", None, "C"],)]
