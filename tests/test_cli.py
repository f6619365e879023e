"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import pytest

from catalake.catalog import discover_queries
from catalake.cli import main
from catalake.commands import STREAMS
from catalake.serving.dashboard import PANELS
from catalake.sources.schemas import SOURCES
from tests.samples import (
    append_input_files,
    day,
    envelope,
    make_valid_hits,
    make_landed_file,
    model,
    paper,
    repo,
    write_files,
)


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("catalake.cli.get_session", lambda *_: spark)
        yield


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("inputs"),
        search_hits=make_valid_hits(day(1), 1)[:1] + make_valid_hits(day(2)),
        landed_files=[
            make_landed_file(i, source, envelope(source, 50))
            for i, source in enumerate(SOURCES)
        ],
        repo_records=[repo(1, is_fork=False), repo(2)],
        model_records=[model(1)],
        paper_records=[paper(1)],
    )


@pytest.fixture(scope="module")
def lake(inputs, tmp_path_factory):
    """Return a lake directory populated by one daily run."""
    lake_dir = tmp_path_factory.mktemp("lake")
    assert run("daily", "--input", inputs, "--lake", lake_dir, "--date", day(2)) == 0
    return lake_dir


def run(*args):
    return main(list(map(str, args)))


def test_exit_code_reports_step_failure(inputs, tmp_path, caplog):
    assert run("validate", "--input", inputs, "--date", day(1)) == 0
    assert run("validate", "--input", inputs, "--date", day(2)) == 1
    assert run("ingest", "--input", inputs, "--lake", tmp_path, "--since", day(2)) == 0
    assert run("ingest", "--input", inputs, "--lake", tmp_path) == 1
    assert "models on 2025-03-01 failed: no usable hits" in caplog.text


def test_reports_missing_input_and_invalid_date(tmp_path, caplog, capsys):
    assert run("daily", "--input", tmp_path, "--lake", tmp_path) == 1
    assert "daily could not start: [PATH_NOT_FOUND]" in caplog.text
    with pytest.raises(SystemExit):
        run("gold", "--lake", tmp_path, "--batch", "yesterday")
    assert "'yesterday' is not a date" in capsys.readouterr().err


def test_layers_can_be_built_individually(inputs, tmp_path, capsys):
    assert run("silver", "--input", inputs, "--lake", tmp_path) == 0
    assert (
        run(
            "backfill",
            "--input",
            inputs,
            "--lake",
            tmp_path,
            "--start",
            day(1),
            "--end",
            day(1),
        )
        == 0
    )
    assert run("setup", "--lake", tmp_path) == 0
    for command in ("gold", "kpi-history", "dimensions"):
        assert run(command, "--lake", tmp_path, "--batch", "latest") == 0
    assert [
        run(command, "--lake", tmp_path)
        for command in ("reconcile", "facts", "reconcile")
    ] == [1, 0, 0]
    assert run("export", "--lake", tmp_path, "--to", tmp_path / "export") == 0
    assert "acme/net1" in "".join(
        path.read_text() for path in (tmp_path / "export" / "dim_models").glob("*.csv")
    )
    assert "fact_executive_kpis" in capsys.readouterr().out


def test_health_reports_failed_check(lake, caplog):
    assert run("health", "--lake", lake, "--date", day(5)) == 1
    assert "freshness failed: observed 3, threshold 2" in caplog.text


@pytest.mark.parametrize("panel", PANELS)
def test_show_succeeds_for_every_panel(lake, panel):
    assert run("show", panel, "--lake", lake) == 0


def test_panel_options(lake, capsys):
    assert run("show", "models", "--lake", lake, "--task", "cs.ai", "--limit", 1) == 0
    stdout = capsys.readouterr().out
    assert "acme/49" in stdout and "acme/48" not in stdout
    with pytest.raises(SystemExit, match="takes no --task"):
        run("show", "repos", "--lake", lake, "--task", "cs.ai")


@pytest.mark.parametrize("stream", STREAMS)
def test_every_stream_processes_available_input(inputs, tmp_path, stream):
    assert run("stream", stream, "--input", inputs, "--lake", tmp_path) == 0
    assert any(tmp_path.rglob("*.parquet"))


def test_sql_can_query_every_layer(lake, capsys):
    tables = (
        "raw_repos",
        "SILVER_models",
        "top_repos",
        "fact_executive_kpis",
        "dim_models",
    )
    statement = f"SELECT array({', '.join(f'(SELECT count(*) FROM {table})' for table in tables)})"
    assert run("sql", statement, "--lake", lake) == 0
    assert "[51, 50, 51, 1, 0]" in capsys.readouterr().out


def test_landed_files_are_validated_per_collector(tmp_path, caplog):
    files = {
        f"c1/raw/{source}/{source}_{day(n)}.json": envelope(source, 50)
        for source in SOURCES
        for n in (1, 2)
    }
    write_files(tmp_path / "landed", files)
    assert run("validate-files", "--lake", tmp_path, "--date", day(2)) == 0
    write_files(
        tmp_path / "landed",
        {f"c2/raw/repos/repos_{day(2)}.json": envelope("repos", 50)},
    )
    assert run("validate-files", "--lake", tmp_path, "--date", day(2)) == 1
    assert "models failed: 1 of 2 collectors" in caplog.text
    assert "repos failed" not in caplog.text


def test_query_writes_result_to_parquet(spark, inputs, tmp_path):
    assert (
        run("query", "fork_counts", "--input", inputs, "--output", tmp_path / "result")
        == 0
    )
    assert tuple(spark.read.parquet(str(tmp_path / "result")).first()) == (2, 1, 1)


def test_listing_commands_do_not_require_spark_session(capsys, monkeypatch):
    monkeypatch.delattr("catalake.cli.get_session")
    assert run("queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    assert run("schema") == 0
    assert capsys.readouterr().out.count("CREATE TABLE") == 12


def test_catch_up_date_range_then_rebuild(inputs, tmp_path, caplog):
    assert (
        run(
            "catch-up",
            "--input",
            inputs,
            "--lake",
            tmp_path,
            "--start",
            day(1),
            "--end",
            day(2),
        )
        == 1
    )
    assert (
        "raw/repos on 2025-03-01 failed" in caplog.text
        and "on 2025-03-02 failed" not in caplog.text
    )
    assert run("rebuild", "--lake", tmp_path) == 0
