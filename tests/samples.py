"""Helpers for building small test inputs. All names and text are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from catalake.silver.listings import SILVER_TABLES
from catalake.sources.inputs import INPUT_TABLES, RECORD_TABLES
from catalake.sources.schemas import Columns, to_ddl

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2025-03-01. Numbers above 31 roll into later months."""
    return date(2025, 3, 1) + timedelta(days=number - 1)


def morning_timestamp(on: date) -> datetime:
    return datetime.combine(on, time(6), UTC)


def repo(record_id: int, **fields) -> dict:
    """Build a repository record with high-quality defaults, overridden by ``fields``."""
    defaults = {
        "repo_id": record_id,
        "name": "tool",
        "full_name": f"acme/tool{record_id}",
        "stars": 10,
        "forks": 0,
    }
    return _make_record(
        record_id, defaults | {"language": "Python", "owner_login": "acme"} | fields
    )


def model(record_id: int, **fields) -> dict:
    """Build a model record with high-quality defaults, overridden by ``fields``."""
    defaults = {
        "model_id": f"acme/net{record_id}",
        "author": "acme",
        "pipeline_tag": "translation",
        "downloads": 500,
    }
    return _make_record(record_id, defaults | fields)


def paper(record_id: int, **fields) -> dict:
    """Build a paper record with high-quality defaults, overridden by ``fields``."""
    defaults = {
        "paper_id": f"abs/{record_id}v1",
        "title": "A long enough title",
        "published": "2025-01-02T03:04:05Z",
    }
    return _make_record(
        record_id, defaults | {"authors": ["Ada"], "primary_category": "cs.AI"} | fields
    )


RECORD_BUILDERS = {"repos": repo, "models": model, "papers": paper}


def make_hit(
    hit_id: int,
    source: str,
    payload: Mapping | str,
    on: date = day(1),
    term: str = "cs.AI",
) -> dict:
    payload_text = payload if isinstance(payload, str) else json.dumps(payload)
    fetch_metadata = {
        "hit_id": hit_id,
        "source": source,
        "batch_date": on,
        "search_term": term,
        "fetched_at": morning_timestamp(on),
    }
    return fetch_metadata | {"payload": payload_text}


def make_valid_hits(on: date, per_source: int = 50) -> list[dict]:
    """Build one day of search hits for all sources, each for a distinct high-quality item."""
    hits = []
    for number in range(per_source):
        payloads = {
            "repos": {
                "id": number,
                "full_name": f"acme/{number}",
                "stargazers_count": number + 1,
                "language": "Go",
            },
            "models": {"id": f"acme/{number}", "downloads": 200 + number},
            "papers": {
                "entry_id": f"abs/{on.day}.{number}",
                "title": "A long enough title",
                "published": "2025-01-01",
                "authors": [{"name": "Ada"}],
            },
        }
        for source, payload in payloads.items():
            hits.append(make_hit(on.day * 10_000 + len(hits), source, payload, on))
    return hits


def envelope(source: str, records: int | list, on: date = day(1), **fields) -> str:
    """Return the JSON body of a daily file. If ``records`` is an integer, generate that many valid records."""
    if isinstance(records, int):
        records = [
            drop_landing_columns(RECORD_BUILDERS[source](number))
            for number in range(records)
        ]
    content = {
        "source": source,
        "batch_date": str(on),
        "record_count": len(records),
        "records": records,
    }
    return json.dumps(content | fields, indent=2)


def make_landed_file(
    file_id: int, source: str, body: str, on: date = day(1), collector_id: int = 1
) -> dict:
    return {
        "file_id": file_id,
        "collector_id": collector_id,
        "source": source,
        "batch_date": on,
        "file_path": f"c{collector_id}/raw/{source}/{source}_{on}.json",
        "landed_at": morning_timestamp(on),
        "body": body,
    }


def drop_landing_columns(record: Mapping) -> dict:
    """Return the record without ingestion metadata, as it appears in a raw file."""
    return {
        name: value
        for name, value in record.items()
        if name not in ("record_id", "batch_date", "ingested_at")
    }


def frame(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(columns, rows), to_ddl(columns))


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return frame(spark, INPUT_TABLES[table], rows)


def make_records_df(
    spark: SparkSession, source: str, records: Iterable[Mapping]
) -> DataFrame:
    return make_input_df(spark, RECORD_TABLES[source], records)


def make_silver_df(
    spark: SparkSession, source: str, records: Iterable[Mapping]
) -> DataFrame:
    return SILVER_TABLES[source].build(make_records_df(spark, source, records))


def append_input_files(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(INPUT_TABLES[name], rows),
            table_dir / f"part-{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def write_files(folder: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write each text file to its relative path under ``folder`` and return the directory."""
    for relative_path, content in contents_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_text(content, "utf-8")
    return str(folder)


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _make_record(record_id: int, fields: dict) -> dict:
    batch_date = fields.get("batch_date", day(1))
    return {
        "record_id": record_id,
        "batch_date": batch_date,
        "ingested_at": morning_timestamp(batch_date),
    } | fields


def _to_arrow_table(columns: Columns, rows: Iterable[Mapping | tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)
