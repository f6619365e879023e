"""Explicit input schemas. Types are never inferred, so an all-null batch cannot cause schema drift."""

from collections.abc import Mapping

Columns = Mapping[str, str]

SOURCES = ("repos", "models", "papers")

# Raw record fields by source. Timestamps are still unparsed strings at this stage.
RECORD_FIELDS: Mapping[str, Columns] = {
    "repos": {
        "repo_id": "bigint",
        "name": "string",
        "full_name": "string",
        "description": "string",
        "stars": "bigint",
        "forks": "bigint",
        "watchers": "bigint",
        "open_issues": "bigint",
        "language": "string",
        "topics": "array<string>",
        "owner_login": "string",
        "owner_type": "string",
        "created_at": "string",
        "updated_at": "string",
        "pushed_at": "string",
        "size_kb": "bigint",
        "is_fork": "boolean",
        "license": "string",
        "html_url": "string",
    },
    "models": {
        "model_id": "string",
        "author": "string",
        "model_name": "string",
        "pipeline_tag": "string",
        "downloads": "bigint",
        "likes": "bigint",
        "tags": "array<string>",
        "library_name": "string",
        "created_at": "string",
        "last_modified": "string",
        "private": "boolean",
        "gated": "string",
    },
    "papers": {
        "paper_id": "string",
        "title": "string",
        "summary": "string",
        "authors": "array<string>",
        "primary_category": "string",
        "categories": "array<string>",
        "published": "string",
        "updated": "string",
        "doi": "string",
        "pdf_url": "string",
        "comment": "string",
    },
}

# Fields that stay in the raw layer because no downstream table reads them.
RAW_ONLY_FIELDS = ("pushed_at", "html_url", "pdf_url", "comment")

# Metadata added at ingestion: an ID assigned in arrival order, the batch date and the ingestion timestamp.
LANDING_COLUMNS: Columns = {
    "record_id": "bigint",
    "batch_date": "date",
    "ingested_at": "timestamp",
}

SEARCH_HIT_COLUMNS: Columns = {
    "hit_id": "bigint",
    "source": "string",
    "batch_date": "date",
    "search_term": "string",
    "fetched_at": "timestamp",
    "payload": "string",
}

LANDED_FILE_COLUMNS: Columns = {
    "file_id": "bigint",
    "collector_id": "bigint",
    "source": "string",
    "batch_date": "date",
    "file_path": "string",
    "landed_at": "timestamp",
    "body": "string",
}


def record_columns(source: str) -> Columns:
    """Return the full schema of a source's record table."""
    return {**LANDING_COLUMNS, **RECORD_FIELDS[source]}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
