"""Schemas, keys and deduplication rules for the three silver tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.operators.dedupe import SortOrder, deduplicate_by_key
from catalake.silver import cleaning
from catalake.sources.inputs import read_records
from catalake.sources.schemas import Columns
from catalake.sources.scratch import materialize
from catalake.sources.tables import DailyTable

Batch = Literal["all", "latest"] | date

# Metadata stored with each silver row: the source record ID and the write timestamp.
INGESTED_AT_COLUMN = "silver_ingested_at"
METADATA_COLUMNS: Columns = {"record_id": "bigint", INGESTED_AT_COLUMN: "timestamp"}
BY_RECORD_ID = ("record_id",)


@dataclass(frozen=True)
class Listing:
    """Rules for transforming one source's raw records into its silver table.

    Records with a null in any ``required`` column are dropped. The rest are deduplicated by ``key``,
    keeping the record with the highest ``preferred`` value and breaking ties by earliest arrival.
    """

    source: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    preferred: str
    prepare: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    columns: Columns

    @property
    def item_id(self) -> str:
        """The column that identifies an item across days."""
        return self.key[0]

    @property
    def is_snapshot(self) -> bool:
        """Whether the table holds independent daily snapshots, with one row per item and day listed."""
        return "batch_date" in self.key

    def with_quality_limit(self, limit: int) -> "Listing":
        """Return a copy where high quality requires stars, downloads or title length to exceed ``limit``."""
        return replace(self, finish=partial(self.finish, limit=limit))

    def has_required(self) -> Column:
        """Return a predicate that is true when all required columns are non-null."""
        return reduce(and_, (F.col(name).isNotNull() for name in self.required))

    def precedence(self, arrival_order: Sequence[str] = BY_RECORD_ID) -> SortOrder:
        """Return the sort order for deduplicating cleaned records, with the record to keep first."""
        return [F.desc_nulls_last(self.preferred), *arrival_order]

    def recency(self) -> SortOrder:
        """Return the sort order that ranks an item's latest listing first."""
        return [F.desc("batch_date"), *self.precedence()]

    def contenders(self, raw_df: DataFrame) -> DataFrame:
        """Filter to valid records and apply only the cleaning needed for deduplication."""
        return self.prepare(raw_df.filter(self.has_required()))

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid records, fully cleaned but not yet deduplicated."""
        return self.finish(self.contenders(raw_df))

    def build(
        self, raw_df: DataFrame, arrival_order: Sequence[str] = BY_RECORD_ID
    ) -> DataFrame:
        """Clean and deduplicate ``raw_df`` into silver rows, breaking ties by the ``arrival_order`` columns."""
        deduped_df = deduplicate_by_key(
            self.contenders(raw_df), self.key, self.precedence(arrival_order)
        )
        return self.finish(deduped_df).select(*self.columns, "record_id")

    def current(self, listings_df: DataFrame) -> DataFrame:
        """Return each item's latest listing in a single shuffle, from silver rows or :meth:`contenders` output."""
        return deduplicate_by_key(listings_df, [self.item_id], self.recency())

    def from_inputs(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Build silver rows from ``data_dir`` without writing them, so unused columns can be pruned.

        Cleaning runs before deduplication to shuffle derived counts and flags instead of their source text.
        """
        return deduplicate_by_key(
            self.clean(read_records(spark, data_dir, self.source)),
            self.key,
            self.precedence(),
        )

    def shared_from_inputs(
        self, spark: SparkSession, data_dir: str, *columns: str
    ) -> DataFrame:
        """Materialize the key, quality flag and ``columns`` of high-quality rows for repeated reads."""
        high_quality_df = high_quality(self.from_inputs(spark, data_dir))
        return materialize(
            high_quality_df.select(*self.key, "is_high_quality", *columns)
        )

    def current_from_inputs(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return each item's latest listing from the raw records in ``data_dir``."""
        return self.finish(
            self.current(self.contenders(read_records(spark, data_dir, self.source)))
        )

    def table(self, spark: SparkSession, silver_dir: str) -> DailyTable:
        """Return this source's silver table under ``silver_dir``."""
        return DailyTable(
            spark, f"{silver_dir}/{self.source}", {**self.columns, **METADATA_COLUMNS}
        )

    def read(
        self, spark: SparkSession, silver_dir: str, batch: Batch = "all"
    ) -> DataFrame:
        """Read all partitions, the latest partition or the partition for a given date."""
        table = self.table(spark, silver_dir)
        if batch == "all":
            return table.read()
        return table.read([table.latest_day() if batch == "latest" else batch])


def high_quality(listings_df: DataFrame) -> DataFrame:
    """Filter to the high-quality silver rows used in rankings and totals."""
    return listings_df.filter("is_high_quality")


REPOS = Listing(
    source="repos",
    key=("repo_id", "batch_date"),
    required=("repo_id", "full_name"),
    preferred="stars",
    prepare=cleaning.prepare_repos,
    finish=cleaning.finish_repos,
    columns={
        "batch_date": "date",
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
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "is_fork": "boolean",
        "license": "string",
        "size_kb": "bigint",
        "topics_count": "int",
        "is_high_quality": "boolean",
    },
)

MODELS = Listing(
    source="models",
    key=("model_id", "batch_date"),
    required=("model_id",),
    preferred="downloads",
    prepare=cleaning.prepare_models,
    finish=cleaning.finish_models,
    columns={
        "batch_date": "date",
        "model_id": "string",
        "author": "string",
        "model_name": "string",
        "pipeline_tag": "string",
        "downloads": "bigint",
        "likes": "bigint",
        "tags": "array<string>",
        "library_name": "string",
        "created_at": "timestamp",
        "last_modified": "timestamp",
        "private": "boolean",
        "gated": "string",
        "clean_tags": "array<string>",
        "tags_count": "int",
        "is_high_quality": "boolean",
    },
)

# Papers are not daily snapshots: each has a single row, in the partition of its latest version.
PAPERS = Listing(
    source="papers",
    key=("paper_id",),
    required=("paper_id", "title"),
    preferred="updated_ts",
    prepare=cleaning.prepare_papers,
    finish=cleaning.finish_papers,
    columns={
        "batch_date": "date",
        "paper_id": "string",
        "title": "string",
        "summary": "string",
        "authors": "array<string>",
        "primary_category": "string",
        "categories": "array<string>",
        "published": "string",
        "updated": "string",
        "doi": "string",
        "published_ts": "timestamp",
        "updated_ts": "timestamp",
        "published_date": "date",
        "pub_year": "int",
        "pub_month": "int",
        "pub_quarter": "int",
        "author_count": "int",
        "authors_str": "string",
        "is_cross_disciplinary": "boolean",
        "is_high_quality": "boolean",
    },
)

SILVER_TABLES = {listing.source: listing for listing in (REPOS, MODELS, PAPERS)}
