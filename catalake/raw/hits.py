"""Transformations from search hits to raw records.

Each catalogue has its own JSON schema with many unused keys, and searches on the same day return
overlapping results. Each hit is projected onto its source's record fields, then deduplicated to the
first hit per item and day.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.functions.documents import get_parse_type, is_json_object
from catalake.functions.text import map_by_name, empty_to_null
from catalake.operators.combine import union_by_name
from catalake.operators.dedupe import deduplicate_by_key
from catalake.operators.partitioning import ensure_parallelism
from catalake.sources.schemas import RECORD_FIELDS, Columns, to_ddl
from catalake.sources.scratch import materialize

# Abstracts in raw paper records are truncated to this many characters.
SUMMARY_LENGTH = 500


@dataclass(frozen=True)
class PayloadMapping:
    """The mapping from a catalogue's payload to its source's record fields.

    ``item_id`` derives ``id_field`` from ``id_keys``. Every other field is read from the key of the same
    name, unless it is ``renamed`` or ``computed``. ``defaults`` apply to missing keys, not to explicit
    nulls, and ``nested`` gives the types of keys that hold objects.
    """

    id_field: str
    id_keys: Columns
    item_id: Callable[[Column], Column]
    computed: Callable[[Column], Mapping[str, Column]]
    renamed: Mapping[str, str]
    defaults: Mapping[str, object]
    nested: Columns

    def key_of(self, field: str) -> str:
        """Return the payload key for a record field."""
        return self.renamed.get(field, field)


def _repo_fields(item: Column) -> Mapping[str, Column]:
    owner = item["owner"]
    return {
        "owner_login": owner["login"],
        "owner_type": owner["type"],
        "license": item["license"]["spdx_id"],
    }


def _model_id(item: Column) -> Column:
    return F.coalesce(empty_to_null(item["modelId"]), item["id"], F.lit(""))


def _model_fields(item: Column) -> Mapping[str, Column]:
    model_id = _model_id(item)
    return {
        "author": F.substring_index(model_id, "/", 1),
        "model_name": F.substring_index(model_id, "/", -1),
        "pipeline_tag": F.col("search_term"),
    }


def _paper_fields(item: Column) -> Mapping[str, Column]:
    # Spark nulls the whole array if any element is not an object, so fall back to parsing each element.
    author_jsons = F.from_json("payload", "authors array<string>")["authors"]
    authors = F.coalesce(
        item["authors"],
        F.transform(
            author_jsons, lambda author_json: F.from_json(author_json, "name string")
        ),
    )
    return {
        "summary": F.substring(empty_to_null(item["summary"]), 1, SUMMARY_LENGTH),
        "authors": authors["name"],
        "primary_category": F.col("search_term"),
    }


# Payload mappings for the three catalogues, including defaults for missing keys.
PAYLOAD_MAPPINGS = {
    "repos": PayloadMapping(
        id_field="repo_id",
        id_keys={"id": "bigint"},
        item_id=lambda item: item["id"],
        computed=_repo_fields,
        renamed={
            "stars": "stargazers_count",
            "forks": "forks_count",
            "watchers": "watchers_count",
            "open_issues": "open_issues_count",
            "size_kb": "size",
            "is_fork": "fork",
        },
        defaults={
            "stars": 0,
            "forks": 0,
            "watchers": 0,
            "open_issues": 0,
            "topics": [],
            "size_kb": 0,
            "is_fork": False,
        },
        nested={
            "owner": "struct<login: string, type: string>",
            "license": "struct<spdx_id: string>",
        },
    ),
    "models": PayloadMapping(
        id_field="model_id",
        id_keys={"modelId": "string", "id": "string"},
        item_id=_model_id,
        computed=_model_fields,
        renamed={"created_at": "createdAt", "last_modified": "lastModified"},
        defaults={
            "downloads": 0,
            "likes": 0,
            "tags": [],
            "private": False,
            "gated": False,
        },
        nested={},
    ),
    "papers": PayloadMapping(
        id_field="paper_id",
        id_keys={"entry_id": "string"},
        item_id=lambda item: item["entry_id"],
        computed=_paper_fields,
        renamed={},
        defaults={},
        nested={"authors": "array<struct<name: string>>"},
    ),
}


def build_raw_records(hits: DataFrame, source: str) -> DataFrame:
    """Build a source's raw records from the first valid hit per item and day.

    The hit ID becomes the ``record_id``, which breaks ties downstream in favour of the first record seen.
    """
    mapping = PAYLOAD_MAPPINGS[source]
    item = F.col("item")
    payload_types = {
        mapping.key_of(name): get_parse_type(data_type)
        for name, data_type in RECORD_FIELDS[source].items()
    }
    parsed = F.from_json(
        "payload", to_ddl({**payload_types, **mapping.id_keys, **mapping.nested})
    )
    # Distinguishing a missing key from an explicit null requires a second parse, which most payloads can skip.
    needs_key_check = reduce(
        or_,
        (item[mapping.key_of(name)].isNull() for name in mapping.defaults),
        F.lit(False),
    )
    computed = {mapping.id_field: mapping.item_id(item), **mapping.computed(item)}

    def build_field(name: str, data_type: str) -> Column:
        key = mapping.key_of(name)
        value = computed[name] if name in computed else item[key].try_cast(data_type)
        if name in mapping.defaults:
            default = F.lit(mapping.defaults[name]).cast(data_type)
            value = F.when(~F.array_contains("keys", key), default).otherwise(value)
        return value.alias(name)

    records = (
        ensure_parallelism(hits.filter(F.col("source") == source))
        .withColumn("item", F.explode(_wrap_if_valid(parsed)))
        .withColumn("keys", F.when(needs_key_check, F.json_object_keys("payload")))
        .select(
            F.col("hit_id").alias("record_id"),
            "batch_date",
            *starmap(build_field, RECORD_FIELDS[source].items())
        )
        .filter(F.isnotnull(mapping.id_field))
    )
    return deduplicate_by_key(records, [mapping.id_field, "batch_date"], ["record_id"])


def extract_item_ids(hits: DataFrame) -> DataFrame:
    """Replace each hit's payload with a string ``item_id``, which is null for unusable hits."""

    def parse_item_id(mapping: PayloadMapping) -> Column:
        parsed_once = F.array(F.from_json("payload", to_ddl(mapping.id_keys)))
        return F.transform(
            parsed_once, lambda item: mapping.item_id(item).cast("string")
        )[0]

    ids = map_by_name(
        F.col("source"),
        {
            source: parse_item_id(mapping)
            for source, mapping in PAYLOAD_MAPPINGS.items()
        },
    )
    return hits.withColumn("item_id", F.explode_outer(_wrap_if_valid(ids))).drop(
        "payload"
    )


def compute_search_term_stats(hits: DataFrame) -> DataFrame:
    """Count hits per source, day and search term, split into new items, overlapping hits and unusable hits.

    An item counts as new for the search that fetched it first. A term that returns mostly duplicates
    wastes the catalogue's API quota.
    """
    group_keys = ["source", "batch_date", "search_term"]
    distinct_hits = materialize(
        extract_item_ids(ensure_parallelism(hits))
        .select(*group_keys, "item_id", "hit_id")
        .distinct()
    )
    first_hits = deduplicate_by_key(
        distinct_hits.filter(F.isnotnull("item_id")),
        ["item_id", "source", "batch_date"],
        ["hit_id"],
    )
    hit_count = F.count("hit_id")
    usable_count = F.count("item_id")
    new_count = F.count("first_hit")
    return (
        union_by_name(
            [
                distinct_hits,
                first_hits.select(*group_keys, F.col("hit_id").alias("first_hit")),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            hit_count.alias("hit_count"),
            new_count.alias("new_items"),
            (usable_count - new_count).alias("overlapping_hits"),
            (hit_count - usable_count).alias("unusable_hits"),
        )
    )


def _wrap_if_valid(parsed: Column) -> Column:
    """Wrap ``parsed`` in a single-element array, or return null for a malformed payload.

    Use with a generator such as ``explode``, which blocks predicate pushdown so filters do not reparse the JSON.
    """
    return F.when(is_json_object(F.col("payload")), F.array(parsed))
