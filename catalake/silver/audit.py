"""Data quality reports on raw records: missing data and rows dropped by the silver jobs."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.functions.lists import list_length, string_array_literal
from catalake.functions.numbers import percentage
from catalake.functions.text import map_by_name
from catalake.functions.times import utc_date
from catalake.operators.calendar import explode_date_range
from catalake.operators.combine import lookup_join, union_by_name
from catalake.operators.dedupe import top_n_per_key, deduplicate_by_key
from catalake.raw.gate import GATE_RULES, OK, GateRules
from catalake.silver.listings import SILVER_TABLES, Listing
from catalake.sources.schemas import RAW_ONLY_FIELDS, RECORD_FIELDS

RecordsBySource = Mapping[str, DataFrame]

_BLANK_BY_TYPE = {"bigint": 0, "boolean": False, "string": ""}


def get_input_columns(source: str) -> list[str]:
    """Return the raw columns that a source's silver job reads."""
    return [
        "batch_date",
        *(name for name in RECORD_FIELDS[source] if name not in RAW_ONLY_FIELDS),
    ]


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null count and percentage for each of ``columns`` in a single pass."""
    counts_df = df.agg(
        F.count("*").alias("total_rows"),
        *(F.count(name).alias(name) for name in columns)
    )
    null_count = F.col("total_rows") - F.col("filled")
    return counts_df.unpivot(
        "total_rows", list(columns), "column_name", "filled"
    ).select(
        "column_name",
        "total_rows",
        null_count.alias("null_count"),
        percentage(null_count, F.col("total_rows"), 2).alias("null_pct"),
    )


def null_report(records: RecordsBySource) -> DataFrame:
    """Return the null profile of every raw column that the silver jobs read."""
    return union_by_name(
        null_profile(df, get_input_columns(source)).select(
            F.lit(source).alias("source"), "*"
        )
        for source, df in records.items()
    )


def compute_batch_quality(
    records: RecordsBySource, rules: GateRules = GATE_RULES
) -> DataFrame:
    """Count total, incomplete and empty records per source and calendar day, and flag missing or undersized batches.

    Unlike the raw quality gate, which validates only the first record of a file, this checks every record.
    """
    flagged_df = union_by_name(
        df.select(
            F.lit(source).alias("source"),
            "batch_date",
            reduce(or_, map(F.isnull, rules[source].required_keys), F.lit(False)).alias(
                "incomplete"
            ),
            reduce(
                and_, (_is_blank(*field) for field in RECORD_FIELDS[source].items())
            ).alias("empty"),
        )
        for source, df in records.items()
    )
    date_spine_df = (
        flagged_df.sparkSession.range(1, numPartitions=1)
        .select(explode_date_range(flagged_df))
        .withColumn("source", F.explode(string_array_literal(records)))
    )
    min_records = map_by_name(
        F.col("source"), {source: rule.min_records for source, rule in rules.items()}
    )
    record_count = F.col("record_count")
    return (
        union_by_name([flagged_df, date_spine_df])
        .groupBy("source", "batch_date")
        .agg(
            F.count("incomplete").alias("record_count"),
            F.count_if("incomplete").alias("incomplete_records"),
            F.count_if("empty").alias("empty_records"),
        )
        .withColumn(
            "status",
            F.when(record_count == 0, "missing")
            .when(record_count < min_records, "too_few_records")
            .otherwise(OK),
        )
    )


def dropped_records(records: RecordsBySource) -> DataFrame:
    """Report the raw records dropped by the silver load, with the reason and the ID of the retained record.

    The reason is 'missing_key', 'superseded' (by another record) or 'repeated' (a duplicate of the retained record).
    """
    candidates_df = union_by_name(
        _find_invalid_and_duplicate_rows(df, SILVER_TABLES[source])
        for source, df in records.items()
    )
    kept_id = F.col("kept_record_id")
    is_kept = kept_id.eqNullSafe(F.col("record_id"))
    return (
        candidates_df.groupBy("source", "record_id", "batch_date", "kept_record_id")
        .count()
        .select(
            "source",
            "record_id",
            "batch_date",
            F.when(kept_id.isNull(), "missing_key")
            .when(is_kept, "repeated")
            .otherwise("superseded")
            .alias("reason"),
            (F.col("count") - is_kept.cast("int")).alias("dropped_rows"),
            "kept_record_id",
        )
        .filter(F.col("dropped_rows") > 0)
    )


def quality_funnel(records: RecordsBySource) -> DataFrame:
    """Count the raw records that are valid, retained in silver and eligible for gold, per source and batch date.

    ``kept_late`` counts retained records ingested after their batch date. A nonzero value marks
    a partition that a backfill would change.
    """
    return (
        union_by_name(
            _build_funnel_rows(df, SILVER_TABLES[source])
            for source, df in records.items()
        )
        .groupBy("source", "batch_date")
        .agg(
            F.count("usable").alias("raw_records"),
            F.count_if("usable").alias("usable_records"),
            F.count("is_high_quality").alias("kept_records"),
            F.count_if("is_high_quality").alias("high_quality_records"),
            F.count_if("late").alias("kept_late"),
        )
    )


def _build_funnel_rows(records: DataFrame, listing: Listing) -> DataFrame:
    """Return one row per raw record, plus one per record retained after deduplication."""
    is_late = utc_date(F.col("ingested_at")) > F.col("batch_date")
    raw_df = records.select("batch_date", listing.has_required().alias("usable"))
    deduplicated_df = deduplicate_by_key(
        listing.clean(records), listing.key, listing.precedence()
    )
    funnel_df = union_by_name(
        [
            raw_df,
            deduplicated_df.select(
                "batch_date", "is_high_quality", is_late.alias("late")
            ),
        ]
    )
    return funnel_df.withColumn("source", F.lit(listing.source))


def _find_invalid_and_duplicate_rows(records: DataFrame, listing: Listing) -> DataFrame:
    """Return raw rows with a missing or duplicate key, tagging duplicates with the ID of the retained record."""
    valid_df = listing.contenders(records)
    duplicate_keys_df = (
        top_n_per_key(valid_df, listing.key, listing.precedence(), 2, "place")
        .groupBy(*listing.key)
        .agg(
            F.min_by("record_id", "place").alias("kept_record_id"),
            F.max("place").alias("last_place"),
        )
        .filter(F.col("last_place") > 1)
    )
    id_columns = [F.lit(listing.source).alias("source"), "record_id", "batch_date"]
    return union_by_name(
        [
            lookup_join(valid_df, duplicate_keys_df, listing.key).select(
                *id_columns, "kept_record_id"
            ),
            records.filter(~listing.has_required()).select(*id_columns),
        ]
    )


def _is_blank(name: str, data_type: str) -> Column:
    value = F.col(name)
    if data_type in _BLANK_BY_TYPE:
        return value.isNull() | (value == _BLANK_BY_TYPE[data_type])
    return list_length(value) == 0
