"""Detect licenses with a hash join on digests of normalized text, without using Python UDFs."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.llm.frames import to_valid_text
from catalake.llm.known_licenses import get_known_license_texts
from catalake.sources.scratch import materialize

# Maps variant spellings of word stems to a canonical form. Hyphens and spaces are stripped, so they need no entries.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "holder": "owner",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Comment markers and indentation at the start of a line.
_LINE_PREFIX_PATTERN = r"^[^\p{L}\p{N}\n(©]*+"
# Require a symbol, year or placeholder after "copyright", since lines of the license body can also start with it.
_COPYRIGHT_PATTERN = r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+\d).*+(?:\n[^\p{L}\n]*+all rights reserved)?"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}[.)]|[a-z]\))(?=[ \t])"


def load_built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for common short licenses, file headers and one-line notices."""
    return spark.createDataFrame(
        pa.table(
            list(zip(*get_known_license_texts(), strict=True)),
            names=["license_id", "text"],
        )
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from a folder of ``<license_id>.txt`` files, such as the SPDX license list."""
    texts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(license_id.alias("license_id"), F.col("value").alias("text"))


def normalize_license_text(text: Column) -> Column:
    """Lowercase the text, standardize its spelling, and keep only letters, digits and newlines.

    Copyright lines and list markers are removed.
    """
    text = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    text = F.regexp_replace(
        text,
        f"(?md){_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each document, paragraph and line against ``known_licenses``, which defaults to the built-in catalog.

    Returns ``doc_id``, the ``digest`` of the full normalized text, the ``license_id`` matching the full text (or null),
    and the sorted ``licenses`` matching the full text or any complete paragraph or line. Matching is exact after
    normalization, so one changed word prevents a match. If a text is known under several IDs, all are listed and
    ``license_id`` is the first. Null or empty text matches nothing. Rows are deduplicated on ``doc_id`` (including
    null) and ``digest``. Long texts are hashed in full, other columns are ignored, and empty input returns no rows.
    """

    def hash_text(text: Column) -> Column:
        return F.sha2(F.replace(text, F.lit("\n"), F.lit("")), 256)

    def hash_passages(text: Column) -> Column:
        parts = F.array_distinct(
            F.concat(F.split(text, r"\n\n+"), F.split(text, r"\n"))
        )
        return F.struct(
            hash_text(text).alias("digest"),
            F.transform(F.array_remove(parts, text), hash_text).alias("parts"),
        )

    known_licenses = (
        load_built_in_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    # Materialize the digests so that Spark has size statistics to decide whether to broadcast them.
    license_digests = materialize(
        known_licenses.select(
            hash_text(normalize_license_text(to_valid_text())).alias("passage"),
            "license_id",
        )
        .filter(F.col("passage") != hash_text(F.lit("")))
        .distinct()
    )
    is_full_text = F.col("passage") == F.col("digest")
    return (
        docs.select(
            "doc_id",
            F.inline(
                F.transform(
                    F.array(normalize_license_text(to_valid_text())), hash_passages
                )
            ),
        )
        .select(
            "doc_id",
            "digest",
            F.explode(F.array_append("parts", F.col("digest"))).alias("passage"),
        )
        .join(license_digests, "passage", "left")
        .filter(is_full_text | F.col("license_id").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(is_full_text, F.col("license_id"))).alias("license_id"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
        )
    )
