"""Queries that run each operator with production settings on a data directory and report counts and digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.llm import (
    decontamination,
    html_text,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    warc,
)
from catalake.llm.frames import to_utf8_bytes, ensure_parallelism_native
from catalake.operators.partitioning import ensure_parallelism
from catalake.sources.scratch import materialize, create_scratch_dir

NUM_SHARDS = 24

# DuckDB reference SQL for the query functions of the same name.
ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS highest
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN payload_bytes >= 1000 AND page_id < highest THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN record_type = 'revisit' THEN highest END AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS MATERIALIZED (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]
    ) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), paths(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM paths JOIN links ON one = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN (SELECT doc_id, min(reached) AS component_id FROM paths GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0
), patterns AS (
    SELECT item_id, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run FROM items
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM runs JOIN patterns USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(_read_table(spark, data_dir, "documents"))


def robust_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics for each document and flag outliers by language and source."""
    return quality.flag_quality_outliers(
        ensure_parallelism_native(_read_table(spark, data_dir, "documents"))
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicating large payloads, then read them back and summarize each page."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(_read_table(spark, data_dir, "pages"), archive_dir)
    error_msg = F.format_string("%s at byte %d of %s", "error", "offset", "path")
    records = materialize(
        warc.read_archives(spark, archive_dir).select(
            F.col("headers")["warc-page-id"].cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            F.when(F.col("error").isNull(), F.col("record_type"))
            .otherwise(F.raise_error(error_msg))
            .alias("record_type"),
            "record_id",
            "refers_to",
        )
    ).withColumn("original", F.col("page_id"))
    return warc.resolve_revisits(
        records, ["payload_bytes", "payload_digest", "original"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate passages of at least 200 bytes, and hash the remaining bytes."""
    n_bytes = F.length(to_utf8_bytes()).cast("bigint")
    return repeats.find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeat_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    return packing.plan_sequences(_read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), _read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate."""
    return html_text.extract_main_text(_read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from model training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.train_language_model(
        _read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language.identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    config = near_duplicates.ChosenPathConfig(shingle_words=4)
    return near_duplicates.find_near_duplicate_groups(
        _read_documents(spark, data_dir), config
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte, word and row counts, co-locating identical texts."""
    doc_stats = sharding.measure_documents(_read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "tokens",
        "group",
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_stats, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and notices in each document, whether standalone or embedded in other text."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))
