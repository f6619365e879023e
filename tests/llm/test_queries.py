"""Test the queries and the pipeline on sample tables against brute-force reference implementations."""

import hashlib
import itertools
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from catalake.llm import queries
from catalake.llm.tokens import read_tokenizer_definition
from catalake.sources.scratch import materialize
from tests.comparing import assert_same_result, collect_sorted_rows
from tests.llm import (
    test_near_duplicates,
    test_packing,
    test_quality,
    test_repeats,
    test_sharding,
)
from tests.llm.corpus import (
    index_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(sample) -> list[str]:
    return (
        pq.read_table(Path(sample, "documents.parquet"))
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def test_robust_quality(spark, sample, texts):
    rows = collect_sorted_rows(queries.robust_quality(spark, sample))
    assert [row[1:6] for row in rows] == list(map(test_quality.brute_force, texts))
    labels = pq.read_table(Path(sample, "labels.parquet")).to_pylist()
    assert (
        np.mean([rows[label["doc_id"]][7] == label["quality"] for label in labels])
        > 0.9
    )


def test_archive_round_trip_deduplicates_payloads_of_at_least_1000_bytes(
    spark, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    pages = {
        "page_id": [1, 9, 5, 2, 3, 4],
        "url": ["u"] * 6,
        "html": [large_html, large_html, large_html, small_html, small_html, None],
    }
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    digests = {
        len(payload): hashlib.sha1(payload).hexdigest()
        for payload in (large_html.encode(), small_html.encode(), b"")
    }
    assert collect_sorted_rows(queries.archive_round_trip(spark, str(tmp_path))) == [
        (1, 1000, digests[1000], "revisit", 9),
        (2, 999, digests[999], "response", None),
        (3, 999, digests[999], "response", None),
        (4, 0, digests[0], "response", None),
        (5, 1000, digests[1000], "revisit", 9),
        (9, 1000, digests[1000], "response", None),
    ]


def test_archive_round_trip_matches_sql_when_a_third_of_pages_are_duplicates(
    spark, sample, tmp_path
):
    pages = pq.read_table(Path(sample, "pages.parquet")).to_pylist()
    longest_html = max((page["html"] for page in pages), key=len)
    modified_pages = [
        page | {"html": (page["html"], longest_html, None)[i % 3]}
        for i, page in enumerate(pages)
    ]
    pq.write_table(pa.Table.from_pylist(modified_pages), tmp_path / "pages.parquet")
    expected = run_sql(queries.ARCHIVE_ROUND_TRIP_SQL, tmp_path)
    assert "revisit" in expected["record_type"].to_pylist()
    assert_same_result(
        queries.archive_round_trip(spark, str(tmp_path)).toArrow(), expected
    )


def test_repeated_passages(spark, sample, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (text, (spans, kept_bytes)) in enumerate(
            zip(texts, test_repeats.brute_force_repeats(texts, 200))
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, sample)) == expected


def test_sequence_layout(spark, sample, texts):
    encodings = Tokenizer.from_str(read_tokenizer_definition()).encode_batch(
        texts, add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    chunks = queries.sequence_layout(spark, sample).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids))
    assert test_packing.assert_valid_packing(chunks, 2048) < 0.15


def test_benchmark_contamination(spark, sample):
    expected = run_sql(queries.BENCHMARK_CONTAMINATION_SQL, sample)
    assert any(expected["contaminated"].to_pylist())
    assert_same_result(
        queries.benchmark_contamination(spark, sample).toArrow(), expected
    )


def test_page_main_text_is_title_followed_by_document_text(spark, sample, texts):
    normalized_texts = {" ".join(text.split()) for text in texts}
    for page in queries.page_main_text(spark, sample).collect():
        assert " ".join(
            page.text.split("\n")[1:]
        ) in normalized_texts and page.n_chars == len(page.text)


def test_document_languages_do_not_depend_on_held_out_labels(spark, sample, tmp_path):
    rows = pq.read_table(Path(sample, "documents.parquet")).to_pylist()
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_labels else row
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = index_by_id(
        queries.document_languages(spark, str(tmp_path)).filter("held_out")
    )
    assert predictions.keys() == held_out_labels.keys()
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == lang
                for doc_id, lang in held_out_labels.items()
            ]
        )
        > 0.95
    )


def test_near_duplicate_documents(spark, sample, texts):
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, sample)
    ) == test_near_duplicates.brute_force_duplicate_groups(texts, 4)


def test_near_duplicate_documents_match_sql_on_transitive_chain_and_short_texts(
    spark, tmp_path
):
    chain = list(
        itertools.accumulate(
            range(8),
            lambda text, seed: replace_random_words(text, seed, 4),
            initial=generate_text(1, 200),
        )
    )
    texts = [
        *chain,
        None,
        "",
        " ",
        "One two",
        "one\tTWO",
        "one two three",
        "a b c d",
        "a b c d a b c d",
        "É",
        "é",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts), 0, -1), "text": texts}),
        tmp_path / "documents.parquet",
    )
    expected = run_sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL, tmp_path)
    assert expected["kept"].to_pylist().count(False) == len(chain)
    assert_same_result(
        queries.near_duplicate_documents(spark, str(tmp_path)).toArrow(), expected
    )


def test_balanced_shards(spark, data_root):
    rows = queries.balanced_shards(spark, str(data_root / "sf0.01")).collect()
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    assert test_sharding.compute_shard_skew(rows, 24)[0] < 1.01


def test_document_licenses(spark, sample, texts):
    rows = collect_sorted_rows(
        queries.document_licenses(spark, sample), "doc_id", "licenses"
    )
    assert [bool(row[1]) for row in rows] == [
        "icense" in text or "rights reserved" in text for text in texts
    ]


def run_stages(spark, docs_df, folder: Path, benchmark_text: str) -> list:
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        folder / "benchmark.parquet",
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(folder))))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_removes_expected_documents_or_passages(spark, tmp_path):
    passage = generate_text(100, 60)
    benchmark_text = generate_text(101, 15)
    rows = [
        *make_edge_case_rows(),
        (10, generate_text(10, 200), "aa"),
        (11, replace_random_words(generate_text(10, 200), 11, 2), "aa"),
        (12, f"{generate_text(12, 30)}\n{passage}", "aa"),
        (13, f"{passage}\t{generate_text(13, 30)}", None),
        (14, f"{generate_text(14, 30)} {benchmark_text.upper()}", "aa"),
    ]
    docs_df = (
        with_conflicting_columns(documents(spark, rows))
        .drop("n_chars")
        .selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    results = run_stages(spark, docs_df, tmp_path, benchmark_text)
    assert [
        [row[0] for row in collect_sorted_rows(result, "doc_id")]
        for result in results[:4]
    ] == [
        [None, 4, 5, 6, 7, 7, 10, 11, 12, 13, 14],
        [None, 4, 5, 7, 10, 12, 13, 14],
        [None, 4, 5, 7, 10, 12, 13, 14],
        [None, 4, 5, 7, 10, 12, 13],
    ]
    cleaned_doc = index_by_id(results[2])[12]
    assert (cleaned_doc.text, cleaned_doc.n_chars) == (
        f"{generate_text(12, 30)}\n",
        len(generate_text(12, 30)) + 1,
    )
    assert index_by_id(results[4]).keys() == index_by_id(results[3]).keys()


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert [
        result.count()
        for result in run_stages(spark, documents(spark, []), tmp_path, "word")
    ] == [0] * 5


def test_pipeline_packs_most_documents_and_restores_session_config(
    spark, sample, texts, settings
):
    batch_bytes_key = corpus_pipeline.SMALL_ARROW_BATCHES[0]
    settings({batch_bytes_key: "32m"})
    chunks = corpus_pipeline.run(spark, sample).collect()
    assert spark.conf.get(batch_bytes_key) == "32m"
    test_packing.assert_valid_packing(chunks, 2048)
    assert 0.8 * len(texts) < len({chunk.doc_id for chunk in chunks}) < len(texts)
