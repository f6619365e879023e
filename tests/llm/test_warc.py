"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic."""

import io

import pytest
import zstandard

from catalake.llm.warc import (
    read_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block: bytes = b"hello", **header_overrides: str | None) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2025-03-16T06:00:00Z",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in header_overrides.items()}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def make_skippable_frame(magic: bytes, content: bytes) -> bytes:
    return magic + b"\x2a\x4d\x18" + len(content).to_bytes(4, "little") + content


def outcomes(archive: bytes, **options) -> list:
    return [
        parsed_record.get("error") or parsed_record["payload"]
        for parsed_record in read_records(io.BytesIO(archive), **options)
    ]


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_dictionary_is_loaded_from_the_leading_frame(pack):
    blocks = [generate_text(seed, 50).encode() for seed in range(200)] + [
        b"",
        b"x" * 500_000,
    ]
    dictionary = zstandard.train_dictionary(
        2000, [record(block) for block in blocks[:200]]
    )
    frames = [
        zstandard.ZstdCompressor(dict_data=dictionary).compress(record(block))
        for block in blocks
    ]
    dictionary_frame = make_skippable_frame(b"\x5d", pack(dictionary.as_bytes()))
    assert (
        outcomes(
            dictionary_frame
            + make_skippable_frame(b"\x50", b"an extension").join(frames)
        )
        == blocks
    )
    assert next(read_records(io.BytesIO(dictionary_frame + frames[0])))[
        "offset"
    ] == len(dictionary_frame)
    assert "cannot be decoded" in outcomes(frames[0])[0]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (record(Content_Length="4"), "wrong content-length"),
        (record(Content_Length="6"), "wrong content-length"),
        (record(Content_Length="five"), "wrong content-length"),
        (record() + record(), "wrong content-length"),
        (record()[:-4] + b"tail", "wrong content-length"),
        (record(WARC_Type=None), "missing warc-type"),
        (record(WARC_Date="yesterday"), "malformed warc-date"),
        (record(WARC_Block_Digest="sha1:" + "A" * 32), "wrong warc-block-digest"),
        (record(WARC_Payload_Digest="sha256:00"), "wrong warc-payload-digest"),
        (record().replace(b"WARC-Type:", b"WARC-Type"), "malformed header line"),
        (b"<html>", "not a WARC record"),
        (record(b"0" * 20_000), "record too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    archive = b"".join(
        map(zstandard.compress, (record(b"before"), damaged, record(b"after")))
    )
    assert outcomes(archive, max_record_bytes=10_000) == [b"before", error, b"after"]


def test_reports_corrupt_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record())
    checksum_error, next_payload = outcomes(frame[:-1] + bytes([frame[-1] ^ 1]) + frame)
    assert "checksum" in checksum_error and next_payload == b"hello"
    assert outcomes(frame + frame[:-9]) == [b"hello", "file ends within a frame"]
    assert outcomes(frame + b"junk" + frame) == [b"hello", "not a Zstandard frame"]
    assert outcomes(b"") == []


def test_header_names_are_case_insensitive_and_values_are_unfolded():
    [parsed_record] = read_records(
        io.BytesIO(zstandard.compress(record(X_NOTE="one\r\n\ttwo")))
    )
    assert parsed_record["headers"]["x-note"] == "one two"


def test_round_trip_preserves_pages(spark, tmp_path):
    pages = [
        (seed, f"https://example.org/{seed}", f"<p>é\r\n\r\n{generate_text(seed, 100)}")
        for seed in range(300)
    ]
    output_dir = tmp_path / "a folder"
    manifest_df = write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(2), str(output_dir)
    )
    assert sum(row.records for row in manifest_df.collect()) == 300
    assert [path.read_bytes()[:4] for path in output_dir.iterdir()] == [
        b"\x5d\x2a\x4d\x18"
    ] * manifest_df.count()
    actual = collect_sorted_rows(
        read_archives(spark, str(output_dir)), "url", "payload", "error"
    )
    assert actual == sorted((url, html.encode(), None) for _, url, html in pages)
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(pages, PAGES_SCHEMA), str(output_dir))


def test_revisit_payload_is_resolved_across_files_or_null(spark, tmp_path):
    def make_revisit(record_number: int, target_id: str | None) -> bytes:
        return record(
            b"",
            WARC_Type="revisit",
            WARC_Record_ID=f"<urn:test:{record_number}>",
            WARC_Refers_To=target_id,
        )

    archives = {
        "first": [record(), record(), b"<html>"],
        "second": [
            make_revisit(2, "<urn:test:1>"),
            make_revisit(3, "<urn:test:2>"),
            make_revisit(4, "<urn:lost>"),
            make_revisit(5, None),
        ],
    }
    for name, records in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(
            b"".join(map(zstandard.compress, records))
        )
    records = read_archives(spark, str(tmp_path))
    resolved_df = resolve_revisits(records)
    assert resolved_df.columns == records.columns
    assert collect_sorted_rows(resolved_df, "record_id", "payload") == [
        (None, None),
        *((f"<urn:test:{record_number}>", b"hello") for record_number in (1, 1, 2)),
        *((f"<urn:test:{record_number}>", None) for record_number in (3, 4, 5)),
    ]


def test_handles_edge_case_pages(spark, tmp_path):
    long_text = generate_text(1, 300_000)
    pages = [
        (1, None, None),
        (2, "a\r\nWARC-Type: b", ""),
        (3, "u", long_text),
        (3, "u", long_text),
        (None, "v", long_text),
    ]
    write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
        str(tmp_path / "odd"),
    )
    records_df = read_archives(spark, str(tmp_path / "odd"))
    assert collect_sorted_rows(
        records_df.selectExpr(
            "headers['warc-page-id']", "record_type", "length(payload)"
        )
    ) == [
        (None, "revisit", 0),
        ("1", "response", 0),
        ("2", "response", 0),
        ("3", "response", len(long_text)),
        ("3", "response", len(long_text)),
    ]
    assert (
        write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none")
        ).count()
        == 0
    )
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
