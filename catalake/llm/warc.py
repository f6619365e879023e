"""Read and write Zstandard-compressed web archives (``.warc.zst``).

Each file has an optional leading skippable frame containing a compression dictionary, followed by one frame per
record. Tasks stream whole files through Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure), so memory
use depends on the largest record rather than on the size of the archive.
"""

import base64
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from catalake.llm.frames import to_utf8_bytes, to_valid_text
from catalake.operators.combine import lookup_join, union_by_name
from catalake.sources import files
from catalake.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# From the Zstandard and WARC 1.1 specs: magic numbers, required fields and the revisit profile for duplicate payloads.
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

MAX_RECORD_BYTES = 2**30
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**22
_SAMPLE_RECORDS = 256
_SAMPLE_BYTES = 2**14
_DICTIONARY_BYTES = 2**15


class CorruptArchiveError(ValueError):
    """Raised when archive data does not conform to the Zstandard or WARC format."""


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files at ``path``, returning one ``RECORD_SCHEMA`` row per record frame.

    ``offset`` is the frame's byte offset in its file. Keys in ``headers`` are lowercased, and repeated fields keep their
    first value. ``payload`` is the record block without any HTTP headers. Records with an invalid frame, header, length
    or digest, or that decompress to more than ``max_record_bytes``, produce an ``error`` row and reading continues.
    If the next frame cannot be located, a final error row is emitted for that file. Empty files produce no rows.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (
            file_uri for batch in batches for file_uri in batch["path"].to_pylist()
        ):
            file_system, file_path = _resolve_filesystem(uri)
            with file_system.open_input_stream(
                file_path, compression=None, buffer_size=2**20
            ) as stream:
                yield from _to_record_batches(
                    record | {"path": uri}
                    for record in read_records(stream, max_record_bytes)
                )

    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return archives.select("path").mapInArrow(
        read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield the records of a single archive. See :func:`read_archives` for fields and error handling."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_next_frame(stream, max_record_bytes):
            magic = int.from_bytes(frame[:4], "little")
            if magic == DICTIONARY_FRAME and offset == 0:
                dictionary = frame[8:]
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = _decompress_frame(
                        decompressor, dictionary, max_record_bytes
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            elif magic not in SKIPPABLE_FRAMES:
                try:
                    yield {"offset": offset} | _parse_record(
                        _decompress_frame(decompressor, frame, max_record_bytes)
                    )
                except CorruptArchiveError as error:
                    yield {"offset": offset, "error": str(error)}
            offset += len(frame)
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate ``columns`` of each revisit record from the record it ``refers_to``, which may be in another file.

    The columns are null if the referenced record is missing, corrupt or itself a revisit. If several records share an
    id, the one with the lowest values is used. All other rows are unchanged. ``records`` is scanned several times, so
    materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    originals = (
        non_revisits.select(
            F.col("record_id").alias("refers_to"), F.struct(*columns).alias("stored")
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .groupBy("refers_to")
        .agg(F.min("stored").alias("stored"))
        .select("refers_to", "stored.*")
    )
    return union_by_name(
        [
            non_revisits,
            lookup_join(revisits.drop(*columns), originals, ["refers_to"], "left"),
        ]
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` to a new or empty ``folder``, one file per task, and return each file's ``path`` and ``records``.

    The payload is the UTF-8 encoded ``html`` (empty if null), and ``WARC-Page-ID`` holds the ``page_id``, if any.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    and the rest as revisits of it. Duplicate rows are all written, with the same record id. If ``url`` is missing, the
    record id is used as the target URI.

    Files are written to a temporary path and renamed once complete, and a retried task overwrites its own file. Pages
    are never truncated, other columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    files.make_dirs(spark, folder)

    pages = pages.select(
        F.col("page_id"),
        to_valid_text("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    pages = pages.withColumn("content", F.sha2("payload", 256))
    originals = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, folder=files.qualify_path(spark, folder), date=date
    )
    return materialize(
        lookup_join(pages, originals, ["content"], "left").mapInArrow(
            write_partition, "path string, records bigint"
        )
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _read_next_frame(stream: BinaryIO, limit: int) -> bytes:
    """Read the next frame by following its block headers, without decompressing it. Return empty bytes at EOF."""
    frame = bytearray(stream.read(4))

    def consume(num_bytes: int) -> int:
        if len(frame) + num_bytes > limit:
            raise CorruptArchiveError("frame too large")
        chunk = stream.read(num_bytes)
        if len(chunk) < num_bytes:
            raise CorruptArchiveError("file ends within a frame")
        frame.extend(chunk)
        return int.from_bytes(chunk[:4], "little")

    if int.from_bytes(frame, "little") in SKIPPABLE_FRAMES:
        consume(consume(4))
    elif frame == zstandard.FRAME_HEADER:
        has_checksum = consume(1) & 0b100
        consume(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            block_header = consume(3)
            is_last = block_header & 1
            is_rle = (block_header >> 1) & 0b11 == 1
            consume(1 if is_rle else block_header >> 3)
        consume(4 if has_checksum else 0)
    elif frame:
        raise CorruptArchiveError("not a Zstandard frame")
    return bytes(frame)


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    content = bytearray()
    try:
        for chunk in decompressor.read_to_iter(frame):
            content += chunk
            if len(content) > limit:
                raise CorruptArchiveError("record too large")
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(f"frame cannot be decoded: {error}") from error
    return bytes(content)


def _parse_record(record: bytes) -> dict:
    warc_header, separator, body = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", warc_header.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1") or not separator:
        raise CorruptArchiveError("not a WARC record")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not name or not colon:
            raise CorruptArchiveError("malformed header line")
        headers.setdefault(name.lower(), value.strip())
    if missing := [name for name in REQUIRED_FIELDS if not headers.get(name)]:
        raise CorruptArchiveError(f"missing {missing[0]}")
    if not re.fullmatch(r"\d{4}(-\d\d(-\d\d(T[\d:.]+Z)?)?)?", headers["warc-date"]):
        raise CorruptArchiveError("malformed warc-date")
    if not re.fullmatch(
        f"0*{len(body) - 4}", headers["content-length"]
    ) or not body.endswith(b"\r\n\r\n"):
        raise CorruptArchiveError("wrong content-length")

    block = body[:-4]
    http_head, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
    _check_digest(headers, "warc-block-digest", block)
    # Skip revisit, truncated, segmented and chunked records: their payload digest does not describe the stored bytes.
    has_full_payload = (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if has_full_payload and b"\ntransfer-encoding:" not in (http_head or b"").lower():
        _check_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
    }


def _check_digest(headers: dict[str, str], field: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptArchiveError(f"wrong {field}")


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, estimated_bytes = [], 0
    for record in records:
        batch.append(record)
        estimated_bytes += 1000 + len(record.get("payload", b""))
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
            batch, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_record(page, date) for batch in batches for page in batch.to_pylist()
    )
    sample_records = list(itertools.islice(records, _SAMPLE_RECORDS))
    if not sample_records:
        return
    dictionary = _train_dictionary(sample_records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    file_system, output_dir = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():06}.warc.zst"
    temp_path = f"{output_dir}/_{uuid.uuid4().hex}.draft"
    num_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        if dictionary is not None:
            compressed_dict = zstandard.compress(dictionary.as_bytes())
            stream.write(
                DICTIONARY_FRAME.to_bytes(4, "little")
                + len(compressed_dict).to_bytes(4, "little")
                + compressed_dict
            )
        for record in itertools.chain(sample_records, records):
            stream.write(compressor.compress(record))
            num_records += 1
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch({"path": [f"{folder}/{file_name}"], "records": [num_records]})


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on ``records``, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES,
            [record[:_SAMPLE_BYTES] for record in records],
            k=200,
            d=8,
        )
    except zstandard.ZstdError:
        return None


def _serialize_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}:{page['content']}").urn

    payload = page["payload"]
    record_id = make_record_id(page["page_id"])
    is_revisit = page["original"] not in (None, page["page_id"])
    http_head = _HTTP_HEADER_TEMPLATE % len(payload)
    block = http_head if is_revisit else http_head + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1F]", lambda match: quote(match[0]), page["url"]
        )
        or record_id,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            f"<{make_record_id(page['original'])}>" if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"
