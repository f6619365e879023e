"""Exact substring deduplication across a corpus, using a bucketed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* is its minimizer: the fixed-length substring
with the lowest hash. Identical windows have identical anchors, so suffixes can be partitioned into buckets by
anchor and each bucket sorted independently. Adjacent windows usually share an anchor and are shuffled together as
one *segment* of text. An anchor that occurs only once cannot be part of a repeat, so its segment is filtered out
before that shuffle.

Oversized buckets are split into *shares* (sub-buckets) that are sorted separately. One copy of each distinct window
per share then goes through another pass with longer anchors, until no bucket needs splitting. The result is exact
at any scale.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalake.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    merge_spans,
    splitmix64_mix,
    split_batches_by_size,
    concat_ranges,
    find_true_runs,
)
from catalake.llm.frames import (
    add_computed_columns,
    to_utf8_bytes,
    eager_shuffle_cleanup,
    get_unused_column_name,
)
from catalake.llm.suffix_sort import PrefixHashes, sort_suffixes
from catalake.operators.combine import lookup_join, union_by_name
from catalake.sources.scratch import materialize, materialize_with_metrics, release

MIN_REPEAT_BYTES = 200
# Target bytes of text per sub-bucket; also roughly how much a task processes at a time.
SHARE_BYTES = 2**18
# Long documents are split into overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = 2**15

_POSITION_BITS = 24
_DOCUMENT_KEY_COLUMNS = ["key", "check"]
_CHUNK_KEY_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "origin"]
_CHUNK_KEY_SCHEMA = "key bigint, check int, origin int"


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, share_bytes: int = SHARE_BYTES
) -> DataFrame:
    """Add ``repeat_spans`` (the maximal repeated byte ranges) and ``kept_bytes`` (the bytes outside those ranges).

    A byte is repeated if it falls in a ``min_bytes``-byte substring of the UTF-8 text that also occurs at another
    position, in the same document or a different one. Every occurrence is flagged, so no tie-breaking is needed.
    Null text is treated as empty. Each row is a separate document regardless of ``doc_id``: rows with a null ID are
    included, and duplicate rows count as repeats. Long texts are searched in full, in overlapping chunks. Other
    columns pass through unless their names collide with an output column, and empty input returns no rows.
    """

    def split_document(row: dict) -> tuple:
        spans, unique_parts = _split_on_repeats(row)
        return spans, b"".join(unique_parts) if spans else None

    schema = "repeat_spans array<struct<start bigint, end bigint>>, kept_bytes binary"
    annotated_docs = _annotate_with_runs(
        docs, min_bytes, share_bytes, schema, split_document
    )
    return annotated_docs.withColumn(
        "kept_bytes", F.coalesce("kept_bytes", to_utf8_bytes())
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, share_bytes: int = SHARE_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from the ``text`` column.

    A multi-byte character split by a span boundary is removed too, so the text remains valid UTF-8. Documents left
    empty or whitespace-only are dropped. Documents without repeats, including null and empty ones, are unchanged.
    """

    def remove_spans(row: dict) -> tuple:
        spans, unique_parts = _split_on_repeats(row)
        text = "".join(part.decode(errors="ignore") for part in unique_parts)
        return (None if not spans else "" if text.isspace() else text,)

    deduped_col = get_unused_column_name(docs, "rest")
    return (
        _annotate_with_runs(
            docs, min_bytes, share_bytes, f"{deduped_col} string", remove_spans
        )
        .filter(~F.col(deduped_col).eqNullSafe(""))
        .withColumn("text", F.coalesce(deduped_col, "text"))
        .drop(deduped_col)
    )


def _split_on_repeats(row: dict) -> tuple[list[tuple[int, int]], list[bytes]]:
    """Return a document's maximal repeated spans and the bytes outside them, or empty lists if it has no repeats."""
    if row["runs"] is None:
        return [], []
    spans = merge_spans((run["start"], run["end"]) for run in row["runs"])
    boundaries = [0, *itertools.chain.from_iterable(spans), len(row["data"])]
    return spans, [
        row["data"][start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def _document_key() -> list[Column]:
    """Return a 96-bit composite hash key that distinguishes documents even when IDs are null or duplicated."""
    return [F.xxhash64("doc_id", to_utf8_bytes()), F.hash("doc_id", to_utf8_bytes())]


def _annotate_with_runs(
    docs: DataFrame, min_bytes: int, share_bytes: int, schema: str, row_fn: Callable
) -> DataFrame:
    if not 1 <= min_bytes <= 2**20:
        raise ValueError("min_bytes must lie between 1 and 2**20.")
    key_col, check_col, runs_col = (
        get_unused_column_name(docs, name) for name in (*_DOCUMENT_KEY_COLUMNS, "runs")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        runs = _find_repeated_runs(docs, min_bytes, share_bytes).toDF(
            key_col, check_col, runs_col
        )
    joined = docs.withColumns(
        dict(zip((key_col, check_col), _document_key(), strict=True))
    ).join(runs, [key_col, check_col], "left")
    inputs = F.struct(
        F.col(runs_col).alias("runs"),
        F.when(F.col(runs_col).isNotNull(), to_utf8_bytes()).alias("data"),
    )
    return add_computed_columns(joined, inputs, schema, row_fn).drop(
        key_col, check_col, runs_col
    )


def _find_repeated_runs(docs: DataFrame, min_bytes: int, share_bytes: int) -> DataFrame:
    """Return the repeated byte ranges, possibly overlapping, for each document that has any."""
    key_hash, check_hash = _document_key()
    chunks = (
        docs.select(
            key_hash.alias("key"),
            check_hash.alias("check"),
            to_utf8_bytes().alias("data"),
        )
        .filter(F.length("data") >= min_bytes)
        .withColumn(
            "origin",
            F.explode(
                F.sequence(
                    F.lit(0), F.length("data") - min_bytes, F.lit(WINDOWS_PER_CHUNK)
                )
            ),
        )
        .select(
            *_CHUNK_KEY_COLUMNS,
            F.substring(
                "data", F.col("origin") + 1, WINDOWS_PER_CHUNK + min_bytes - 1
            ).alias("data"),
        )
    )
    pass_results = []
    for anchor_bytes in itertools.chain(
        (min_bytes // 3, min_bytes * 7 // 8), itertools.repeat(min_bytes)
    ):
        # Double the sub-bucket size on each pass so that even windows with colliding hashes are eventually compared.
        result, num_unresolved = _run_sort_pass(
            chunks, min_bytes, max(anchor_bytes, 1), share_bytes << len(pass_results)
        )
        pass_results.append(result)
        if not num_unresolved:
            break
        chunks = result.filter(F.col("data").isNotNull()).select(
            *_CHUNK_KEY_COLUMNS, "data"
        )

    run = F.struct(
        F.col("origin").alias("start"), (F.col("origin") + F.col("length")).alias("end")
    )
    repeated = union_by_name(pass_results).filter(F.col("data").isNull())
    runs = materialize(
        repeated.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(F.collect_set(run).alias("runs"))
    )
    release(*pass_results)
    return runs


def _run_sort_pass(
    chunks: DataFrame, min_bytes: int, anchor_bytes: int, share_bytes: int
) -> tuple[DataFrame, int]:
    """Run one bucketed suffix sort pass and return its result with the number of unresolved chunks.

    Rows with null ``data`` are runs of repeated windows; the others are unresolved chunks that need another pass.
    """
    find_segments = partial(
        _find_segments, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    segments = materialize(
        chunks.mapInArrow(
            find_segments,
            f"{_CHUNK_KEY_SCHEMA}, anchor bigint, skip int, length int, occurrences int",
        )
    )
    buckets = (
        segments.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.ceil(F.sum("length") / share_bytes).alias("shares"),
        )
        .filter(F.col("occurrences") > 1)
        .drop("occurrences")
    )
    candidate_segments = materialize(
        lookup_join(segments, buckets, ["anchor"])
        .groupBy(*_CHUNK_KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("anchor", "shares", "skip", "length")).alias(
                "segments"
            )
        )
    )
    release(segments)

    # Duplicate rows all hash to the same sub-bucket, so keep only the two copies needed to detect the repeat.
    copy_number = F.row_number().over(
        Window.partitionBy(*_CHUNK_KEY_COLUMNS).orderBy("origin")
    )
    result, metrics = materialize_with_metrics(
        chunks.withColumn("copy", copy_number)
        .filter(F.col("copy") <= 2)
        .join(candidate_segments, _CHUNK_KEY_COLUMNS)
        .select(*_CHUNK_KEY_COLUMNS, "data", F.inline("segments"))
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            (F.col("origin") + F.col("skip")).alias("origin"),
            F.substring("data", F.col("skip") + 1, F.col("length")).alias("data"),
            "anchor",
            F.when(
                F.col("shares") > 1,
                F.pmod(F.xxhash64(*_CHUNK_KEY_COLUMNS, "skip"), "shares"),
            )
            .otherwise(-1)
            .alias("share"),
        )
        .repartition("anchor", "share")
        .sortWithinPartitions("anchor", "share")
        .mapInArrow(
            partial(_sort_buckets, min_bytes=min_bytes),
            f"{_CHUNK_KEY_SCHEMA}, length int, data binary",
        ),
        undecided=F.count("data"),
    )
    release(candidate_segments)
    return result, metrics["undecided"]


def _find_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each chunk into maximal runs of windows that share an anchor."""
    for chunks in split_batches_by_size(batches, "data", 2 * WINDOWS_PER_CHUNK):
        data, offsets = flatten_binary_array(chunks["data"])
        hashes = splitmix64_mix(PrefixHashes(data).sliding(anchor_bytes))
        anchor_positions = _find_minimizers(hashes, min_bytes - anchor_bytes + 1)

        is_new_anchor = np.diff(anchor_positions, prepend=-1) != 0
        is_new_anchor[offsets[:-1]] = True
        starts = np.flatnonzero(is_new_anchor)
        chunk_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + min_bytes <= offsets[chunk_indices + 1]
        starts, chunk_indices = starts[in_bounds], chunk_indices[in_bounds]

        # In periodic text the anchor's position changes but its value does not, so the segment continues.
        anchors = hashes[anchor_positions[starts]].view(np.int64)
        start_indices = np.flatnonzero(
            np.r_[True, (np.diff(anchors) != 0) | (np.diff(chunk_indices) != 0)]
        )
        occurrences = np.diff(start_indices, append=len(starts))
        starts, chunk_indices = starts[start_indices], chunk_indices[start_indices]
        ends = np.minimum(
            np.r_[starts[1:], len(data)] + min_bytes - 1, offsets[chunk_indices + 1]
        )
        yield pa.record_batch(
            {name: chunks[name].take(chunk_indices) for name in _CHUNK_KEY_COLUMNS}
            | {
                "anchor": anchors[start_indices],
                "skip": (starts - offsets[chunk_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "occurrences": occurrences.astype(np.int32),
            }
        )


def _find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window, comparing only the high bits."""
    minima = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & (2**_POSITION_BITS - 1)).view(np.int64)


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_bucket(batches):
        data, offsets = flatten_binary_array(segments["data"])
        window_counts = np.diff(offsets) - min_bytes + 1
        bucket_ids = np.repeat(np.cumsum(_is_bucket_start(segments)), window_counts)
        suffix_array, matches_prev = sort_suffixes(
            data, concat_ranges(offsets[:-1], window_counts), bucket_ids, min_bytes
        )

        is_repeated, is_first_occurrence = np.zeros((2, len(data)), bool)
        is_repeated[suffix_array] = matches_prev | np.roll(matches_prev, -1)
        is_first_occurrence[suffix_array] = ~matches_prev
        in_split_bucket = np.repeat(segments["share"].to_numpy() >= 0, np.diff(offsets))
        yield _extract_flagged_runs(segments, is_repeated, min_bytes, with_data=False)
        yield _extract_flagged_runs(
            segments, is_first_occurrence & in_split_bucket, min_bytes, with_data=True
        )


def _is_bucket_start(segments: pa.RecordBatch) -> np.ndarray:
    return np.r_[
        True,
        (np.diff(segments["anchor"].to_numpy()) != 0)
        | (np.diff(segments["share"].to_numpy()) != 0),
    ]


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into small batches aligned to bucket boundaries."""
    buffer = None
    for segments in split_batches_by_size(batches, "data", SHARE_BYTES):
        buffer = segments if buffer is None else pa.concat_batches([buffer, segments])
        if last_bucket_start := np.flatnonzero(_is_bucket_start(buffer))[-1]:
            yield buffer.slice(0, last_bucket_start)
            buffer = buffer.slice(last_bucket_start)
    if buffer is not None:
        yield buffer


def _extract_flagged_runs(
    segments: pa.RecordBatch, mask: np.ndarray, min_bytes: int, with_data: bool
) -> pa.RecordBatch:
    """Return the document byte ranges covered by runs of windows flagged in ``mask``."""
    data, offsets = flatten_binary_array(segments["data"])
    # Insert a False sentinel before each segment so that runs cannot cross segment boundaries.
    starts, ends = find_true_runs(np.insert(mask, offsets[:-1], False))
    segment_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    )
    starts, lengths = starts - segment_indices - 1, ends - starts + min_bytes - 1
    if with_data:
        texts = build_binary_array(
            data[concat_ranges(starts, lengths)], np.r_[0, np.cumsum(lengths)]
        )
    else:
        texts = pa.nulls(len(starts), pa.binary())
    doc_offsets = (
        segments["origin"].to_numpy()[segment_indices]
        + starts
        - offsets[segment_indices]
    )
    return pa.record_batch(
        {name: segments[name].take(segment_indices) for name in _DOCUMENT_KEY_COLUMNS}
        | {
            "origin": doc_offsets.astype(np.int32),
            "length": lengths.astype(np.int32),
            "data": texts,
        }
    )
