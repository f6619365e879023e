"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A chunk belongs to size class ``j`` if it fits into a sequence ``j`` times, and a class ``j`` sequence holds ``j``
such chunks. A chunk's sequence therefore depends only on its rank within its class, so tasks can fill sequences
without exchanging chunk lengths. Only the last sequence of each class can have unfilled slots.
"""

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalake.llm.arrays import build_binary_array, split_batches_by_size
from catalake.llm.frames import add_computed_columns, to_valid_text
from catalake.llm.tokens import Encoder, read_tokenizer_definition
from catalake.operators.ordering import with_distributed_row_number, sum_before
from catalake.sources.scratch import materialize, release

_MAX_BATCH_TEXT_BYTES = 2**22


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Configuration for packing sequences of ``capacity`` tokens, each divided into equal-sized slots.

    A document that would leave more than ``slack`` tokens of its slot unused is split to fill the next smaller
    slot, and the same rule applies to the remainder. With ``slack=capacity``, only documents longer than a sequence
    are split. Short chunks are rounded up to a multiple of ``grain``, which limits the number of size classes and
    therefore of partially filled sequences.
    """

    capacity: int = 2048
    slack: int = 32
    grain: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.grain < 1 or self.slack < 0:
            raise ValueError(f"Out of range: {self}")

    def classes(self) -> dict[int, int]:
        """Map each slot size to the number of chunks per sequence, in ascending order of slot size."""
        counts = {
            self.capacity // length
            for length in range(self.grain, self.capacity, self.grain)
        } | {1}
        return {self.capacity // count: count for count in sorted(counts, reverse=True)}

    def cuts(self) -> list[list[int]]:
        """Return a lookup table of chunk lengths for every token count below ``capacity``."""
        slot_sizes, splits = list(self.classes()), [[]]
        for length in range(1, self.capacity):
            idx = bisect.bisect_left(slot_sizes, length)
            fits = idx == 0 or slot_sizes[idx] - length <= self.slack
            splits.append(
                [length]
                if fits
                else [slot_sizes[idx - 1], *splits[length - slot_sizes[idx - 1]]]
            )
        return splits


def tokenize_into_chunks(
    docs: DataFrame,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
    tokenizer_path: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the tokens into chunks according to ``config``.

    Returns one row per chunk with ``doc_id``, ``start`` and ``length`` (in tokens), ``doc_tokens`` (the document's
    token count) and ``ids`` (token IDs as little-endian uint32). Null or empty text yields only the EOS token.
    Duplicate rows and rows with a null ID are tokenized normally. Long texts are split into full sequences first
    and are never truncated. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    capacity, splits = config.capacity, config.cuts()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids, token_counts = (
                np.insert(token_ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
            )
            chunk_lengths = [
                [capacity] * (n // capacity) + splits[n % capacity]
                for n in token_counts.tolist()
            ]
            doc_indices = np.repeat(
                np.arange(len(batch)), list(map(len, chunk_lengths))
            )
            chunk_offsets = np.cumsum(
                [0, *(length for lengths in chunk_lengths for length in lengths)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - (np.cumsum(token_counts) - token_counts)[doc_indices],
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": token_counts[doc_indices],
                    "ids": build_binary_array(token_ids, chunk_offsets * 4),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_valid_text().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        tokenize,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, config: HarmonicPackingConfig = HarmonicPackingConfig()
) -> DataFrame:
    """Add zero-based, contiguous ``sequence_id`` and ``offset`` columns to the output of :func:`tokenize_into_chunks`.

    Within a size class, chunks are ordered by ``doc_id``, ``start`` and ``length``, nulls first; ties get separate
    slots. Only these three columns are required, so the layout can be planned without the token IDs.
    """
    size_classes = config.classes()
    size_class = F.coalesce(
        *(
            F.when(F.col("length") <= slot_size, num_slots)
            for slot_size, num_slots in size_classes.items()
        )
    )
    classified = materialize(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), size_class.alias("class")
        )
    )
    class_counts = dict(classified.groupBy("class").count().collect())
    if None in class_counts:
        raise ValueError(f"Every piece needs a length of at most {config.capacity}.")

    sequence_id = F.lit(None).cast("bigint")
    chunk_offset = 0
    sequence_offset = 0
    for num_slots, num_chunks in sorted(class_counts.items()):
        class_sequence_id = F.expr(
            f"{sequence_offset}L + (number - {chunk_offset + 1}L) div {num_slots}"
        )
        sequence_id = F.when(F.col("class") == num_slots, class_sequence_id).otherwise(
            sequence_id
        )
        chunk_offset += num_chunks
        sequence_offset += -(-num_chunks // num_slots)

    sort_cols = [
        F.col(name) for name in ("class", "piece.doc_id", "piece.start", "piece.length")
    ]
    numbered = with_distributed_row_number(classified, sort_cols, "number").withColumn(
        "sequence_id", sequence_id
    )
    release(classified)
    offset = sum_before(
        "piece.length", Window.partitionBy("sequence_id").orderBy("number")
    )
    return numbered.select("piece.*", "sequence_id", offset.alias("offset"))


def pack_sequences(
    assigned_chunks: DataFrame,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``input_ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    capacity = config.capacity

    def concat_and_pad(chunks: list[bytes]) -> tuple:
        token_ids = np.frombuffer(b"".join(chunks), "<u4").astype(np.int32)
        return (
            np.pad(token_ids, (0, capacity - len(token_ids)), constant_values=pad_id),
        )

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    return add_computed_columns(
        sequences, F.col("pieces.ids"), "input_ids array<int>", concat_and_pad
    ).select(
        "sequence_id",
        "input_ids",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def plan_sequences(
    docs: DataFrame,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Assign the chunks of ``docs`` to sequences, replacing token IDs with ``ids_crc32`` to avoid shuffling them."""
    chunks = tokenize_into_chunks(docs, config, tokenizer_path).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"), config
    )
