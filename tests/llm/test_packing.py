import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from catalake.llm.packing import (
    HarmonicPackingConfig,
    pack_sequences,
    assign_chunks_to_sequences,
    plan_sequences,
    tokenize_into_chunks,
)
from catalake.llm.tokens import Encoder, read_tokenizer_definition
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x00\x1c\x85  　.,'<é日я😀1",
    "  ",
    "'s",
    "the",
    " a",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    definition = read_tokenizer_definition(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
    return Encoder(definition), Tokenizer.from_str(definition)


def assert_valid_packing(chunks: list, capacity: int) -> float:
    """Assert that sequence IDs and offsets are contiguous and no sequence overflows. Return the padding ratio."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_every_length_splits_into_chunks_with_padding_within_slack():
    config = HarmonicPackingConfig()
    slot_sizes = list(config.classes())
    for length, chunk_sizes in enumerate(config.cuts()):
        assert sum(chunk_sizes) == length
        assert (
            sum(
                min(slot_size for slot_size in slot_sizes if slot_size >= size)
                for size in chunk_sizes
            )
            - length
            <= config.slack
        )
    assert config.cuts()[1000] == [1000] and config.cuts()[1530] == [1024, 506]
    assert HarmonicPackingConfig(slack=2048).cuts()[1530] == [1530]


def test_sequence_of_size_class_j_holds_j_chunks(spark):
    lengths = [7, 6, 5, 4, 6, 4, 4, 4, 1]
    chunks_df = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        ["doc_id", "start", "length"],
    )
    assignments = collect_sorted_rows(
        assign_chunks_to_sequences(
            chunks_df, HarmonicPackingConfig(capacity=12, grain=1)
        ),
        "sequence_id",
        "offset",
        "doc_id",
    )
    assert assignments == [
        (0, 0, 0),
        (1, 0, 1),
        (1, 6, 2),
        (2, 0, 4),
        (3, 0, 3),
        (3, 4, 5),
        (3, 8, 6),
        (4, 0, 7),
        (5, 0, 8),
    ]
    with pytest.raises(ValueError, match="at most 6"):
        assign_chunks_to_sequences(chunks_df, HarmonicPackingConfig(capacity=6))


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    texts = [generate_text(seed, seed * 7 % 200, "cc") for seed in range(300)]
    config = HarmonicPackingConfig(256, slack=8, grain=4)
    assigned_df = assign_chunks_to_sequences(
        tokenize_into_chunks(documents(spark, texts), config), config
    )
    sequences = {
        row.sequence_id: row
        for row in pack_sequences(assigned_df, config, pad_id=-1).collect()
    }
    chunks = assigned_df.orderBy("start").collect()
    reconstructed = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id].input_ids[
            chunk.offset : chunk.offset + chunk.length
        ]

    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in enumerate(texts)
    }
    assert all(
        row.input_ids[sum(row.lengths) :] == [-1] * (256 - sum(row.lengths))
        for row in sequences.values()
    )
    assert assert_valid_packing(chunks, 256) < 0.05


def test_handles_edge_case_rows(spark):
    chunks = plan_sequences(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert_valid_packing(chunks, 2048)
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert len(first_chunks) == len(make_edge_case_rows())
    assert sum(chunk.doc_tokens for chunk in first_chunks) == sum(
        chunk.length for chunk in chunks
    )
    assert [chunk.length for chunk in chunks if chunk.doc_id in (1, 2)] == [1, 1]
    assert plan_sequences(documents(spark, [])).count() == 0
