"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

Documents and benchmark items use the same normalization: A to Z are lowercased, and non-alphanumeric ASCII characters
are word separators. Each ``window_words``-word n-gram of an item is a pattern, and a single pass matches them all.
"""

import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.llm.arrays import merge_spans
from catalake.llm.frames import (
    add_computed_columns,
    get_unused_column_name,
    to_valid_text,
)
from catalake.sources.scratch import materialize, release

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_CONTAMINATION_SCHEMA = f"n_words bigint, item_ids array<string>, word_spans {_SPANS_TYPE}, char_spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching ``window_words``-word n-grams from the benchmark's ``text_columns``.

    Shorter benchmark texts are matched in full. Each automaton holds up to about ``pattern_bytes`` of patterns and
    uses about 40 bytes of memory per pattern byte in every task. Larger benchmarks are split across several automata,
    with one corpus scan each.
    """

    text_columns: Sequence[str] = ("text",)
    window_words: int = 10
    pattern_bytes: int = 4_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark``, whose items are identified by ``item_id``.

    Adds ``n_words`` (word count), ``n_hit`` (matched word count), ``contaminated`` (whether anything matched) and
    ``item_ids`` (matching item IDs as sorted strings). ``word_spans`` and ``char_spans`` hold the merged, half-open
    match spans as word indices and as code point offsets into the original text.

    Null or empty text has no words in either input. Items with identical words are all listed, and IDs are
    deduplicated. An item with a null ID counts as contamination but is not listed. Each document is checked
    independently on its full text. Other columns pass through unless an output column has the same name. Empty
    ``docs`` returns no rows, and an empty benchmark flags no documents.
    """
    prior_col = get_unused_column_name(docs, "before")
    automata = _build_automata(benchmark, config)
    checkpoints = []
    scanned = _scan(docs, next(automata), F.lit(None).cast("boolean"))
    for automaton in automata:
        # Materialize each scan so that only one automaton is in memory at a time.
        checkpoints.append(
            materialize(
                scanned.withColumn(prior_col, F.struct("item_ids", "word_spans"))
            )
        )
        release(*checkpoints[:-1])
        scanned = _scan(checkpoints[-1], automaton, F.col(prior_col))

    n_hit = F.aggregate(
        "word_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return scanned.drop(prior_col).withColumns(
        {"n_hit": n_hit, "contaminated": F.size("word_spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, keeping only the input columns."""
    wrapped = docs.select(F.struct("*").alias("document"), "text")
    return (
        find_contamination(wrapped, benchmark, config)
        .filter(~F.col("contaminated"))
        .select("document.*")
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _join_with_word_boundaries(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Each byte decodes to one character."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _build_automata(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[ahocorasick.Automaton]:
    """Yield one or more automata that map each pattern to its word count and the IDs of the items containing it."""
    texts = F.explode(
        F.array(
            *(to_valid_text(column).cast("binary") for column in config.text_columns)
        )
    )
    automaton, size_bytes = ahocorasick.Automaton(), 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), texts
    ).toLocalIterator():
        words = _words(bytes(text))
        ngram_size = min(config.window_words, len(words))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            if size_bytes >= config.pattern_bytes:
                automaton.make_automaton()
                yield automaton
                automaton, size_bytes = ahocorasick.Automaton(), 0
            pattern = _join_with_word_boundaries(words[start : start + ngram_size])
            size_bytes += len(pattern)
            if pattern not in automaton:
                automaton.add_word(pattern, (ngram_size, set()))
            automaton.get(pattern)[1].add(item_id)
    automaton.make_automaton()
    yield automaton


def _scan(
    docs: DataFrame, automaton: ahocorasick.Automaton, prior_matches: Column
) -> DataFrame:
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        automaton if len(automaton) else None
    )

    def scan_document(row: dict) -> tuple:
        words = _words(row["text"])
        prior = row["before"] or {"item_ids": (), "word_spans": ()}
        matched_ids = set(prior["item_ids"])
        spans = [(span["start"], span["end"]) for span in prior["word_spans"]]
        if broadcast_automaton.value is not None:
            normalized_text = _join_with_word_boundaries(words)
            position = 0
            word_offset = 0
            matched_id_sets = {}
            for end_index, (ngram_size, item_ids) in broadcast_automaton.value.iter(
                normalized_text
            ):
                word_offset += normalized_text.count(" ", position, end_index)
                position = end_index
                spans.append((word_offset - ngram_size, word_offset))
                # A prompt shared by thousands of items can match thousands of times, so merge each ID set only once.
                matched_id_sets[id(item_ids)] = item_ids
            matched_ids.update(*matched_id_sets.values())
        spans = merge_spans(spans)
        return (
            len(words),
            sorted(matched_ids - {None}),
            spans,
            _to_char_spans(row["text"], spans),
        )

    input_col = F.struct(
        to_valid_text().cast("binary").alias("text"), prior_matches.alias("before")
    )
    return add_computed_columns(docs, input_col, _CONTAMINATION_SCHEMA, scan_document)


def _to_char_spans(
    text: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    if not word_spans:
        return []
    offsets = [
        word.span()
        for word in itertools.islice(
            _WORD_PATTERN.finditer(text.decode()), word_spans[-1][1]
        )
    ]
    return [(offsets[start][0], offsets[end - 1][1]) for start, end in word_spans]
