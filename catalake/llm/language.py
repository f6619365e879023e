"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2016).

The character n-grams of each word are hashed to rows of an embedding table. The model has a small, fixed size:
it is trained in NumPy on a bounded sample of labeled rows, then applied to each full document on the executors.
"""

import itertools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.llm.frames import add_computed_columns, to_valid_text
from catalake.operators.combine import lookup_join
from catalake.sources.scratch import materialize, materialize_with_metrics, release

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
EMBEDDING_DIM = 16

_BLOCK_CHARS = 2**14
_BATCH_SIZE = 16


class SubwordHasher:
    """Hashes the character n-grams of each word (a lowercased run of letters and marks), including word boundaries."""

    def __init__(self) -> None:
        self._is_letter = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )
        self._in_word = self._is_letter.copy()
        self._in_word[:0x10000] |= [
            unicodedata.category(chr(code_point))[0] == "M"
            for code_point in range(0x10000)
        ]

    def buckets(self, text: str) -> Iterator[np.ndarray]:
        """Yield the hash bucket of every n-gram in bounded-size chunks, or nothing if the text has no letters."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        if not self._is_letter[code_points].any():
            return
        for start in range(0, len(code_points), _BLOCK_CHARS):
            block = code_points[start : start + _BLOCK_CHARS + MAX_NGRAM_LENGTH - 1]
            in_word = self._in_word[block]
            block = np.where(in_word, block, ord(" "))
            hashes = block * 0x9E3779B1
            ngram_hashes = [hashes[:_BLOCK_CHARS][in_word[:_BLOCK_CHARS]]]
            valid_mask = in_word[:-1] | in_word[1:]
            for offset in range(1, MAX_NGRAM_LENGTH):
                hashes = (hashes[:-1] + block[offset:]) * 0x9E3779B1
                ngram_hashes.append(hashes[:_BLOCK_CHARS][valid_mask[:_BLOCK_CHARS]])
                valid_mask = valid_mask[:-1] & in_word[offset:-1]
            yield np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over averaged n-gram embeddings.

    Logits for a text with ``n`` n-grams are scaled by ``sharpness * n / (n + doubt)``, so short texts score lower.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0

    def probabilities(
        self, embedding_sums: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        """Return per-language probabilities from each text's embedding sum and n-gram count."""
        return _softmax(
            embedding_sums
            @ self.weights
            * (self.sharpness / (ngram_counts + self.doubt))[:, None]
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    steps: int = 1500,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text`` on at most ``max_examples`` full documents.

    Rows with no label or no letters are ignored; if none remain, the model has no languages. The sample is
    deduplicated, roughly balanced across languages, and selected by a hash of text and label, so it is independent
    of row order and IDs. Every fifth example of each language is held out to calibrate the probabilities.
    """
    examples = _sample_examples(docs, max_examples)
    train_set = [
        [example for i, example in enumerate(group) if i % 5 != 4]
        for group in examples.values()
    ]
    model = LanguageModel(
        tuple(examples),
        *_train_sgd(train_set, steps, learning_rate, np.random.default_rng(seed)),
    )
    return _calibrate(model, [group[4::5] for group in examples.values()])


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated ``score``, and a ``rejected`` flag for low scores.

    Only ``text`` is read. Text that is null or has no letters is labeled ``und`` with a score of 0 and rejected. Ties
    are broken alphabetically. A model with no languages labels every text ``und`` but does not reject text that has
    letters. Long texts are not truncated, and duplicate rows get identical results. Other columns pass through unless
    an output column has the same name. Empty input returns no rows.
    """
    hasher = SubwordHasher()

    def predict(text: str) -> tuple:
        embedding_sum = np.zeros((1, EMBEDDING_DIM))
        ngram_count = 0
        for buckets in hasher.buckets(text):
            embedding_sum += np.ones(len(buckets), np.float32) @ model.embeddings.take(
                buckets, axis=0
            )
            ngram_count += len(buckets)
        if not ngram_count or not model.languages:
            return UNDETERMINED, 0.0, not ngram_count
        [probs] = model.probabilities(embedding_sum, np.array([ngram_count]))
        return (
            model.languages[probs.argmax()],
            float(probs.max()),
            bool(probs.max() < min_score),
        )

    return add_computed_columns(
        docs,
        to_valid_text(),
        "lang_pred string, score double, rejected boolean",
        predict,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Drop the documents rejected by :func:`identify_language`, keeping only the input columns."""
    wrapped = docs.select(F.struct("*").alias("document"), "text")
    return (
        identify_language(wrapped, model, min_score)
        .filter(~F.col("rejected"))
        .select("document.*")
    )


def _sample_examples(docs: DataFrame, limit: int) -> dict[str, list[np.ndarray]]:
    """Return sampled examples by language in sorted order, each a two-row array of distinct buckets and counts."""
    labeled_docs = (
        docs.select(F.col("lang").cast("string"), to_valid_text().alias("text"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text", "lang") / 2.0**64 + 0.5)
    )
    keys = materialize(labeled_docs.select("lang", "draw").distinct())
    lang_counts = keys.groupBy("lang").agg(F.count("*").alias("size"))
    # draw * size estimates a row's rank within its language, so sorting by it samples languages roughly round-robin.
    ranked = lookup_join(keys, lang_counts, ["lang"]).orderBy(
        F.col("draw") * F.col("size"), "lang", "draw"
    )
    sampled_keys, metrics = materialize_with_metrics(
        ranked.limit(limit).select("lang", "draw"), rows=F.count("*")
    )
    release(keys)
    if not metrics["rows"]:
        return {}

    hasher = SubwordHasher()

    def count_buckets(text: str) -> tuple:
        buckets = np.concatenate([np.empty(0, np.uint32), *hasher.buckets(text)])
        return (np.array(np.unique(buckets, return_counts=True), np.int32).tobytes(),)

    sample = labeled_docs.join(F.broadcast(sampled_keys), ["lang", "draw"]).distinct()
    features = add_computed_columns(
        sample, F.col("text"), "counts binary", count_buckets
    ).filter(F.length("counts") > 0)
    examples: dict[str, list[np.ndarray]] = {}
    for language, _, counts in sorted(
        features.select("lang", "draw", "counts").collect()
    ):
        examples.setdefault(language, []).append(
            np.frombuffer(counts, np.int32).reshape(2, -1)
        )
    release(sampled_keys)
    return examples


def _train_sgd(
    examples: list[list[np.ndarray]],
    steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights with SGD on the cross-entropy loss, sampling languages uniformly.

    Each step samples between 8 and 256 n-grams per example, so that the model also learns to classify short texts.
    Embeddings are zero-initialized, so unseen n-grams do not favor any language.
    """
    embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
    weights = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(examples))
    ).astype(np.float32)
    if len(examples) < 2:
        return embeddings, weights

    def sample_ngrams(label: int, count: int) -> np.ndarray:
        buckets, counts = examples[label][rng.integers(len(examples[label]))]
        cumulative_counts = np.cumsum(counts)
        return buckets[
            np.searchsorted(
                cumulative_counts,
                rng.integers(cumulative_counts[-1], size=count),
                "right",
            )
        ]

    for lr in np.linspace(learning_rate, 0, steps, endpoint=False).tolist():
        labels, ngram_count = rng.integers(len(examples), size=_BATCH_SIZE), 2 ** int(
            rng.integers(3, 9)
        )
        batch_buckets = np.array(
            [sample_ngrams(label, ngram_count) for label in labels]
        )

        mean_embeddings = embeddings[batch_buckets].mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ weights)
        logit_grads[np.arange(_BATCH_SIZE), labels] -= 1
        flat_indices = batch_buckets[:, :, None] * EMBEDDING_DIM + np.arange(
            EMBEDDING_DIM
        )
        updates = np.repeat(
            lr / ngram_count * logit_grads @ weights.T, ngram_count, axis=0
        )
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        weights -= lr / _BATCH_SIZE * mean_embeddings.T @ logit_grads
    return embeddings, weights


def _calibrate(
    model: LanguageModel, holdout_set: list[list[np.ndarray]]
) -> LanguageModel:
    """Grid-search the logit scaling and return the model with the lowest cross-entropy on the holdout set."""
    examples = list(itertools.chain(*holdout_set))
    if not examples or len(holdout_set) < 2:
        return model
    embedding_sums = np.array(
        [counts @ model.embeddings[buckets] for buckets, counts in examples]
    )
    ngram_counts = np.array([counts.sum() for _, counts in examples])
    # Smooth the labels as in Platt scaling: the smaller the holdout set, the stronger the smoothing.
    one_hot = np.repeat(
        np.eye(len(holdout_set)), [len(group) for group in holdout_set], axis=0
    )
    targets = (one_hot * len(examples) + 1 / len(holdout_set)) / (len(examples) + 1)
    candidates = (
        replace(model, sharpness=float(logit_scale), doubt=pseudocount)
        for logit_scale in np.geomspace(1 / 8, 8, 25)
        for pseudocount in (0.0, 4.0, 16.0, 64.0)
    )
    return max(
        candidates,
        key=lambda m: (
            targets * np.log(m.probabilities(embedding_sums, ngram_counts) + 1e-300)
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
