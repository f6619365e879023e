"""Flag documents whose text statistics are outliers for their language and source, using only Spark SQL."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.llm.frames import WORD_PATTERN, to_valid_text
from catalake.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from catalake.operators.combine import lookup_join
from catalake.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

# Log-transformed sizes and square-root-transformed ratios are approximately normal. Each feature maps to a minimum
# spread that applies even to zero-variance groups: roughly the effect of one stray symbol, proper name or duplicate
# line on a short document. The minimum for length is high enough that length alone rarely causes a rejection.
FEATURES = {
    "ln(n_words)": 1.5,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_non_letters / word_chars)": 0.07,
    "sqrt(n_capitals / word_chars)": 0.07,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns listed in ``STATISTICS``; all are 0 for null or empty text.

    Words are split on ASCII whitespace, and characters are counted as code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any occurrence of a word 5-gram that appears more than once in the text.
    """
    text = to_valid_text()

    def compute_statistics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.length(F.regexp_replace(text, r"[\p{L}\s\p{M}]+", "")),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            )
        )

    parsed = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return docs.drop(*STATISTICS).select(
        "*", F.inline(F.transform(F.array(parsed), compute_statistics))
    )


def flag_quality_outliers(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-4,
) -> DataFrame:
    """Flag documents whose text statistics are outliers within their ``group_cols`` group.

    Returns ``doc_id``, the :func:`add_text_statistics` columns, ``base_failed``, ``kept`` and the robust Mahalanobis
    ``distance`` for every row.

    ``base_failed`` marks documents with fewer than ten words (including null or empty text) or with more than 20% of
    their words in repeated n-grams. These are rejected, excluded from the fit and given a null distance. A minimum
    covariance determinant (MCD) model is fitted per group on the remaining documents using ``support_fraction``.
    A document is kept unless the p-value of its distance, assuming normality, is below ``false_positive_rate``.

    Null is a valid group key. Duplicate rows are counted separately, and identical texts in a group get the same
    result. Texts are never truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    group_key = F.to_json(
        F.array(F.lit(""), *(F.col(name).cast("string") for name in group_cols))
    )
    doc_stats = materialize(
        add_text_statistics(docs.select("doc_id", "text", group_key.alias("group")))
        .withColumn("base_failed", base_failed)
        .withColumn("vector", F.when(~base_failed, F.array(*map(F.expr, FEATURES))))
        .drop("text")
    )
    base_passed = ~F.col("base_failed")
    model = fit_mcd(
        doc_stats.filter(base_passed).select("group", "vector"),
        list(FEATURES.values()),
        support_fraction,
    )
    distance = F.when(base_passed, F.sqrt(squared_mahalanobis_distance(len(FEATURES))))
    is_inlier = base_passed & (
        F.col("distance")
        <= chi_square_quantile(1 - false_positive_rate, len(FEATURES)) ** 0.5
    )
    return (
        lookup_join(doc_stats, model, ["group"], "left")
        .withColumn("distance", distance)
        .select(
            "doc_id",
            *STATISTICS[:5],
            "base_failed",
            is_inlier.alias("kept"),
            "distance",
            *STATISTICS[5:]
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` uses it per element."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            _let(
                _let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
            )
        )

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, _let(ngrams, count_from_ngrams)
    ).otherwise(0)
