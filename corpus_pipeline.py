"""Corpus preprocessing pipeline: five ``catalake.llm`` stages that turn raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All stages except the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.llm.decontamination import drop_contaminated
from catalake.llm.frames import session_setting, get_unused_column_name
from catalake.llm.language import drop_unidentified, train_language_model
from catalake.llm.near_duplicates import drop_near_duplicates
from catalake.llm.packing import plan_sequences
from catalake.llm.repeats import remove_repeats
from catalake.operators.partitioning import ensure_parallelism
from catalake.session import get_session
from catalake.sources.scratch import materialize, release

# Limit memory use: by default Spark sends text to Python in 64 MB batches, and both sides retain the buffers.
SMALL_ARROW_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", 2**22)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    docs.sparkSession.conf.set(*SMALL_ARROW_BATCHES)
    return ensure_parallelism(docs)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that clearly match no known language.

    Texts with no letters, including null and empty ones, are dropped. Rows are not dropped for a missing label or id.
    """
    return drop_unidentified(_prepare_documents(docs), train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, linked by 80% five-word shingle overlap.

    Duplicate rows are kept once. Texts without words and rows without an id are never matched and are retained.
    """
    return drop_near_duplicates(_prepare_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring and recompute ``n_chars`` for the modified documents.

    Documents whose entire text is removed are dropped. Texts under 200 bytes, including null and empty ones, are
    unchanged.
    """
    original_length_col = get_unused_column_name(docs, "length")
    text_length = F.length("text")
    deduped = remove_repeats(
        _prepare_documents(docs).withColumn(original_length_col, text_length)
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            text_length < F.col(original_length_col),
            text_length.cast(docs.schema["n_chars"].dataType),
        )
        deduped = deduped.withColumn("n_chars", n_chars.otherwise(F.col("n_chars")))
    return deduped.drop(original_length_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(
        _prepare_documents(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plan the packing of all rows into 2,048-token sequences. A null or empty text contributes only its end token."""
    return plan_sequences(_prepare_documents(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    The session's Arrow batch size is restored afterwards. Calling a stage directly leaves the reduced size in place
    so that it applies when the result is evaluated.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with session_setting(spark, *SMALL_ARROW_BATCHES):
        for _, stage in STAGES:
            result = materialize(stage(spark, docs, sf_dir))
            release(docs)
            docs = result
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the layout of the sequences")
    folders = parser.parse_args()
    run(get_session("corpus-pipeline"), folders.input).write.parquet(folders.output)
