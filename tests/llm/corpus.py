"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": ("ka", "ri", "to", "mu", "ne", "sa", "ho", "yu"),
    "bb": ("sch", "ün", "ber", "eit", "ach", "ge", "lö", "zw"),
    "cc": ("ció", "ña", "que", "dos", "lla", "ez", "ar", "mi"),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """anchor band base_failed before center check class component component_id contaminated content copy
    data digest distance document draw group item_ids kept kept_bytes key length loser n_chars n_words node nodes number
    offset origin original part passage payload rejected rest row rows runs score shard size slot tokens
    vector""".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in one synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from texts (assigned IDs from 0) or from tuples of leading column values."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS.names, row)) for row in records], DOCUMENTS
        )
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column; empty, blank, very long and duplicate texts; and a duplicate row."""
    duplicate_row = (7, generate_text(7, 60), "aa", "web")
    return [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (3, " \t\n\x0b\x0c\r", None, "web"),
        (4, generate_text(4, 30_000), "aa", None),
        (5, generate_text(5, 50, "bb") + " 😀 É x", "bb", "web"),
        (6, generate_text(5, 50, "bb") + " 😀 É x", "bb", "web"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(8, 40, "bb"), "bb", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, plus one whose name requires quoting."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "a.b c")),
    )


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``id_col``."""
    return {row[id_col]: row for row in df.collect()}
