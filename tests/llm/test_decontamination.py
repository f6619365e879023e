"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from catalake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    index_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def test_matches_word_10grams_or_entire_short_items(spark):
    items_df = benchmark(
        spark,
        [
            (9, TWELVE_WORDS),
            (10, TWELVE_WORDS),
            (10, TWELVE_WORDS),
            (3, "Café noir?"),
            (4, "go go"),
        ],
    )
    texts = [
        "😀 ONE, two_three\nfour five six seven eight nine... ten! zero",
        "one two three four five six seven eight nine",
        "someone two three four five six seven eight nine ten",
        f"{TWELVE_WORDS}; café-noir",
        "CAFÉ noir",
        "go go go stop go",
    ]
    result_df = find_contamination(documents(spark, texts), items_df)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (0, 12, 10, ["10", "9"], True),
        (1, 9, 0, [], False),
        (2, 10, 0, [], False),
        (3, 14, 14, ["10", "3", "9"], True),
        (4, 2, 0, [], False),
        (5, 5, 3, ["4"], True),
    ]
    [(start, end)] = index_by_id(result_df)[0].char_spans
    assert (
        texts[0][start:end] == "ONE, two_three\nfour five six seven eight nine... ten"
    )


def test_matches_questions_and_answers_separately(spark):
    items_df = spark.createDataFrame(
        [("q1", "Which bird is it?", "A wren")], ["item_id", "question", "answer"]
    )
    docs = documents(spark, ["so which bird is it", "saw a wren", "is it a"])
    result_df = find_contamination(
        docs, items_df, MatchConfig(text_columns=("question", "answer"))
    )
    assert collect_sorted_rows(result_df, "doc_id", "word_spans") == [
        (0, [(1, 5)]),
        (1, [(1, 3)]),
        (2, []),
    ]


def test_sharded_automata_match_single_automaton(spark):
    items_df = benchmark(spark, [(seed, generate_text(seed, 20)) for seed in range(6)])
    docs = documents(
        spark,
        [
            f"{generate_text(seed, 20)} {generate_text(5 - seed, 14)} {generate_text(99, 5)}"
            for seed in range(6)
        ],
    )
    single_df, sharded_df = (
        find_contamination(docs, items_df, MatchConfig(pattern_bytes=size))
        for size in (10**6, 1000)
    )
    assert single_df.columns == sharded_df.columns and collect_sorted_rows(
        single_df
    ) == collect_sorted_rows(sharded_df)
    assert {row.n_hit for row in sharded_df.collect()} == {34}


def test_handles_long_document_repeating_prompt_shared_by_all_items(spark):
    items_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS item_id", f"'{TWELVE_WORDS}' AS text"
    )
    result_df = find_contamination(
        documents(spark, [f"{TWELVE_WORDS} stop " * 50_000]), items_df
    )
    assert collect_sorted_rows(
        result_df.selectExpr("n_hit", "size(item_ids)", "size(char_spans)")
    ) == [(600_000, 20_000, 50_000)]


def test_handles_edge_case_rows(spark):
    items_df = benchmark(
        spark,
        [
            (1, None),
            (2, "?!"),
            (None, generate_text(7, 12)),
            (4, generate_text(4, 30_000)[-200:]),
        ],
    )
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result_df = find_contamination(docs, items_df)
    assert collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "item_ids"
    ) == [(4, ["4"]), (7, []), (7, [])]
    assert collect_sorted_rows(result_df.filter("n_words = 0"), "doc_id", "before") == [
        (1, "mine"),
        (2, "mine"),
        (3, "mine"),
    ]
    clean_df = drop_contaminated(docs, items_df)
    assert (
        clean_df.columns == docs.columns
        and clean_df.count() == len(make_edge_case_rows()) - 3
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(
        make_edge_case_rows()
    )
    assert find_contamination(documents(spark, []), items_df).count() == 0
