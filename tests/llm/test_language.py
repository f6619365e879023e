import numpy as np
import pytest

from catalake.llm import language
from catalake.llm.language import (
    SubwordHasher,
    drop_unidentified,
    identify_language,
    train_language_model,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    index_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_rows(seeds: range) -> list[tuple]:
    languages = [*SYLLABLES, "aa", "aa"]
    return [
        (
            seed,
            generate_text(seed, 3 + seed % 60, languages[seed % 5]),
            languages[seed % 5],
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, make_labelled_rows(range(600))), max_examples=300
    )


def test_subwords_respect_word_boundaries_and_are_independent_of_block_size(
    monkeypatch,
):
    def get_buckets(text: str) -> list[int]:
        return sorted(np.concatenate(list(SubwordHasher().buckets(text))).tolist())

    assert len(get_buckets("ab")) == len(
        ["a", "b", "<a", "ab", "b>", "<ab", "ab>", "<ab>"]
    )
    assert get_buckets("AB, 12 é") == sorted(get_buckets("ab") + get_buckets("É"))
    expected = get_buckets(generate_text(1, 40))
    monkeypatch.setattr(language, "_BLOCK_CHARS", 7)
    assert get_buckets(generate_text(1, 40)) == expected


def test_identifies_and_accepts_held_out_documents(spark, model):
    rows = identify_language(
        documents(spark, make_labelled_rows(range(1000, 1500))), model
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.99
    )


def test_classifies_full_text_and_rejects_unknown_script(spark, model):
    texts = [
        f"{generate_text(1, 5000, 'aa')} {generate_text(2, 30_000, 'cc')}",
        "это совсем другой язык и другая азбука",
    ]
    predictions = index_by_id(identify_language(documents(spark, texts), model))
    assert predictions[0].lang_pred == "cc" and predictions[1].rejected


def test_scores_are_calibrated_with_noisy_labels(spark):
    rows = [
        (
            seed,
            generate_text(seed, 40, ("aa", "bb")[seed % 2]),
            "xy"[(seed + (seed % 7 < 2)) % 2],
        )
        for seed in range(1400)
    ]
    predictions_df = identify_language(
        documents(spark, rows[1000:]),
        train_language_model(documents(spark, rows[:1000])),
    )
    [(accuracy, mean_score)] = predictions_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(score)"
    ).collect()
    assert accuracy == pytest.approx(5 / 7, abs=0.05) and mean_score == pytest.approx(
        accuracy, abs=0.07
    )


def test_training_sample_is_bounded_and_includes_rare_languages(spark):
    examples = language._sample_examples(
        documents(spark, [*make_labelled_rows(range(300)), (300, "rare words", "zz")]),
        40,
    )
    assert sum(map(len, examples.values())) == 40 and list(examples) == [
        "aa",
        "bb",
        "cc",
        "zz",
    ]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (9, "12 + 3 😀", "aa")])
    )
    model = train_language_model(docs)
    predictions_df = identify_language(docs, model)
    assert collect_sorted_rows(
        predictions_df.filter("rejected"), "doc_id", "lang_pred", "score"
    ) == [(doc_id, "und", 0) for doc_id in (1, 2, 3, 9)]
    assert predictions_df.filter("lang_pred = lang").count() == 6
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns and identified_df.count() == 6

    untrained_model = train_language_model(documents(spark, []))
    assert drop_unidentified(docs, untrained_model).count() == 6
    assert identify_language(documents(spark, []), model).count() == 0
