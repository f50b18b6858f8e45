"""Tests for word-based language identification with character n-gram backoff for unseen words."""

import random
from collections import Counter

import numpy as np
import pytest

from pagelake.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from pagelake.llm.queries import document_languages
from pagelake.llm.tables import read_table
from tests.llm.corpora import (
    SYLLABLES,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, TextGenerator(seed, lang).text(300), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    rows += [(1, None, "dd"), (2, "no language", None), (3, "123", "ee")]
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows)), features_per_table=300
    )


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(make_documents_df(spark, texts), model).orderBy(
        "doc_id"
    )
    return [(row.lang_pred, row.score) for row in predictions_df.collect()]


def test_identifies_language_of_held_out_documents(spark, typical_corpus):
    predictions_df = document_languages(spark, typical_corpus).where("held_out")
    joined_df = predictions_df.join(
        read_table(spark, typical_corpus, "documents"), "doc_id"
    )
    assert joined_df.where("lang = lang_pred").count() > 0.97 * joined_df.count() > 0


def test_model_caps_features_and_excludes_languages_without_words(model):
    assert model.languages == list(SYLLABLES)
    assert np.bincount(model.tables[0].languages).tolist() == [300] * 3


def test_backs_off_from_words_to_progressively_shorter_ngrams(spark):
    rows = [
        (1, "abc " + "xyz " * 9 + "mnop", "first"),
        (2, "abcd zabc m n o " * 9, "second"),
    ]
    small_model = fit_language_model(make_documents_df(spark, rows))
    predicted = [
        lang
        for lang, _ in predict_languages(
            spark, small_model, ["ABC!", "abcabc", "qmnoq", "qmqnq"]
        )
    ]
    assert predicted == ["first", "second", "first", "second"]


def test_handles_unseen_words_and_long_texts(spark, model):
    texts = ["".join(syllables * 2) for syllables in SYLLABLES.values()]
    texts += [TextGenerator(9, "bb").text(300_000), "ción" * 100_000]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        *SYLLABLES,
        "bb",
        "cc",
    ]


def test_texts_without_letters_are_undetermined_and_unseen_scripts_score_zero(
    spark, model
):
    texts = [None, "", "12 + 3 …", "́", "ጤና ይስጥልኝ"]
    assert predict_languages(spark, model, texts) == [*[("und", 0.0)] * 4, ("aa", 0.0)]


def test_filter_rejects_unknown_language_and_keeps_known_languages(
    spark, typical_corpus
):
    docs_df = read_table(spark, typical_corpus, "documents")
    non_english_model = fit_language_model(
        docs_df.where("lang != 'en' AND doc_id % 2 = 0")
    )
    held_out_df = docs_df.where("doc_id % 2 = 1")
    input_counts = to_multiset(held_out_df, "lang")
    output_counts = to_multiset(
        filter_by_language(held_out_df, non_english_model), "lang"
    )
    assert output_counts.pop(("en",), 0) < 0.2 * input_counts.pop(("en",))
    assert output_counts.total() > 0.97 * input_counts.total()


def test_mixed_known_languages_score_high_and_unknown_language_scores_low(spark, model):
    mixed_text = f"{TextGenerator(8, 'aa').text(120)} {TextGenerator(8, 'bb').text(80)}"
    unknown_text = "the quick brown fox jumps over the lazy dog " * 20
    (_, mixed_score), (_, unknown_score) = predict_languages(
        spark, model, [mixed_text, unknown_text]
    )
    assert unknown_score < 0.1 < 0.8 < mixed_score


def test_duplicate_training_texts_do_not_cause_false_rejections(spark):
    generator = TextGenerator()
    rows = [(1, generator.text(100), "aa")] * 300 + [
        (2, generator.text(100), "aa") for _ in range(100)
    ]
    held_out_df = make_documents_df(spark, [generator.text(100) for _ in range(50)])
    assert (
        filter_by_language(
            held_out_df, fit_language_model(make_documents_df(spark, rows))
        ).count()
        == 50
    )


@pytest.mark.parametrize("copies", [1, 50])
def test_unseen_words_are_not_penalized_in_scripts_without_spaces(spark, copies):
    rng = random.Random(0)
    phrases = ["".join(rng.choices("あいうえお", k=12)) for _ in range(200)]
    japanese_model = fit_language_model(
        make_documents_df(spark, [(1, "、".join(phrases[:100]), "ja")] * copies)
    )
    assert predict_languages(spark, japanese_model, ["、".join(phrases[100:])]) == [
        ("ja", 1.0)
    ]


def test_filter_returns_matching_rows_unchanged(spark, model):
    aa_text = TextGenerator(7, "aa").text(9)
    cc_text = TextGenerator(7, "cc").text(9)
    rows = [
        (1, aa_text),
        (1, aa_text),
        (None, aa_text),
        (2, cc_text),
        (3, None),
        (4, "ጤና"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected_df = with_conflicting_columns(make_documents_df(spark, rows[:4]))
    assert to_multiset(filter_by_language(docs_df, model)) == to_multiset(expected_df)
    assert to_multiset(
        filter_by_language(docs_df, model, languages=["cc"]), "doc_id"
    ) == Counter([(2,)])


def test_handles_empty_training_and_prediction_inputs(spark, model):
    assert predict_languages(
        spark, fit_language_model(make_documents_df(spark, [])), ["word"]
    ) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []
