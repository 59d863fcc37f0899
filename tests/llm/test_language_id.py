"""Tests for language identification with error-correcting output codes, on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import fit_languages, identify_languages
from tillsight.llm.language_id import LanguageModel, codewords
from tillsight.llm.queries import language_predictions, read_table

ALL_SYLLABLES = [
    consonant + vowel for consonant in "bdgklmnprstж" for vowel in "aeioué"
]
LANGUAGES = {
    name: random.Random(name).sample(ALL_SYLLABLES, 14) for name in ("aa", "bb", "cc")
}


def make_labelled_df(spark, rows):
    return make_df(spark, rows, doc_id=int, text=str, lang=str)


def make_decoder(codes, reliability):
    return LanguageModel(tuple(map(str, range(len(codes)))), codes, None, reliability)


@pytest.fixture(scope="module")
def model(spark):
    labels = ["aa"] * 100 + ["bb"] * 20 + ["cc"] * 10
    rows = [
        (n, generate_text(n, 60, LANGUAGES[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    rows += [rows[0], (200, None, "dd"), (201, "ba", None), (None, "ba", "ee")]
    return fit_languages(with_conflicting_columns(make_labelled_df(spark, rows)))


@pytest.mark.parametrize(
    ("count", "correctable"), [(2, 0), (4, 1), (6, 7), (7, 3), (100, 6)]
)
def test_decoder_corrects_bit_errors(count, correctable):
    codes = codewords(count)
    rng = np.random.default_rng(count)
    is_flipped = rng.permuted(
        np.tile(np.arange(codes.shape[1]) < correctable, (count, 1)), axis=1
    )
    decoded = make_decoder(codes, np.ones(codes.shape)).decode(
        np.where(is_flipped, -3.0, 3.0) * codes
    )
    assert decoded.field("language").to_pylist() == list(map(str, range(count)))
    assert set(decoded.field("corrected_bits").to_pylist()) == {correctable}


def test_decoder_downweights_unreliable_bits():
    codes = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    for reliability, expected in (([1, 1], "1"), ([1.8, 0.2], "0")):
        decoded = make_decoder(codes, np.tile(reliability, (2, 1))).decode(margins)
        assert decoded.field("language").to_pylist() == [expected]


def test_identifies_language_of_short_unseen_texts(spark, model):
    labels = list(LANGUAGES) * 30
    texts = (
        generate_text(seed, 10, LANGUAGES[lang])
        for seed, lang in enumerate(labels, 1000)
    )
    docs = make_documents_df(spark, enumerate(texts))
    assert model.languages == tuple(LANGUAGES)
    assert collect_rows(identify_languages(docs, model), "doc_id", "lang_pred") == list(
        enumerate(labels)
    )


def test_returns_prediction_for_all_edge_case_rows(spark, model):
    mostly_cc = f"{generate_text(1, 5000, LANGUAGES['aa'])} {generate_text(1, 400_000, LANGUAGES['cc'])}"
    rows = [(None, None), (1, ""), *[(2, "12 + 3 … ²")] * 2, (3, mostly_cc), (4, "語")]
    actual = collect_rows(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, rows)), model
        )
    )
    assert actual[:4] == [
        (doc_id, "und", 0.0, True, None, None) for doc_id in (None, 1, 2, 2)
    ]
    assert actual[4][1:4] == ("cc", pytest.approx(1), False)
    assert actual[5][1] in LANGUAGES and actual[5][3]


def test_handles_zero_or_one_training_language(spark):
    docs = make_documents_df(spark, [(1, "ba")])
    empty_model = fit_languages(make_labelled_df(spark, []))
    assert collect_rows(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert collect_rows(identify_languages(docs.limit(0), empty_model)) == []
    single_language_model = fit_languages(make_labelled_df(spark, [(1, "ba", "aa")]))
    (prediction,) = single_language_model.predict(pa.array(["zu"])).to_pylist()
    assert (prediction["language"], prediction["runner_up"], prediction["score"]) == (
        "aa",
        None,
        1.0,
    )


def test_accuracy_on_held_out_sample_documents(spark, medium_tables):
    predictions_df = language_predictions(spark, medium_tables).filter("held_out")
    evaluation_df = predictions_df.join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    )
    assert evaluation_df.agg(expr("avg(int(lang_pred = lang))")).first()[0] > 0.98
