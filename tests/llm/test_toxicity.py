"""Tests for the conditional random field (CRF) and toxicity scoring. The insults are made up."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import drop_toxic, fit_toxicity, score_toxicity
from tillsight.llm.crf import UNKNOWN, LinearChainCRF, TokenSequences
from tillsight.llm.queries import read_table, toxicity_scores

INSULTS = ["grixling", "grixlord", "grixlet", "grixlump", "thwomp", "chyx"]


def generate_toxic_text(seed, num_words=60):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(2 + num_words // 60):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(303)]
    docs_df = make_documents_df(
        spark, [*texts, *texts[:9], (300, None), (301, ""), (None, "thwomp")]
    )
    labels = make_df(
        spark, [*labels, *labels[:9], (None, 1), (7, None)], doc_id=int, toxic=int
    )
    return fit_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels)
    )


@pytest.mark.parametrize("length", [1, 2, 5, 8, 11])
def test_crf_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    crf = LinearChainCRF(rng.normal(0, 2, length), rng.normal(0, 2, (3, 2)))
    positions = np.arange(length)
    tokens = TokenSequences(positions % 7 == 0, positions, positions)
    tag_paths = np.array(list(product((0, 1), repeat=length)))
    prev_tags = np.where(tokens.is_first, 2, np.roll(tag_paths, 1, axis=1))
    potentials = np.exp(
        tag_paths @ crf.weights + crf.transitions[prev_tags, tag_paths].sum(axis=1)
    )
    assert crf.marginals(tokens) == pytest.approx(
        potentials @ tag_paths / potentials.sum()
    )


def test_crf_learns_tag_transitions():
    # Feature 1 is toxic only after feature 0, and some tokens are unlabelled.
    features = np.tile([2, 0, 1, 2, 2, 1], 50)
    tags = np.tile([0, 1, 1, 0, 0, 0], 50)
    positions = np.arange(len(tags))
    tokens = TokenSequences(positions % 6 == 0, positions, features)
    crf = LinearChainCRF.fit(
        tokens, np.where(positions % 7, tags, UNKNOWN), 3, penalty=0.01, steps=100
    )
    assert crf.marginals(tokens) == pytest.approx(tags, abs=0.05)


def test_classifies_unseen_documents(spark, model):
    texts = [
        (n, generate_toxic_text(n, n) if n % 2 else generate_text(n, n))
        for n in range(400, 500)
    ]
    actual = collect_rows(
        score_toxicity(make_documents_df(spark, texts), model), "doc_id", "predicted"
    )
    assert actual == [(n, n % 2) for n in range(400, 500)]


def test_spans_use_code_point_offsets_and_cover_unseen_word_forms(model):
    text = "ñéü 😀 ba, THWOMP! de la grixlish me"
    (prediction,) = model.judge(pa.array([text])).to_pylist()
    flagged_words = [text[span["start"] : span["end"]] for span in prediction["spans"]]
    assert flagged_words == ["THWOMP", "grixlish"]


def test_scores_all_edge_case_rows(spark, model):
    long_clean_text = generate_text(1, 500_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "..."),
        (3, long_clean_text),
        (4, f"{long_clean_text} chyx"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, "chyx thwomp"), (5, "chyx thwomp")])
    )
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == 7
    by_id = {row.doc_id: row for row in scores}
    assert (
        0
        < by_id[1].score
        == by_id[2].score
        == by_id[3].score
        == by_id[None].score
        < 0.1
    )
    assert by_id[4].spans[0].start == len(long_clean_text) + 1
    assert by_id[5].predicted == 1

    non_toxic_df = drop_toxic(docs_df.filter("doc_id IS DISTINCT FROM 4"), model)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_rows(non_toxic_df, "doc_id") == [(None,), (1,), (2,), (3,)]


def test_learns_whole_phrases_from_span_annotations(spark):
    starts = {n: len(generate_text(n, 20)) + 1 for n in range(40)}
    texts = [
        (n, f"{generate_text(n, 20)} {'go thwomp off' if n % 2 else 'go off'} ba")
        for n in starts
    ]
    labels = [
        (n, n % 2, [(start, start + 13)] if n % 2 else None)
        for n, start in starts.items()
    ]
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    labels = make_df(spark, labels, doc_id=int, toxic=int, marked=spans_type)
    span_model = fit_toxicity(make_documents_df(spark, texts), labels, spans="marked")
    toxic, clean = span_model.judge(
        pa.array(["ñé go thwomp off de", "ñé go off de"])
    ).to_pylist()
    assert [(span["start"], span["end"]) for span in toxic["spans"]] == [(3, 16)]
    assert toxic["score"] > 0.7 > clean["score"]


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_toxicity(empty_df, make_df(spark, [], doc_id=int, toxic=int))
    assert collect_rows(score_toxicity(empty_df, untrained_model)) == []
    (prediction,) = untrained_model.judge(pa.array(["thwomp"])).to_pylist()
    assert prediction == {"score": pytest.approx(0), "spans": []}


@pytest.mark.parametrize("text", ["ba {0}", "{1}"], ids=["no telling word", "no word"])
def test_predicts_non_toxic_without_informative_words(spark, text):
    docs_df = make_documents_df(
        spark, [(n, text.format(n, "!" * n)) for n in range(40)]
    )
    labels_df = make_df(
        spark, [(n, int(n > 3)) for n in range(40)], doc_id=int, toxic=int
    )
    assert (
        collect_rows(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)), "predicted"
        )
        == [(0,)] * 40
    )


def test_held_out_predictions_match_labels(spark, large_tables):
    scores_df = toxicity_scores(spark, large_tables).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, large_tables, "labels"), "doc_id")
    positive_rates = collect_by_key(
        labelled_df.groupBy("toxic").avg("predicted"), "toxic"
    )
    assert positive_rates[1][1] > 0.9
    assert positive_rates[0][1] < 0.01
