from dataclasses import replace

import numpy as np
import pytest

from tabwright.llm.kernels import gru
from tabwright.llm.language_id import TrainingParams, fit_language_identifier
from tests.llm.support import multiset, make_random_text, with_clashing_columns

# Synthetic languages. The last two have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "ru": list("абвгдеж"),
    "up": ["abc", "bcd", "cda", "dab"],
    "down": ["cba", "dcb", "adc", "bad"],
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"
FAST_TRAINING = TrainingParams(steps=80, batch_windows=48, window_bytes=24)


def make_sentence(language, seed, num_words=12):
    return make_random_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def labelled(table):
    rows = [
        (seed, make_sentence(language, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    return table(
        LABELLED_SCHEMA,
        [*rows, (None, "unlabelled", None), (1, None, "none"), (2, "123", "digits")],
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(
        with_clashing_columns(labelled), training=FAST_TRAINING
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in gru.initial_weights(3, 4, rng).items()
    }
    symbols = rng.integers(0, 3, (6, 5))
    labels = rng.integers(0, 3, 5)
    symbols[4:, 0] = gru.PADDING

    def compute_loss(name, delta):
        probabilities = gru.position_probabilities(
            weights | {name: weights[name] + delta}, symbols
        )
        return -np.log(
            probabilities[labels, :, np.arange(5)].T[symbols != gru.PADDING]
        ).mean()

    for name, gradient in gru.loss_gradients(weights, symbols, labels).items():
        delta = 1e-6 * rng.standard_normal(gradient.shape)
        if name == "embedding":
            delta[:, :, gru.PADDING] = 0
        assert (gradient * delta).sum() == pytest.approx(
            (compute_loss(name, delta) - compute_loss(name, -delta)) / 2, rel=1e-5
        )


def test_classifies_held_out_text_even_when_only_letter_order_differs(
    identifier, table
):
    rows = [
        (seed, make_sentence(language, seed), language)
        for language in SYLLABLES
        for seed in range(100, 140)
    ]
    predictions = identifier.predict(table(LABELLED_SCHEMA, rows).coalesce(1)).collect()
    assert identifier.languages == ("down", "ru", "up")
    assert all(
        row.lang_pred == row.lang and 0.7 < row.score == max(row.probabilities) <= 1
        for row in predictions
    )


def test_predict_handles_edge_case_rows_and_does_not_truncate_long_text(
    identifier, corpus
):
    mostly_ru_text = make_sentence("up", 1, 2000) + " " + make_sentence("ru", 1, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "где"),
        (None, "где"),
        (4, mostly_ru_text),
    ]
    docs = with_clashing_columns(corpus(rows))
    predictions = identifier.predict(docs)
    assert predictions.columns == docs.columns
    expected = [
        (1, "und", False),
        (2, "und", False),
        (3, "und", False),
        *[(None, "ru", True)] * 2,
        (4, "ru", True),
    ]
    assert multiset(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == multiset(expected)


def test_segment_labels_every_byte(identifier, corpus):
    up_text = make_sentence("up", 5, 40)
    ru_text = make_sentence("ru", 5, 40)
    segments = dict(
        identifier.segment(corpus([(1, up_text + ru_text), (2, None)]))
        .select("doc_id", "segments")
        .collect()
    )
    labels = [
        segment.lang
        for segment in segments[1]
        for _ in range(segment.start, segment.end)
    ]
    expected = ["up"] * len(up_text.encode()) + ["ru"] * len(ru_text.encode())
    assert segments[2] == [] and np.mean(np.array(labels) == expected) > 0.95


def test_training_ignores_ids_and_partitioning_and_respects_sample_limit(labelled):
    params = replace(FAST_TRAINING, steps=2, sample_rows=7)
    baseline = fit_language_identifier(labelled, training=params)
    repartitioned = fit_language_identifier(
        labelled.drop("doc_id").repartition(5), training=params
    )
    assert all(
        (baseline.weights[name] == repartitioned.weights[name]).all()
        for name in baseline.weights
    )
    assert fit_language_identifier(
        labelled, training=replace(params, sample_rows=2)
    ).languages == ("down", "ru")


def test_model_fitted_on_empty_input_predicts_undetermined(table, corpus):
    identifier = fit_language_identifier(table(LABELLED_SCHEMA, []))
    assert identifier.predict(corpus([(1, "text")])).collect() == [
        (1, "text", "und", 0, [])
    ]
    assert identifier.predict(corpus([])).collect() == []
