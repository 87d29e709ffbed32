"""Test GRU backpropagation against numerical gradients and predictions against held-out labels."""

import random

import numpy as np
import pytest

from starsift.frames import create_literal_df
from starsift.llm import gru, jobs, language_id
from tests.comparison import rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    create_documents_df,
    make_edge_case_rows,
)

# Two synthetic languages with identical letter frequencies, distinguishable only by byte order.
SYLLABLES = {"rising": ["abc", "def", "gé "], "falling": ["cba", "fed", " ég"]}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(lang, seed, num_syllables=60):
    return "".join(random.Random(seed).choices(SYLLABLES[lang], k=num_syllables))


def create_training_df(spark):
    records = [
        (doc_id, generate_language_text(lang, doc_id), lang)
        for doc_id, lang in enumerate(["rising"] * 90 + ["falling"] * 10)
    ]
    records += [(None, generate_language_text("rising", 0), "rising")] * 2
    records += [(200, None, "mute"), (201, "1234", "digits"), (202, "unlabelled", None)]
    return with_extra_columns(create_literal_df(spark, records, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(create_training_df(spark), sample_size=40, steps=60)


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.Network.initial(3, 2, rng))
    )
    windows = rng.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 1] = gru.PADDING_ID
    _, gradients = network.loss_and_gradient(windows, labels)
    for param, gradient in zip(network, gradients):
        perturbation = rng.normal(size=param.shape) * 1e-6
        if param is network.inputs:
            perturbation[:, gru.PADDING_ID :: gru.VOCAB_SIZE] = 0
        param += perturbation
        loss_plus = network.loss_and_gradient(windows, labels)[0]
        param -= 2 * perturbation
        loss_minus = network.loss_and_gradient(windows, labels)[0]
        param += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5, abs=1e-15
        )


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = gru.Network.initial(4, 2, np.random.default_rng(1))
    baseline, left_changed, right_changed, padded = (
        network.probabilities(np.array(window)[:, None])[1, 0, 0]
        for window in (
            [1, 2, 3],
            [9, 2, 3],
            [1, 2, 9],
            [1, 2, 3, gru.PADDING_ID, gru.PADDING_ID],
        )
    )
    assert (
        baseline != left_changed
        and baseline != right_changed
        and baseline == pytest.approx(padded)
    )


def test_predicts_dominant_language_and_spans_for_mixed_text(spark, model):
    prefix = generate_language_text("rising", 500, 2_000)
    body = generate_language_text("falling", 501, 6_000)
    docs_df = create_documents_df(spark, [(1, prefix + body)])
    (row,) = language_id.label_spans(
        language_id.identify_language(docs_df, model), model
    ).collect()
    assert model.languages == ["falling", "rising"]
    assert row.lang_pred == "falling"
    assert row.lang_probabilities == pytest.approx(
        {"falling": 0.75, "rising": 0.25}, abs=0.03
    )
    labels = [
        span.lang for span in row.lang_spans for _ in range(span.start, span.stop)
    ]
    expected = ["rising"] * len(prefix.encode()) + ["falling"] * len(body.encode())
    assert len(labels) == len(expected) and np.mean(np.array(labels) == expected) > 0.98


def test_labels_edge_case_rows_as_known_language_or_undetermined(spark, model):
    docs_df = with_extra_columns(
        create_documents_df(
            spark, [*make_edge_case_rows(), (9100, "12 + 34 \U0001f3d5"), (9101, "场")]
        )
    )
    result = collect_with_clutter(
        language_id.label_spans(language_id.identify_language(docs_df, model), model)
    )
    assert len(result) == len(make_edge_case_rows()) + 2
    for row in result:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
            assert (row.lang_spans[0].start, row.lang_spans[-1].stop) == (
                0,
                len(row.text.encode()),
            )
        else:
            assert (
                row.lang_pred,
                row.score,
                row.lang_probabilities,
                row.lang_spans,
            ) == ("und", 0.0, None, [])


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = language_id.fit(
        create_training_df(spark).repartition(5), sample_size=40, steps=60
    )
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(model.network, refitted_model.network)
    )


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    docs_df = create_documents_df(
        spark,
        [
            (
                1,
                generate_language_text("rising", 600)
                + generate_language_text("falling", 601, 20),
            ),
            (2, None),
        ],
    ).orderBy("doc_id")
    for name, original_model in {
        "trained": model,
        "ignorant": language_id.LanguageModel([], None),
    }.items():
        language_id.save(spark, original_model, str(tmp_path / name))
        loaded_model = language_id.load(spark, str(tmp_path / name))
        assert (
            language_id.identify_language(docs_df, loaded_model).collect()
            == language_id.identify_language(docs_df, original_model).collect()
        )


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_model = language_id.fit(create_literal_df(spark, [], LABELLED_SCHEMA))
    assert rows(
        language_id.identify_language(
            create_documents_df(spark, [(1, "abc")]), empty_model
        ),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert (
        language_id.identify_language(create_documents_df(spark, []), model).collect()
        == []
    )


def test_job_predicts_language_of_held_out_documents(spark, small_shop):
    predictions_df = jobs.language_predictions(spark, small_shop).join(
        jobs.read_table(spark, small_shop), "doc_id"
    )
    matches = [
        predicted == expected
        for predicted, expected in rows(
            predictions_df.filter("held_out"), "lang_pred", "lang"
        )
    ]
    assert len(matches) > 150 and np.mean(matches) >= 0.98
