import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, min_by

from reeltide.llm.documents import is_held_out
from reeltide.llm.language_id import (
    fit_language_model,
    identify_languages,
    language_spans,
)
from reeltide.llm.queries import read
from reeltide.llm.recurrent import (
    PADDING,
    compute_gradients,
    label_probabilities,
    train,
)
from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpus import make_documents_df


@pytest.fixture(scope="module")
def docs(spark, medium_dir):
    return read(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs.filter(~is_held_out(5)))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 4, (7, 5))
    labels = np.array([0, 1, 2, 1, 0])
    windows[4:, 1] = PADDING
    weights = train(windows, labels, hidden=3, steps=2)

    def compute_loss():
        target_probs = label_probabilities(weights, windows)[
            :, labels, np.arange(len(labels))
        ]
        return -np.log(target_probs[windows != PADDING], dtype=np.float64).mean()

    for param, grad in zip(weights, compute_gradients(weights, windows, labels)):
        for index in np.argwhere(grad)[::5]:
            param[tuple(index)] += 0.002
            loss_plus = compute_loss()
            param[tuple(index)] -= 0.004
            assert (loss_plus - compute_loss()) / 0.004 == pytest.approx(
                grad[tuple(index)], abs=1e-4
            )
            param[tuple(index)] += 0.002


def test_predictions_ignore_padding_and_use_bidirectional_context():
    window = np.array([[1], [2], [3]])
    weights = train(
        np.hstack([window, window + 1]), np.array([0, 1]), hidden=4, steps=3
    )
    baseline_probs = label_probabilities(weights, window)
    padded_probs = label_probabilities(weights, np.vstack([window, [[PADDING]] * 4]))
    np.testing.assert_allclose(padded_probs[:3], baseline_probs, rtol=1e-6)
    for position in (0, 2):
        perturbed_window = window.copy()
        perturbed_window[position] = 9
        assert (
            label_probabilities(weights, perturbed_window)[1] != baseline_probs[1]
        ).any()


def test_identifies_language_of_held_out_documents(docs, model):
    held_out_df = docs.filter(is_held_out(5))
    rows = collect_rows(
        identify_languages(held_out_df, model).join(held_out_df, "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        len(rows) > 100
        and np.mean([label == prediction for label, prediction in rows]) > 0.97
    )


def test_uses_full_text_and_labels_every_byte(spark, docs, model):
    clean_df = docs.filter(
        length("text").between(1000, 3000) & ~col("text").rlike("[!|#]")
    )
    text_by_lang = dict(
        collect_rows(clean_df.groupBy("lang").agg(min_by("text", "doc_id")))
    )
    first_lang, second_lang = model.languages[:2]
    text = f"{text_by_lang[first_lang]} {text_by_lang[second_lang] * 100}"
    mixed_df = make_documents_df(
        spark, [(1, text), (2, None), (3, ""), (4, "12 + 3 \N{POPCORN}")]
    )
    predictions = collect_sorted_rows(identify_languages(mixed_df, model))
    assert predictions[0][1] == second_lang and 0.8 < predictions[0][2] <= 1
    assert predictions[1:] == [(doc_id, "und", 0) for doc_id in (2, 3, 4)]
    spans = collect_sorted_rows(language_spans(mixed_df, model))
    labels = np.array(
        [lang for _, start, end, lang in spans for _ in range(start, end)]
    )
    assert len(labels) == len(text.encode())
    assert (
        np.mean(labels[:900] == first_lang) > 0.9
        and np.mean(labels[-900:] == second_lang) > 0.9
    )


def test_model_without_training_examples_predicts_undetermined(spark):
    unlabelled_df = make_documents_df(spark, [(1, "Some text.")]).withColumn(
        "lang", lit(None).cast("string")
    )
    model = fit_language_model(unlabelled_df)
    assert collect_sorted_rows(identify_languages(unlabelled_df, model)) == [
        (1, "und", 0)
    ]
    assert language_spans(unlabelled_df, model).isEmpty()
