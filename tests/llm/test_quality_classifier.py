import numpy as np
import pytest

from reeltide.llm.quality_classifier import (
    STATISTICS,
    compute_document_statistics,
    fit_quality_model,
)
from reeltide.llm.queries import quality_classifier, read
from tests.builders import make_df, collect_rows, collect_sorted_rows
from tests.llm.corpus import make_documents_df, is_held_out

MEASURED = "doc_id long, statistics array<double>"
LABELS = "doc_id long, quality int"


def test_scores_match_numpy_gaussian_posteriors(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 > 0
    features = rng.normal(
        0.3 * labels[:, None], 1 + 0.3 * labels[:, None], (300, len(STATISTICS))
    )
    features_df = make_df(spark, MEASURED, enumerate(features.tolist()))
    label_rows = [
        *enumerate(labels.astype(int).tolist()),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
    ]
    model = fit_quality_model(
        features_df, make_df(spark, LABELS, label_rows), pooling=0.3, ridge=0.1
    )

    scaled = features / features.std(axis=0)
    samples_by_class = [scaled[~labels], scaled[labels]]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 300
    )
    densities = []
    for samples in samples_by_class:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        shrunk_cov = 0.9 * blended_cov + 0.1 * np.trace(blended_cov) / len(
            blended_cov
        ) * np.eye(len(blended_cov))
        centered = scaled - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(
            axis=1
        )
        densities.append(
            len(samples)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [score for _, score in collect_sorted_rows(model.score(features_df))]
    np.testing.assert_allclose(scores, densities[1] / sum(densities), rtol=1e-8)


def test_statistics_match_hand_computed_values(spark):
    rows = collect_sorted_rows(
        compute_document_statistics(
            make_documents_df(spark, [(1, "Go go 12!\nGo go 12!"), (2, None)])
        )
    )
    stats = dict(zip(STATISTICS, rows[0][1]))
    expected_ratios = {
        "doubled_words": 2 / 6,
        "repeated_trigrams": 1 / 4,
        "repeated_lines": 1 / 2,
    }
    expected_ratios |= {
        "capitals": 2 / 14,
        "digits": 4 / 14,
        "exclamations": 2 / 14,
        "symbols": 0,
    }
    assert {name: stats[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )
    assert rows[1][1] == [0] * len(STATISTICS)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1)], 1), ([(1, 0)], 0), ([(1, 0), (2, 1)], 0.5)],
)
def test_returns_scores_with_insufficient_training_data(spark, labels, score):
    features_df = make_df(
        spark, MEASURED, [(doc_id, [1.0] * len(STATISTICS)) for doc_id in (1, 2)]
    )
    model = fit_quality_model(features_df, make_df(spark, LABELS, labels))
    assert collect_sorted_rows(model.score(features_df)) == [(1, score), (2, score)]


def test_held_out_accuracy_exceeds_95_percent(spark, medium_dir):
    labels = dict(collect_rows(read(spark, medium_dir, "labels"), "doc_id", "quality"))
    rows = collect_rows(quality_classifier(spark, medium_dir))
    assert all(held_out == is_held_out(doc_id, 5) for doc_id, held_out, *_ in rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    is_correct = [
        labels[i] == predicted
        for i, held_out, _, predicted in rows
        if held_out and i in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95
