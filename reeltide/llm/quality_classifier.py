"""Score document quality with regularised quadratic discriminant analysis of text statistics.

Each class is a Gaussian whose covariance is shrunk towards the pooled covariance and a multiple of
the identity (Friedman 1989, "Regularized discriminant analysis"). Spark aggregates the moments over
all labelled documents, and only those aggregates are collected to the driver. The fitted model is
evaluated as a column expression.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    col,
    exp,
    lit,
    posexplode,
)

from reeltide.llm.documents import sanitize_text
from reeltide.operators.joins import join_lookup

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&|<>",
    "exclamations": "!?",
    "full_stops": ".",
    "commas": ",",
}
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "vocabulary",
    "short_words",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
    *_CHARACTER_CLASSES,
)


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: its prior, its mean and the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: Column) -> Column:
        """Return log(prior * density), omitting the constant shared by all classes."""
        inverse_factor = np.linalg.inv(self.factor)
        whitened = (
            sum(features[k] * float(weight) for k, weight in enumerate(row[: i + 1]))
            - float(row @ self.mean)
            for i, row in enumerate(inverse_factor)
        )
        mahalanobis = sum(F.pow(value, 2) for value in whitened)
        return (
            float(np.log(self.prior) - np.log(np.diag(self.factor)).sum())
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian per label (0 or 1) present in the training data."""

    classes: dict[int, Gaussian]

    def probability(self, features: Column) -> Column:
        """Return P(label = 1): 0.5 with no training data, or 0 or 1 if only one label was seen."""
        if len(self.classes) < 2:
            return lit(float(next(iter(self.classes), 0.5)))
        log_negative, log_positive = (
            self.classes[label].log_density(features) for label in (0, 1)
        )
        return 1 / (1 + exp(log_negative - log_positive))

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for each row from `compute_document_statistics`."""
        return doc_stats.select(
            "doc_id", self.probability(col("statistics")).alias("score")
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `statistics` listed in STATISTICS, all zero for blank text.

    Sizes are log-transformed and ratios are square-rooted to make them closer to Gaussian. Null
    text is treated as blank, and long text is not truncated. Null IDs and duplicates are preserved,
    extra columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_statistics(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    return docs.select(
        "doc_id", compute_statistics(sanitize_text().cast("binary")).alias("statistics")
    )


def fit_quality_model(
    doc_stats: DataFrame, labels: DataFrame, pooling: float = 0.5, ridge: float = 0.01
) -> QualityModel:
    """Fit the model on `compute_document_statistics` output and `labels` (doc_id, quality).

    Null IDs and labels other than 0 or 1 are ignored. Labels are deduplicated, and a document with
    both labels is an example of both classes.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    # Prepend a constant 1 so the sums of products also include the count and per-feature sums.
    size = len(STATISTICS) + 1
    examples = join_lookup(doc_stats, valid_labels, "doc_id", "inner").select(
        "quality", array_prepend("statistics", 1.0).alias("values")
    )
    product_sums = array(*(F.sum(col("value") * col("values")[k]) for k in range(size)))
    exploded = examples.select("*", posexplode("values").alias("place", "value"))
    moments: dict[int, np.ndarray] = {}
    for label, index, sums in (
        exploded.groupBy("quality", "place").agg(product_sums).collect()
    ):
        moments.setdefault(int(label), np.zeros((size, size)))[index] = sums
    return QualityModel(
        {label: _fit_gaussian(moments, label, pooling, ridge) for label in moments}
    )


def _fit_gaussian(
    moments: dict[int, np.ndarray], label: int, pooling: float, ridge: float
) -> Gaussian:
    class_moments = moments[label]
    total_moments = sum(moments.values())
    class_count = class_moments[0, 0]
    total_count = total_moments[0, 0]
    pooled = sum(map(_scatter_matrix, moments.values())) / total_count
    covariance = (1 - pooling) * _scatter_matrix(
        class_moments
    ) / class_count + pooling * pooled
    # Shrink towards the identity in standardised space. The lower bounds handle constant features.
    variances = np.maximum(np.diag(_scatter_matrix(total_moments)) / total_count, 1e-4)
    scale = max(np.mean(np.diag(covariance) / variances), 1e-2)
    covariance = (1 - ridge) * covariance + ridge * scale * np.diag(variances)
    return Gaussian(
        class_count / total_count,
        class_moments[0, 1:] / class_count,
        np.linalg.cholesky(covariance),
    )


def _scatter_matrix(moments: np.ndarray) -> np.ndarray:
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]


def _compute_text_statistics(text: bytes) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int64)
    word_bytes = word_lengths.sum()
    num_trigrams = max(len(words) - 2, 0)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    sizes = [len(words), word_bytes / len(words), len(words) / len(lines)]
    ratios = [
        np.count_nonzero(word_lengths <= 3) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (num_trigrams - len(set(zip(words, words[1:], words[2:]))))
        / max(num_trigrams, 1),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        *(
            byte_counts[list(c.encode())].sum() / word_bytes
            for c in _CHARACTER_CLASSES.values()
        ),
    ]
    lexical_diversity = math.log1p(len(set(words))) / math.log1p(len(words))
    return [*map(math.log1p, sizes), lexical_diversity, *map(math.sqrt, ratios)]
