"""Language identification using a byte-level bidirectional recurrent network.

A small network is trained on a bounded, class-balanced sample of windows selected with Spark. For
inference, tasks split each text into non-overlapping windows, so every byte is processed once and
texts of any length can be batched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from reeltide.llm.batches import iter_text_chunks, get_text_buffers
from reeltide.llm.documents import sanitize_text
from reeltide.llm.recurrent import PADDING, Weights, label_probabilities, train
from reeltide.models.arrays import ragged_lists, concat_ranges

UNDETERMINED = "und"
WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 1024
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Languages in label order and network weights. Both are empty without training data."""

    languages: tuple[str, ...] = ()
    weights: Weights | None = None


def fit_language_model(
    docs: DataFrame, max_windows: int = 16_384, hidden_size: int = 16, steps: int = 500
) -> LanguageModel:
    """Train a model on documents with a non-null `lang` and at least one letter in `text`.

    Samples at most `max_windows` 64-byte windows from across the corpus, balanced by language.
    Sampling depends only on the texts, so training is reproducible.
    """
    sample = _sample_windows(docs, max_windows).toArrow()
    if not sample.num_rows:
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    data, offsets = get_text_buffers(sample["window"].combine_chunks())
    windows = _window_matrix(data, offsets[:-1], offsets[1:])
    return LanguageModel(
        tuple(languages.tolist()), train(windows, labels, hidden_size, steps)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred` and `score`.

    The score is the predicted language's probability averaged over all bytes. Ties are broken
    alphabetically. The result is `und` with score 0 if the text is null, empty or has no letters,
    or if the model is untrained. Long texts are not truncated, null ids and duplicate rows are
    preserved, extra columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        data, offsets = get_text_buffers(texts)
        # Column 0 (`und`) stays zero, so argmax selects it only when no bytes were scored.
        prob_sums = np.zeros((len(texts), 1 + len(model.languages)))
        for text_indices, windows in _iter_window_batches(data, offsets):
            np.add.at(
                prob_sums[:, 1:],
                text_indices,
                label_probabilities(model.weights, windows).sum(0).T,
            )
        languages = pa.array([UNDETERMINED, *model.languages]).take(
            prob_sums.argmax(axis=1)
        )
        scores = np.minimum(prob_sums.max(axis=1) / np.maximum(np.diff(offsets), 1), 1)
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    predictions = docs.select(
        "doc_id", predict_language(_model_input_bytes(model)).alias("best")
    )
    return predictions.select("doc_id", "best.*")


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return same-language byte spans as `doc_id`, `start`, `end` and `lang`.

    Offsets are zero-based and `end` is exclusive. Texts that `identify_languages` classifies as
    `und` produce no spans.
    """

    @arrow_udf("array<struct<start long, end long, lang string>>")
    def label_spans(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict_spans(chunk, model) for chunk in iter_text_chunks(texts, 1 << 20)]
        )

    return docs.select("doc_id", inline(label_spans(_model_input_bytes(model))))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _model_input_bytes(model: LanguageModel) -> Column:
    """Return the text as binary, or empty bytes if it has no letters or the model is untrained."""
    text = when(_has_letter() & bool(model.languages), sanitize_text()).otherwise("")
    return text.cast("binary")


def _sample_windows(docs: DataFrame, max_windows: int) -> DataFrame:
    labelled_docs = docs.filter(col("lang").isNotNull() & _has_letter())
    texts = labelled_docs.select("lang", sanitize_text().cast("binary").alias("text"))
    doc_counts = dict(texts.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, too many to be languages"
        )
    # Split each language's window quota across its documents with hash-based stochastic rounding.
    sample_rates = [
        max_windows / len(doc_counts) / count for count in doc_counts.values()
    ]
    sample_rate = (
        map_from_arrays(lit(list(doc_counts)), lit(sample_rates))[col("lang")]
        if doc_counts
        else 0
    )
    hash_fraction = pmod(xxhash64("text"), lit(2**52)) / 2**52
    sampled = texts.withColumn("draws", floor(sample_rate + hash_fraction))
    sampled = sampled.filter("draws > 0").withColumn(
        "draw", explode(sequence(lit(1), "draws"))
    )
    sample_hash = xxhash64("text", "draw")
    start = pmod(sample_hash, greatest(length("text") - WINDOW_BYTES, lit(0)) + 1).cast(
        "int"
    )
    window = substring("text", start + 1, WINDOW_BYTES).alias("window")
    # Duplicate texts hash identically, so deduplicate to keep them from dominating the sample.
    windows = sampled.select(sample_hash.alias("order"), "lang", window).distinct()
    return windows.orderBy("order", "lang").limit(max_windows)


def _iter_window_batches(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (source text indices, windows) covering all texts in order."""
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        yield text_indices[batch], _window_matrix(
            data, starts[batch], offsets[text_indices[batch] + 1]
        )


def _window_matrix(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, np.newaxis]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _predict_spans(texts: pa.Array, model: LanguageModel) -> pa.ListArray:
    data, offsets = get_text_buffers(texts)
    labels = [np.empty(0, np.intp)]
    for _, windows in _iter_window_batches(data, offsets):
        batch_labels = label_probabilities(model.weights, windows).argmax(axis=1)
        labels.append(batch_labels.T[windows.T != PADDING])
    labels = np.concatenate(labels)
    boundaries = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
    span_counts = np.diff(np.searchsorted(boundaries, offsets))
    text_starts = np.repeat(offsets[:-1], span_counts)
    languages = pa.array(model.languages, pa.string()).take(labels[boundaries[:-1]])
    fields = [boundaries[:-1] - text_starts, boundaries[1:] - text_starts, languages]
    return ragged_lists(
        pa.StructArray.from_arrays(fields, ["start", "end", "lang"]), span_counts
    )
