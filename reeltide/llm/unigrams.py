"""A smoothed word unigram model, used as the baseline for evaluating stronger models."""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from reeltide.functions.numbers import null_to_zero
from reeltide.llm.unit_scoring import Splitter, count_units, normalize_texts
from reeltide.sources.scratch import materialize


@dataclass(frozen=True)
class UnigramModel:
    """A `UnitModel` whose units are words, plus an empty end-of-text token."""

    split: Splitter
    total: int
    seen: DataFrame
    unseen_log_probability: float

    def price_unseen(self, units: DataFrame) -> DataFrame:
        return units.withColumn("log_probability", lit(self.unseen_log_probability))


def fit_unigrams(docs: DataFrame, smoothing: float = 0.1) -> UnigramModel:
    """Fit a unigram model with additive smoothing over the vocabulary plus one unknown token.

    Duplicate and blank rows are counted. If the input is empty, every text has probability 1.
    """
    counts = materialize(count_units(docs, _tokenize, "binary"))
    total, vocab_size = counts.agg(null_to_zero(F.sum("count")), count("*")).first()
    smoothed_total = total + smoothing * (vocab_size + 1)
    seen = counts.withColumn(
        "log_probability", log10((col("count") + smoothing) / smoothed_total)
    )
    return UnigramModel(_tokenize, total, seen, math.log10(smoothing / smoothed_total))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(normalize_texts(texts), " ")
