"""Counting and scoring for language models whose log probability is a sum over units of the text.

The counts table grows with the corpus, so it stays distributed. Only the frequent units, which are
bounded in number, are broadcast and scored during the scan. This also keeps hot keys out of the
shuffle join that looks up exact log probabilities for the rare units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.llm.batches import iter_text_chunks, iter_batch_slices
from reeltide.llm.documents import sanitize_text
from reeltide.models.arrays import ragged_lists
from reeltide.sources.scratch import ScratchDir, materialize

# Splits each text into a non-empty list of units.
Splitter = Callable[[pa.Array], pa.ListArray]
Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 2 << 20
_MAX_FREQUENT_UNIT_LENGTH = 32


class UnitModel(Protocol):
    """A language model with a tokenizer (`split`), a training unit count (`total`) and a vocabulary
    table (`seen`) with columns `unit`, `count` and base-10 `log_probability`."""

    split: Splitter
    total: int
    seen: DataFrame

    def price_unseen(self, units: DataFrame) -> DataFrame:
        """Add a `log_probability` column to the distinct units not seen in training."""


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase binary texts (ASCII only) and normalize whitespace to one space after each word."""
    normalized = [b" ".join([*text.as_py().lower().split(), b""]) for text in texts]
    return pa.array(normalized, pa.binary())


def count_units(docs: DataFrame, split: Splitter, unit_type: str) -> DataFrame:
    """Return the `count` of each `unit` in the documents, pre-aggregating within each batch."""

    def count_chunk(texts: pa.Array) -> pa.Table:
        units = pa.table({"unit": split(texts).flatten()})
        return units.group_by("unit", use_threads=False).aggregate([([], "count_all")])

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            chunk_counts = pa.concat_tables(
                map(count_chunk, iter_text_chunks(batch["text"], _CHUNK_BYTES))
            )
            batch_counts = chunk_counts.group_by("unit", use_threads=False).aggregate(
                [("count_all", "sum")]
            )
            yield from batch_counts.rename_columns(["unit", "count"]).to_batches()

    texts = docs.select(sanitize_text().cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(count_per_batch, f"unit {unit_type}, count long")
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def score_documents(
    docs: DataFrame, max_frequent: int = 2_000_000, **models: UnitModel
) -> DataFrame:
    """Return each row's `doc_id` and one struct per named model, containing `n_units`, `n_known`
    (units seen in training) and the text's base-10 `log_probability`.

    Null or empty text is scored as a single end-of-text unit, and long texts are scored in full.
    Null ids and duplicate rows are preserved, extra columns are ignored, and empty input returns
    no rows.

    A unit is frequent if its relative frequency in training exceeds 1 / `max_frequent`, so there
    are fewer than `max_frequent` of them. The limit only shifts work between the broadcast lookup
    and the shuffle join; it does not affect the results.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        partial_scores = _score_frequent_units(docs, models, max_frequent)
        # Row ids distinguish duplicate rows. They are nondeterministic, so materialize them before use.
        scores = partial_scores = scratch.store(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        for name, model in models.items():
            rare_units = partial_scores.select(
                "row", explode(f"{name}.rare").alias("unit")
            )
            model_col, n_units = col(name), col(name)["n_units"]
            log_probability = model_col["log_probability"] + null_to_zero(
                "rare_log_probability"
            )
            totals = struct(
                n_units.alias("n_units"),
                (n_units - null_to_zero("n_unseen")).alias("n_known"),
                log_probability.alias("log_probability"),
            )
            joined = scores.join(
                _score_rare_units(rare_units, model, scratch), "row", "left"
            )
            scores = joined.withColumn(name, totals).select(partial_scores.columns)
        return materialize(scores.drop("row"))


def _score_frequent_units(
    docs: DataFrame, models: dict[str, UnitModel], max_frequent: int
) -> DataFrame:
    """For each text and model, return the unit count, the total log probability of the frequent
    units, and the `rare` units left to score."""
    is_short = octet_length(col("unit").cast("string")) <= _MAX_FREQUENT_UNIT_LENGTH
    fields = [f"doc_id {dict(docs.dtypes)['doc_id']}"]
    lookups = {}
    for name, model in models.items():
        frequent_units = model.seen.filter(
            (col("count") > model.total / max_frequent) & is_short
        )
        lookup = frequent_units.select("unit", "log_probability").toArrow()
        lookups[name] = model.split, docs.sparkSession.sparkContext.broadcast(lookup)
        rare_field = f"rare array<{dict(frequent_units.dtypes)['unit']}>"
        fields.append(
            f"{name} struct<n_units long, log_probability double, {rare_field}>"
        )

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(batch["text"]), _CHUNK_BYTES
            ):
                scores = {
                    name: _sum_log_probabilities(
                        split(batch["text"][batch_slice]), broadcast_lookup.value
                    )
                    for name, (split, broadcast_lookup) in lookups.items()
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][batch_slice], **scores}
                )

    texts = docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
    return texts.mapInArrow(score_batches, ", ".join(fields))


def _sum_log_probabilities(
    unit_lists: pa.ListArray, lookup: pa.Table
) -> pa.StructArray:
    units = unit_lists.flatten()
    offsets = np.asarray(unit_lists.offsets, dtype=np.int64)
    indices = pc.index_in(units, lookup["unit"])
    is_rare = indices.is_null()
    log_probs = np.asarray(lookup["log_probability"].take(indices).fill_null(0.0))
    n_rare = np.add.reduceat(np.asarray(is_rare), offsets[:-1], dtype=np.int64)
    rare_units = ragged_lists(units.filter(is_rare), n_rare)
    fields = [np.diff(offsets), np.add.reduceat(log_probs, offsets[:-1]), rare_units]
    return pa.StructArray.from_arrays(fields, ["n_units", "log_probability", "rare"])


def _score_rare_units(
    rare_units: DataFrame, model: UnitModel, scratch: ScratchDir
) -> DataFrame:
    """For each `row`, sum the log probabilities of its rare units and count those unseen in training."""
    log_prob = col("log_probability")
    unseen_unit = when(log_prob.isNull(), col("unit")).alias("unit")
    # Aggregate a row's seen units under a null unit; each distinct unseen unit gets its own group.
    grouped = rare_units.join(model.seen.drop("count"), "unit", "left").groupBy(
        "row", unseen_unit
    )
    grouped = scratch.store(
        grouped.agg(F.sum(log_prob).alias("seen_sum"), count("*").alias("times"))
    )
    unseen = grouped.filter(col("unit").isNotNull())
    unseen_log_probs = scratch.store(
        model.price_unseen(unseen.select("unit").distinct())
    )
    scored = grouped.filter(col("unit").isNull()).unionByName(
        unseen.join(unseen_log_probs, "unit"), allowMissingColumns=True
    )
    return scored.groupBy("row").agg(
        F.sum(coalesce("seen_sum", log_prob * col("times"))).alias(
            "rare_log_probability"
        ),
        F.sum(when(col("unit").isNotNull(), col("times"))).alias("n_unseen"),
    )
