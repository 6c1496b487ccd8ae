"""Byte-level prediction by partial matching (PPM), pretrained on a corpus.

A byte is coded in the longest context in which it was observed. Each longer context emits an
escape, weighted by its number of distinct symbols, and excludes those symbols from the shorter
contexts (method C of Moffat 1990, "Implementing the PPM data compression scheme").

The context trie is stored as two DataFrames, so it scales with the corpus. An n-gram packs a
context and the next symbol into one integer, with the symbol in the lowest nine bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    log10,
    max_by,
    shiftright,
    try_divide,
    when,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.llm.batches import get_text_buffers
from reeltide.llm.unit_scoring import Splitter, count_units, normalize_texts
from reeltide.models.arrays import ragged_lists
from reeltide.sources.scratch import materialize

_SYMBOL_BITS = 9
# End-of-text symbol, also used to pad the context before a text's first byte.
_BOUNDARY = 256
_ALPHABET = 257


@dataclass(frozen=True)
class ContextTrie:
    """A `UnitModel` whose units are the highest-order n-grams.

    `edges` holds the `log_probability` of each (order, gram). `nodes` holds the `escape` weight of
    each (order, context): the log of the factor applied to the shorter context's probabilities.
    """

    split: Splitter
    total: int
    seen: DataFrame
    max_order: int
    edges: DataFrame
    nodes: DataFrame

    def price_unseen(self, units: DataFrame) -> DataFrame:
        """Score unseen n-grams by backing off to the longest context that contains the symbol."""
        suffixes = _explode_suffixes(units, self.max_order).withColumn(
            "context", _context()
        )
        # Broadcast the two lowest orders: they would be hot keys, but have at most 257 * 258 edges.
        is_low_order = col("order") < 2
        log_prob = col("log_probability")
        low_orders = suffixes.filter(is_low_order)
        high_orders = suffixes.filter(~is_low_order)
        for table, join_key in ((self.nodes, "context"), (self.edges, "gram")):
            low_orders = low_orders.join(
                broadcast(table.filter(is_low_order)), ["order", join_key], "left"
            )
            high_orders = high_orders.join(table, ["order", join_key], "left")
        escape_sum = F.sum(when(log_prob.isNull(), col("escape")))
        match_log_prob = max_by(log_prob, when(log_prob.isNotNull(), col("order")))
        total = coalesce(
            escape_sum + match_log_prob,
            escape_sum,
            match_log_prob,
            lit(-math.log10(_ALPHABET)),
        )
        return (
            low_orders.unionByName(high_orders)
            .groupBy("unit")
            .agg(total.alias("log_probability"))
        )


def fit_context_trie(docs: DataFrame, max_order: int = 5) -> ContextTrie:
    """Fit the trie by counting each byte in its preceding contexts of up to `max_order` bytes.

    Each text is normalized to lowercase words, each followed by a space, plus an end symbol. All
    rows count, including duplicates and blanks. With no rows, all 257 symbols are equally likely.
    """
    if not 0 <= max_order <= 5:
        raise ValueError("max_order must be from 0 to 5, for a gram to fit a number")
    splitter = partial(_extract_ngrams, max_order=max_order)
    order = col("order")
    count = col("count")
    suffixes = _explode_suffixes(count_units(docs, splitter, "long"), max_order)
    counts = suffixes.groupBy("order", "gram").agg(F.sum(count).alias("count"))
    # At most 257 edges share a context or a parent, so neither key can be hot.
    weight = F.sum(count + 1).over(Window.partitionBy("order", _context()))
    weighted_counts = materialize(counts.withColumn("weight", weight))
    edges = weighted_counts.withColumn(
        "log_probability", log10(count / col("weight"))
    ).drop("weight")
    seen = (
        edges.filter(order == max_order).drop("order").withColumnRenamed("gram", "unit")
    )
    total = edges.filter(order == 0).agg(null_to_zero(F.sum(count))).first()[0]
    return ContextTrie(
        splitter,
        total,
        seen,
        max_order,
        edges,
        materialize(_compute_escape_weights(weighted_counts)),
    )


def _compute_escape_weights(edges: DataFrame) -> DataFrame:
    """Compute the log of each context's escape probability times its exclusion factor.

    The factor renormalizes the parent after excluding the context's symbols. These are a subset of
    the parent's symbols, so only the last escape matters for the exclusion. Below the empty
    context, unseen symbols are equally likely.
    """
    order = col("order")
    num_symbols = F.count("*")
    parent_weight = F.max("parent_weight")
    parents = edges.select(order + 1, "gram", "count", "weight")
    parents = parents.toDF("order", "parent", "parent_count", "parent_weight")
    children = edges.withColumn("parent", _last_symbols(col("gram"), order))
    exclusion_factor = parent_weight / (parent_weight - F.sum("parent_count"))
    unseen_prob = try_divide(lit(1), _ALPHABET - num_symbols)
    escape_weight = (
        num_symbols / F.max("weight") * coalesce(exclusion_factor, unseen_prob)
    )
    contexts = children.join(parents, ["order", "parent"], "left").groupBy(
        order, _context()
    )
    return contexts.agg(log10(escape_weight)).toDF("order", "context", "escape")


def _explode_suffixes(units: DataFrame, max_order: int) -> DataFrame:
    """Explode each unit into one row per `order`, with its suffix of that order as `gram`."""
    exploded = units.withColumn("order", explode(lit(list(range(max_order + 1)))))
    return exploded.withColumn("gram", _last_symbols(col("unit"), col("order") + 1))


def _last_symbols(ngram: Column, count: Column) -> Column:
    modulus = call_function("shiftleft", lit(1).cast("long"), _SYMBOL_BITS * count)
    return ngram.bitwiseAND(modulus - 1)


def _context() -> Column:
    return shiftright("gram", _SYMBOL_BITS)


def _extract_ngrams(texts: pa.Array, max_order: int) -> pa.ListArray:
    data, offsets = get_text_buffers(normalize_texts(texts))
    # Each text's end symbol is immediately followed by the context padding for the next text.
    boundary_positions = np.repeat(offsets, max_order + 1)[
        1 : len(offsets) * (max_order + 1) - max_order
    ]
    symbols = np.insert(data.astype(np.uint16), boundary_positions, _BOUNDARY)
    ngrams = np.zeros(len(symbols) - max_order, np.int64)
    for i in range(max_order + 1):
        ngrams <<= _SYMBOL_BITS
        ngrams |= symbols[i : i + len(ngrams)]
    end_indices = offsets[1:-1] + np.arange(len(texts) - 1) * (max_order + 1)
    padding_indices = end_indices[:, np.newaxis] + np.arange(1, max_order + 1)
    return ragged_lists(
        np.delete(ngrams, padding_indices.ravel()), np.diff(offsets) + 1
    )
