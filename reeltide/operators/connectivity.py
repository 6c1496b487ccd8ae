"""Connected components of any graph with 64-bit node ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from reeltide.operators.joins import join_lookup
from reeltide.sources.scratch import ScratchDir


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return (node, label) for every node in the (node, other) edges, with one label per component.

    Each iteration contracts every node into the node with the smallest hash among itself and its
    neighbours, until no edges remain. Even a long path shrinks by a constant factor, so the number
    of iterations is logarithmic in the node count (Bögeholz, Brand and Todor 2020, "In-database
    connected component analysis"). Each hash seed is used for two consecutive iterations, which is
    enough to contract a star graph of any size.

    Intermediate and final results are stored in `scratch`.
    """
    edges, mappings = scratch.store(edges), []
    while not mappings or not edges.isEmpty():
        mapping = scratch.store(_choose_representatives(edges, seed=len(mappings) // 2))
        edges = _relabel(_relabel(edges, "node", mapping), "other", mapping)
        edges = scratch.store(edges.filter(col("node") != col("other")).distinct())
        mappings.append(mapping)
    # Compose the mappings in reverse so that each join is only as large as its own iteration.
    labels = reduce(
        lambda acc, earlier: _relabel(earlier, "label", acc), reversed(mappings)
    )
    return scratch.store(labels)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str):
        return xxhash64(lit(seed), column)

    representative = when(
        hash_node("node") < hash_node("other"), col("node")
    ).otherwise(col("other"))
    candidates = edges.select(
        explode(array("node", "other")).alias("end"), representative.alias("label")
    )
    return (
        candidates.groupBy("end")
        .agg(min_by("label", hash_node("label")))
        .toDF("node", "label")
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = join_lookup(df, mapping.toDF(column, "leader"), column)
    return joined.withColumn(column, coalesce("leader", column)).select(df.columns)
