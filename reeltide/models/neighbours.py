"""Item-based collaborative filtering: movies are similar if the same users vote for them.

Similarity is the cosine of two movies' vote vectors. A self-join of the votes would shuffle one row
per user and movie pair. Instead, the movie-by-movie matrix is split into tiles, and each task
streams over users to accumulate a tile's cells. Tiles are partitioned by measured cost to handle
skew: many sparse tiles share a task, while a tile with a very popular movie spans many tasks.
The matrix is symmetric, so only the cells above its diagonal are summed and shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    floor,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.models.arrays import ragged_lists, concat_ranges, unnest
from reeltide.models.matching import merge_matches
from reeltide.models.tiles import task_count, tile_count
from reeltide.operators.frames import union_by_name
from reeltide.operators.joins import join_salted
from reeltide.operators.ranking import TIE_DECIMALS, with_row_number
from reeltide.operators.ratings import PAIR_KEY
from reeltide.operators.recommendations import LIST_SIZE, top_per_user
from reeltide.sources.scratch import ScratchDir, materialize

# Movies per side of a tile. A task's sums take 24 bytes per non-empty cell, 100 MB at most.
TILE_SIZE = 2048
# Target cost per task and overhead per basket pair, measured in vote products. A task needs many
# products per tile cell, otherwise partial aggregation would barely reduce its output.
COST_PER_TASK = 20 * TILE_SIZE**2
_BASKET_PAIR_COST = 100
# Votes per task when each vote fans out to all neighbours of its movie.
_FANOUT_VOTES_PER_TASK = 25_000
# Vote products that a task holds in memory at a time.
_PRODUCTS_PER_CHUNK = 500_000
_PARTIAL_SUMS_SCHEMA = (
    "movie bigint, tile bigint, stripe bigint, "
    "cells array<struct<slot: int, cosine: double, raters: bigint>>"
)

# Parallel arrays of cell indices within a tile, partial cosine sums and common rater counts.
Sums = tuple[np.ndarray, np.ndarray, np.ndarray]


def mean_votes(ratings: DataFrame) -> DataFrame:
    """Average the valid ratings into one `vote` per user and movie."""
    return materialize(ratings.groupBy(PAIR_KEY).agg(avg("rating").alias("vote")))


def find_similar_movies(
    votes: DataFrame,
    k: int = 10,
    min_raters: int = 2,
    *,
    tile_side: int = TILE_SIZE,
    task_work: int = COST_PER_TASK,
) -> DataFrame:
    """Return each movie's `k` nearest neighbours with at least `min_raters` raters in common."""
    movies = votes.groupBy("movie_id").agg(
        sqrt(F.sum(col("vote") ** 2)).alias("length"), count("*").alias("votes")
    )
    # Row numbers follow movie id order, so they can serve as the tie-breaker.
    movies = with_row_number(movies, ["movie_id"], name="number")
    movies = materialize(movies.withColumn("number", col("number") - 1))
    movie_count = movies.count()
    num_blocks = math.ceil(movie_count / tile_side) or 1
    block_size = math.ceil(movie_count / num_blocks) or 1

    def sum_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _sum_tile(batches, num_blocks, block_size)

    def top_k_in_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _top_k_in_stripe(batches, num_blocks, block_size, k, min_raters)

    with ScratchDir(votes.sparkSession) as scratch:
        baskets = scratch.store(
            _build_baskets(join_salted(votes, movies, "movie_id"), block_size)
        )
        basket_pairs = partition_basket_pairs(baskets, num_blocks, scratch, task_work)
        partial_sums = basket_pairs.groupBy("task", "tile").applyInArrow(
            sum_tile, _PARTIAL_SUMS_SCHEMA
        )
        matches = partial_sums.groupBy("tile", "stripe").applyInArrow(
            top_k_in_stripe,
            "seeker bigint, place int, candidate bigint, score double, common_raters bigint",
        )
        top_matches = materialize(merge_matches(matches, k, TIE_DECIMALS))
    id_lookup = movies.select("number", "movie_id")
    return (
        top_matches.join(id_lookup.toDF("seeker", "movie_id"), "seeker")
        .join(id_lookup.toDF("candidate", "similar_id"), "candidate")
        .withColumnRenamed("score", "similarity")
        .select("movie_id", "place", "similar_id", "similarity", "common_raters")
    )


def partition_basket_pairs(
    baskets: DataFrame, num_blocks: int, scratch: ScratchDir, task_work: int
) -> DataFrame:
    """Pair each user's row and column baskets per `tile`, partitioned into tasks of equal cost.

    A running total gives each tile a cost range, and the overall range is split evenly into tasks.
    A hash of the user places each pair within its tile's range. Only one sum per tile is sorted.
    Tiles below the diagonal are skipped. On the diagonal both baskets are identical, so `columns`
    is left empty.
    """

    def pair_baskets(df: DataFrame) -> DataFrame:
        joined = df.toDF("user_id", "row_block", "rows").join(
            df.toDF("user_id", "block", "columns").hint("merge"), "user_id"
        )
        row_block = col("row_block")
        column_block = col("block")
        tile = (row_block * num_blocks + column_block).alias("tile")
        on_diagonal = (row_block == column_block).alias("same")
        return joined.filter(row_block <= column_block).select(
            "user_id", tile, on_diagonal, "rows", "columns"
        )

    pair_sizes = pair_baskets(baskets.withColumn("basket", size("basket")))
    cost = col("work")
    num_products = col("rows").cast("bigint") * col("columns")
    tile_costs = pair_sizes.groupBy("tile").agg(
        F.sum(num_products + _BASKET_PAIR_COST).alias("work")
    )
    start = F.sum(cost).over(Window.orderBy("tile")) - cost
    tile_costs = scratch.store(tile_costs.withColumn("start", start))
    total_cost = tile_costs.agg(null_to_zero(F.sum(cost))).first()[0]
    num_tasks = task_count(tile_count(scratch.spark, total_cost, task_work), 1)
    offset = col("start") + pmod(xxhash64("user_id", "tile"), cost)
    task_cost = total_cost // num_tasks + 1
    columns = when(col("same"), F.slice("columns", 1, 0)).otherwise(col("columns"))
    basket_pairs = join_salted(
        pair_baskets(baskets), tile_costs, "tile", keys_from=pair_sizes
    ).select(
        floor(offset / task_cost).cast("int").alias("task"),
        "tile",
        ceil(cost / task_cost).alias("stripes"),
        "rows",
        columns.alias("columns"),
    )
    return basket_pairs.repartitionById(num_tasks, "task")


def recommend_from_neighbours(
    votes: DataFrame, neighbours: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Return each user's top `k` unrated movies, scored by a similarity-weighted sum of votes."""
    # Add a self-edge with null similarity to each movie to flag those the user has already rated.
    self_edges = votes.select(
        "movie_id", col("movie_id").alias("similar_id")
    ).distinct()
    edges = materialize(
        union_by_name(
            neighbours.select("movie_id", "similar_id", "similarity"), self_edges
        )
    )
    # Repartitioning by user before the fan-out avoids larger shuffles afterwards, but the
    # partitions have to be sized for the row count after the join.
    votes_by_user = votes.repartition(
        task_count(votes.count(), _FANOUT_VOTES_PER_TASK), "user_id"
    )
    candidates = join_salted(votes_by_user, edges, "movie_id", keys_from=votes)
    scored = candidates.groupBy("user_id", col("similar_id").alias("movie_id")).agg(
        F.sum(col("vote") * col("similarity")).alias("score"),
        bool_or(col("similarity").isNull()).alias("voted"),
    )
    return top_per_user(scored.filter(~col("voted")), k, TIE_DECIMALS)


def _build_baskets(votes: DataFrame, block_size: int) -> DataFrame:
    """Collect a `basket` of up to `block_size` (slot, normalised vote) per user and movie block."""
    entry = struct(pmod("number", block_size).cast("int"), col("vote") / col("length"))
    block = floor(col("number") / block_size).alias("block")
    entries = votes.select("user_id", block, entry.alias("entry")).repartition(
        "user_id", "block"
    )
    return entries.groupBy("user_id", "block").agg(
        collect_list("entry").alias("basket")
    )


def _sum_tile(
    batches: Iterator[pa.RecordBatch], num_blocks: int, block_size: int
) -> pa.RecordBatch:
    """Compute a task's partial sums per tile row, striping the rows if the tile spans tasks."""
    first_batch = next(batches)
    tile = first_batch["tile"][0].as_py()
    num_stripes = first_batch["stripes"][0].as_py()
    on_diagonal = tile // num_blocks == tile % num_blocks
    chunks = (
        _vote_products(batch, block_size, on_diagonal)
        for batch in chain([first_batch], batches)
    )
    cells, cosines, rater_counts = _accumulate_sums(
        chain.from_iterable(chunks), block_size
    )
    slots, sizes = np.unique(cells // block_size, return_counts=True)
    fields = [
        (cells % block_size).astype(np.int32),
        cosines.astype(float),
        rater_counts.astype(np.int64),
    ]
    sums = pa.StructArray.from_arrays(fields, names=["slot", "cosine", "raters"])
    return pa.record_batch(
        {
            "movie": tile // num_blocks * block_size + slots,
            "tile": np.full(len(slots), tile),
            "stripe": slots % num_stripes,
            "cells": ragged_lists(sums, sizes),
        }
    )


def _accumulate_sums(chunks: Iterable[Sums], block_size: int) -> Sums:
    """Sum the chunks per cell, in cell order. Memory use scales with the non-empty cells."""
    pending, pending_size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        pending_size += len(chunk[0])
        if pending_size > block_size * block_size:
            pending = [_merge_chunks(pending)]
            pending_size = 0
    return _merge_chunks(pending)


def _merge_chunks(chunks: list[Sums]) -> Sums:
    cells, *partial_sums = map(np.concatenate, zip(*chunks))
    encoded = pc.dictionary_encode(cells)
    order = np.argsort(encoded.dictionary)
    sums = (np.bincount(encoded.indices, weights)[order] for weights in partial_sums)
    return np.asarray(encoded.dictionary)[order], *sums


def _vote_products(
    batch: pa.RecordBatch, block_size: int, on_diagonal: bool
) -> Iterator[Sums]:
    """Yield the unaggregated outer products of the row and column baskets in chunks."""
    row_sizes, row_slots, row_votes = unnest(batch["rows"])
    column_sizes, column_slots, column_votes = unnest(
        batch["rows" if on_diagonal else "columns"]
    )
    # Traverse the tile in row order so that the sums being updated stay in the CPU cache.
    order = np.argsort(row_slots)
    column_offsets = np.repeat(np.cumsum(column_sizes) - column_sizes, row_sizes)
    column_sizes = np.repeat(column_sizes, row_sizes)
    running_cost = np.cumsum(column_sizes[order])
    splits = np.searchsorted(
        running_cost,
        np.arange(_PRODUCTS_PER_CHUNK, running_cost[-1], _PRODUCTS_PER_CHUNK),
    )
    for row_indices in np.split(order, splits):
        sizes = column_sizes[row_indices]
        column_indices = concat_ranges(column_offsets[row_indices], sizes)
        rows = np.repeat(row_slots[row_indices].astype(np.int64), sizes)
        columns = column_slots[column_indices]
        cells = rows * block_size + columns
        products = (
            np.repeat(row_votes[row_indices], sizes) * column_votes[column_indices]
        )
        if on_diagonal:
            upper_triangle = np.flatnonzero(rows < columns)
            cells = cells[upper_triangle]
            products = products[upper_triangle]
        yield cells, products, np.ones(len(cells))


def _top_k_in_stripe(
    batches: Iterator[pa.RecordBatch],
    num_blocks: int,
    block_size: int,
    k: int,
    min_raters: int,
) -> pa.RecordBatch:
    """Merge all tasks' partial sums for a tile stripe and keep the top `k` per row and column."""

    def unpack_sums(batch: pa.RecordBatch) -> Sums:
        sizes, slots, *sums = unnest(batch["cells"])
        return np.repeat(np.asarray(batch["movie"]) * block_size, sizes) + slots, *sums

    first_batch = next(batches)
    cells, cosines, rater_counts = _accumulate_sums(
        map(unpack_sums, chain([first_batch], batches)), block_size
    )
    movies = cells // block_size
    candidates = (
        first_batch["tile"][0].as_py() % num_blocks * block_size + cells % block_size
    )
    eligible = np.flatnonzero(rater_counts >= min_raters)
    movies, candidates = np.append(movies[eligible], candidates[eligible]), np.append(
        candidates[eligible], movies[eligible]
    )
    cosines = np.tile(cosines[eligible], 2).astype(float)
    rater_counts = np.tile(rater_counts[eligible], 2)
    order = np.lexsort((candidates, -np.rint(cosines * 10.0**TIE_DECIMALS), movies))
    sizes = np.unique(movies[order], return_counts=True)[1]
    ranks = concat_ranges(np.ones_like(sizes), sizes)
    top_indices = order[ranks <= k]
    return pa.record_batch(
        {
            "seeker": movies[top_indices],
            "place": ranks[ranks <= k].astype(np.int32),
            "candidate": candidates[top_indices],
            "score": cosines[top_indices],
            "common_raters": rater_counts[top_indices].astype(np.int64),
        }
    )
