"""Train the factor model with alternating least squares (ALS) on explicit ratings.

The objective matches MLlib's ALS. MLlib is not used because it gathers all ratings of a movie in
one task, supports only 32-bit ids, and cannot warm-start from saved vectors.

Ratings are partitioned by user into blocks once, and each task processes a tile of several blocks.
Each iteration takes two shuffles. The first sends each tile only the movie vectors it needs; the
tile solves its user vectors block by block and emits partial moments for those movies. The second
sums the partial moments and solves the movie vectors. A movie therefore shuffles one row per tile
regardless of its rating count, and no vectors are broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    xxhash64,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.models.arrays import ragged_lists, to_lists, to_matrix
from reeltide.models.blocks import (
    CELLS_PER_BLOCK,
    BlockSide,
    summarize_block_movies,
    pack_blocks,
    unpack_block,
)
from reeltide.models.factors import RANK, FactorModel
from reeltide.models.least_squares import REGULARISATION, moment_count, solve
from reeltide.models.tiles import hash_block, spread_tiles, task_count, tile_count
from reeltide.operators.frames import union_by_name
from reeltide.operators.joins import join_salted
from reeltide.operators.ratings import rating_cells
from reeltide.session import parallelism
from reeltide.sources.scratch import ScratchDir, materialize

_INIT_SCALE = 0.3
# Maximum number of blocks whose moments a task pre-aggregates before the shuffle.
_BLOCKS_PER_TILE = 32
# Target number of moments summed per task.
_MOMENTS_PER_BUCKET = 1_000_000
# Users are grouped by rating count. Small groups are batched until they reach this size.
_SOLVE_BATCH_SIZE = 1024
# Checkpoint interval for the movie vectors, so losing an executor recomputes only a few iterations.
_ITERATIONS_PER_PLAN = 5
_PARTIAL_MOMENTS_SCHEMA = (
    "movie_id bigint, sender int, rating_count bigint, moments array<double>"
)
_SOLUTION_SCHEMA = "rating_count bigint, features array<double>"


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: latent factor count, iterations, per-rating regularisation and random seed."""

    rank: int = RANK
    iterations: int = 10
    regularisation: float = REGULARISATION
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations) < 1 or not self.regularisation > 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive: {self}"
            )


def fit_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit a model to valid ratings. The result is deterministic for a given seed."""
    with ScratchDir(ratings.sparkSession) as scratch:
        return Trainer(rating_cells(ratings).drop("square_sum"), scratch).fit(settings)


def continue_als(
    ratings: DataFrame, movies: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Warm-start training from valid movie vectors, using the valid ratings of those movies."""
    matched_ratings = join_salted(
        ratings, movies.select("movie_id"), "movie_id", "left_semi"
    )
    with ScratchDir(ratings.sparkSession) as scratch:
        return Trainer(rating_cells(matched_ratings), scratch).refine(movies, settings)


class Trainer:
    """Partitions rating cells once for reuse across fits, which may run in parallel threads.

    The partitioned data is stored in `scratch`; models from `fit` and `refine` outlive it.
    """

    def __init__(
        self,
        cells: DataFrame,
        scratch: ScratchDir,
        *,
        block_cells: int = CELLS_PER_BLOCK,
    ):
        self._scratch = scratch
        self._cells = scratch.store(cells.drop("rated_at"))
        self._block_count = tile_count(scratch.spark, self._cells.count(), block_cells)
        tiled_cells = self._cells.withColumn(
            "tile", hash_block("user_id", self._block_count)
        )
        self._blocks = pack_blocks(
            spread_tiles(tiled_cells, self._block_count), scratch
        )
        self._movies = scratch.store(summarize_block_movies(self._blocks))
        counts = self._movies.agg(F.count("*"), null_to_zero(F.sum(size("blocks"))))
        movie_count, movie_block_pairs = counts.first()
        self._tile_count = self._tiles_for(movie_count, movie_block_pairs)
        self._share_count = min(movie_block_pairs, movie_count * self._tile_count)
        self._tiles = self._in_tiles(self._tile_count)

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Train from a random initialization. Users are solved last, against the final movie vectors."""
        initial_movies = self._random_start(settings)
        movies = materialize(
            self._advance(initial_movies, settings, settings.iterations)
        )
        users = materialize(self._users(movies, settings).drop("misfit"))
        return FactorModel(users, movies.drop("tiles"), settings.rank)

    def try_out(
        self, settings: AlsSettings, scratch: ScratchDir
    ) -> tuple[FactorModel, Row]:
        """Return the same model as `fit`, stored in `scratch`, with its `ratings` count and training `rmse`.

        The error is accumulated while solving the users, which avoids joining ratings to vectors.
        """
        initial_movies = self._random_start(settings)
        movies = scratch.store(
            self._advance(initial_movies, settings, settings.iterations)
        )
        users = scratch.store(self._users(movies, settings))
        squared_error = F.sum("misfit") + F.sum("square_sum")
        count = F.sum("rating_count")
        metrics = union_by_name(users, self._cells.select("square_sum")).agg(
            null_to_zero(count).alias("ratings"),
            sqrt(greatest(squared_error, lit(0.0)) / count).alias("rmse"),
        )
        return (
            FactorModel(users.drop("misfit"), movies.drop("tiles"), settings.rank),
            metrics.first(),
        )

    def refine(self, initial_movies: DataFrame, settings: AlsSettings) -> FactorModel:
        """Warm-start from vectors for all rated movies. Each iteration solves users, then movies."""
        routed_movies = initial_movies.join(self._routes(self._tile_count), "movie_id")
        prev_movies = self._scratch.store(
            self._advance(routed_movies, settings, settings.iterations - 1)
        )
        movies = materialize(self._advance(prev_movies, settings, 1).drop("tiles"))
        users = materialize(self._users(prev_movies, settings).drop("misfit"))
        return FactorModel(users, movies, settings.rank)

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the tiles within this context so that multiple fits shuffle them only once."""
        try:
            self._tiles.persist(StorageLevel.DISK_ONLY).count()
            yield
        finally:
            self._tiles.unpersist()

    def _advance(
        self, movies: DataFrame, settings: AlsSettings, iterations: int
    ) -> DataFrame:
        total_moments = self._share_count * moment_count(settings.rank)
        num_buckets = tile_count(
            self._scratch.spark, total_moments, _MOMENTS_PER_BUCKET
        )
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
                movies = self._scratch.store(movies)
            partial_moments = _cogroup_with_vectors(
                self._tiles, self._tile_count, movies
            ).applyInArrow(
                lambda tile, vectors: _compute_partial_movie_moments(
                    tile, vectors, settings
                ),
                _PARTIAL_MOMENTS_SCHEMA,
            )
            partial_moments = partial_moments.withColumn(
                "tile", hash_block("movie_id", num_buckets)
            )
            movies = (
                spread_tiles(partial_moments, num_buckets)
                .groupBy("tile")
                .applyInArrow(
                    lambda bucket: _solve_movies(bucket, settings),
                    f"movie_id bigint, {_SOLUTION_SCHEMA}, tiles array<int>",
                )
            )
        return movies

    def _users(self, movies: DataFrame, settings: AlsSettings) -> DataFrame:
        """Solve the user vectors with one block per tile, to limit how many a task returns at once."""
        num_tiles = self._block_count
        routed_movies = movies.select("movie_id", "features").join(
            self._routes(num_tiles), "movie_id"
        )
        return _cogroup_with_vectors(
            self._in_tiles(num_tiles), num_tiles, routed_movies
        ).applyInArrow(
            lambda block, vectors: _user_vectors(block, vectors, settings),
            f"user_id bigint, {_SOLUTION_SCHEMA}, misfit double",
        )

    def _tiles_for(self, movie_count: int, movie_block_pairs: int) -> int:
        """Return the smallest tile count that uses all cores and keeps tiles within a block's movie limit."""
        blocks_per_tile = _BLOCKS_PER_TILE
        cores = parallelism(self._scratch.spark)
        if movie_count > CELLS_PER_BLOCK:
            blocks_per_tile = min(
                max(CELLS_PER_BLOCK * self._block_count // movie_block_pairs, 1),
                blocks_per_tile,
            )
        return min(
            cores * math.ceil(self._block_count / (blocks_per_tile * cores)),
            self._block_count,
        )

    def _in_tiles(self, num_tiles: int) -> DataFrame:
        tile = (col("block") % num_tiles).alias("tile")
        return spread_tiles(self._blocks.select(tile, "block", "sides"), num_tiles)

    def _routes(self, num_tiles: int) -> DataFrame:
        """Build the routing table that maps each movie to the `tiles` containing its ratings."""
        tiles = array_distinct(transform("blocks", lambda block: block % num_tiles))
        return self._movies.withColumn("tiles", tiles).drop("blocks")

    def _random_start(self, settings: AlsSettings) -> DataFrame:
        """Initialize each movie vector to sqrt(mean rating), followed by small factors hashed from its id."""
        random_factors = [
            xxhash64("movie_id", lit(settings.seed), lit(factor))
            * (_INIT_SCALE / 2.0**63)
            for factor in range(1, settings.rank)
        ]
        features = array(sqrt("mean_rating"), *random_factors)
        movies = self._routes(self._tile_count)
        return movies.select("movie_id", "tiles", features.alias("features"))


def _cogroup_with_vectors(tiles: DataFrame, num_tiles: int, movies: DataFrame):
    """Cogroup each tile with the vectors of the movies whose `tiles` column includes it."""
    vectors = movies.select(explode("tiles").alias("tile"), "movie_id", "features")
    vectors = vectors.repartitionById(task_count(num_tiles, 1), "tile")
    return tiles.groupBy("tile").cogroup(vectors.groupBy("tile"))


def _user_vectors(
    block: pa.Table, vectors: pa.Table, settings: AlsSettings
) -> pa.Table:
    """Solve a block's user vectors. `misfit` is a user's total squared error minus their squared ratings."""
    (users, movies), vectors = unpack_block(block["sides"][0]), vectors.sort_by(
        "movie_id"
    )
    movie_factors = to_matrix(vectors["features"])[
        np.searchsorted(vectors["movie_id"], movies.ids)
    ]
    user_factors = _solve_users(users, movie_factors, settings)
    user_indices = np.repeat(np.arange(len(user_factors)), users.sizes)
    scores = np.einsum(
        "ij,ij->i", user_factors[user_indices], movie_factors[users.partners]
    )
    return pa.table(
        {
            "user_id": users.ids,
            "rating_count": users.rating_counts,
            "features": to_lists(user_factors),
            "misfit": np.bincount(
                user_indices, scores * (users.counts * scores - 2 * users.sums)
            ),
        }
    )


def _compute_partial_movie_moments(
    tile: pa.Table, vectors: pa.Table, settings: AlsSettings
) -> pa.Table:
    vectors = vectors.sort_by("movie_id")
    ids = np.asarray(vectors["movie_id"], np.int64)
    features = to_matrix(vectors["features"])
    counts = np.zeros_like(ids)
    sums = np.zeros((len(ids), moment_count(settings.rank)))
    for block_index in np.argsort(np.asarray(tile["block"])):
        users, movies = unpack_block(tile["sides"][block_index])
        movie_indices = np.searchsorted(ids, movies.ids)
        counts[movie_indices] += movies.rating_counts
        for group, moments in movies.moments(
            _solve_users(users, features[movie_indices], settings)
        ):
            sums[movie_indices[group]] += moments
    return pa.table(
        {
            "movie_id": ids,
            "sender": pa.repeat(tile["tile"][0], len(ids)),
            "rating_count": counts,
            "moments": to_lists(sums),
        }
    )


def _solve_users(
    users: BlockSide, movie_factors: np.ndarray, settings: AlsSettings
) -> np.ndarray:
    rank = settings.rank
    batch_start = 0
    pending_moments = []
    user_factors = np.empty((len(users.ids), rank))
    for group, moments in users.moments(movie_factors):
        pending_moments.append(moments)
        if group.stop - batch_start >= _SOLVE_BATCH_SIZE or group.stop == len(
            user_factors
        ):
            batch = slice(batch_start, group.stop)
            batch_moments = np.concatenate(pending_moments)
            user_factors[batch] = solve(
                batch_moments, users.rating_counts[batch], rank, settings.regularisation
            )
            batch_start, pending_moments = group.stop, []
    return user_factors


def _solve_movies(partial_moments: pa.Table, settings: AlsSettings) -> pa.Table:
    # Sum in tile order so the result does not depend on the order in which shuffled rows arrive.
    partial_moments = partial_moments.sort_by(
        [("movie_id", "ascending"), ("sender", "ascending")]
    )
    ids, starts, sizes = np.unique(
        partial_moments["movie_id"], return_index=True, return_counts=True
    )
    counts = np.add.reduceat(np.asarray(partial_moments["rating_count"]), starts)
    moments = np.add.reduceat(to_matrix(partial_moments["moments"]), starts)
    return pa.table(
        {
            "movie_id": ids,
            "rating_count": counts,
            "features": to_lists(
                solve(moments, counts, settings.rank, settings.regularisation)
            ),
            "tiles": ragged_lists(np.asarray(partial_moments["sender"]), sizes),
        }
    )
