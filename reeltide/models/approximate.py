"""Approximate top-k searches that trade some recall to avoid scoring all pairs. Scores are exact."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.functions.vectors import components, dot
from reeltide.models.factors import (
    RANK,
    RECOMMENDATION_COLUMNS,
    FactorModel,
    normalize_vectors,
)
from reeltide.models.matching import (
    TILE_SIZE,
    find_top_k_matches,
    match_tiles,
    merge_matches,
)
from reeltide.models.tiles import task_count
from reeltide.operators.frames import union_by_name
from reeltide.operators.ranking import top_k
from reeltide.operators.recommendations import LIST_SIZE
from reeltide.session import parallelism
from reeltide.sources.scratch import materialize

_PROBES_PER_TASK = 100_000
# Unit vectors that are equal to this many decimal places are treated as duplicates.
_DIRECTION_DECIMALS = 6


def recommend_from_cells(
    model: FactorModel,
    k: int = LIST_SIZE,
    *,
    probe_factor: float = 2.0,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return the approximate top `k` movies per user, using an inverted file (IVF) index.

    The n movies are clustered by direction into cells around sqrt(n) random pivots. Each cell is
    represented by its centroid, scaled to the largest norm in the cell. A user probes the
    `probe_factor` * n^(1/4) highest-scoring cells (at least `k`), so the fraction of the catalog
    that is scored shrinks as the catalog grows.
    """
    features, rank = col("features"), model.rank
    users = model.users.select("user_id", "features")
    # Ties go to the smaller id, so only the first k movies with identical vectors can be selected.
    movies = top_k(model.movies, k, ["movie_id"], within=["features"])
    movies = materialize(movies.select("movie_id", "features"))
    num_movies = max(movies.count(), 1)
    pivots = _sample_pivots(movies, num_movies**-0.5).withColumn(
        "features", _scale_to_length(features, 1, rank)
    )
    assigned_movies = materialize(
        _assign_to_pivots(
            movies, find_top_k_matches(movies, pivots, 1, tile_side=tile_side)
        )
    )
    cell_stats = assigned_movies.groupBy("pivot").agg(
        array(*map(avg, components(features, rank))).alias("features"),
        sqrt(F.max(dot(features, features, rank))).alias("length"),
    )
    centroids = materialize(
        cell_stats.select("pivot", _scale_to_length(features, col("length"), rank))
    )
    probes = max(k, math.ceil(probe_factor * num_movies**0.25))
    probe_matches = materialize(
        find_top_k_matches(users, centroids, probes, tile_side=tile_side).drop("score")
    )
    tiles = _build_cell_tiles(
        _assign_to_pivots(users, probe_matches),
        assigned_movies,
        probe_matches,
        tile_side,
    )
    return merge_matches(match_tiles(tiles, k), k).toDF(*RECOMMENDATION_COLUMNS)


def similar_users(
    users: DataFrame,
    k: int = 5,
    rank: int = RANK,
    *,
    probes: int = 8,
    cell_size: int = 1024,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each user's approximate `k` nearest neighbors by cosine similarity, given valid vectors.

    Users are sampled as pivots. Each user is assigned to the nearest pivot and searches the cells
    of the `probes` nearest pivots. Dense regions get more pivots, so cells hold about `cell_size`
    users regardless of the distribution. When there are many pivots, the nearest ones are found the
    same way through a sparser layer, giving O(n log n) work.
    """
    users = materialize(normalize_vectors(users, rank).select("user_id", "features"))
    # Ties go to the smaller id, so only the first k + 1 users with the same direction can be selected.
    quantized_vector = [
        rint(x * 10.0**_DIRECTION_DECIMALS) for x in components(col("features"), rank)
    ]
    hashed_users = users.withColumn("direction", xxhash64(*quantized_vector))
    candidates = top_k(
        hashed_users, k + 1, ["user_id"], within=["direction"], name="copy"
    )
    candidates = materialize(candidates.drop("direction"))
    deduplicated = candidates.filter(col("copy") == 1).drop("copy")
    layers = [
        _sample_pivots(deduplicated, fraction)
        for fraction in _pivot_fractions(deduplicated.count(), cell_size)
    ]

    def search_layer(
        layer: DataFrame, probe_matches: DataFrame | None, limit: int, skip_self: bool
    ) -> DataFrame:
        if probe_matches is None:
            return find_top_k_matches(
                users, layer, limit, skip_self=skip_self, tile_side=tile_side
            )
        assignments = probe_matches.filter(col("place") == 1)
        tiles = _build_cell_tiles(
            _assign_to_pivots(users, probe_matches),
            _assign_to_pivots(layer, assignments),
            probe_matches,
            tile_side,
        )
        return merge_matches(match_tiles(tiles, limit, skip_self=skip_self), limit)

    nearest_pivots = None
    for layer in layers:
        nearest_pivots = materialize(
            search_layer(
                layer, nearest_pivots, max(probes, k + 1), skip_self=False
            ).drop("score")
        )
    neighbors = search_layer(candidates.drop("copy"), nearest_pivots, k, skip_self=True)
    return neighbors.toDF("user_id", "place", "similar_id", "similarity")


def _scale_to_length(vector: Column, length: Column | float, rank: int) -> Column:
    """Scale a vector to the given L2 norm, leaving zero vectors unchanged."""
    scale = null_to_zero(try_divide(lit(length), sqrt(dot(vector, vector, rank))))
    return array(*(x * scale for x in components(vector, rank))).alias("features")


def _sample_pivots(vectors: DataFrame, fraction: float) -> DataFrame:
    """Sample about `fraction` of the rows (at least one) by id hash, so task retries are deterministic."""
    sample_key = (
        shiftrightunsigned(xxhash64(vectors.columns[0], lit("draw")), 11) / 2.0**53
    )
    return vectors.filter(
        sample_key <= max(fraction, vectors.agg(F.min(sample_key)).first()[0] or 0)
    )


def _pivot_fractions(num_directions: int, cell_size: int) -> list[float]:
    """Return the sampling fraction for each of one or more pivot layers, sparsest first."""
    fractions, layer_size = [], max(num_directions, 1)
    while not fractions or layer_size > 4 * cell_size:
        layer_size /= min(math.sqrt(layer_size), cell_size)
        fractions.insert(0, layer_size / max(num_directions, 1))
    return fractions


def _assign_to_pivots(vectors: DataFrame, matches: DataFrame) -> DataFrame:
    """Join vectors to their matched pivots, returning one (pivot, member, features) row per match."""
    assignments = matches.select("candidate", "seeker").toDF("pivot", "member")
    joined = assignments.join(vectors.toDF("member", "features"), "member")
    return joined.select("pivot", "member", "features")


def _build_cell_tiles(
    query_vectors: DataFrame,
    candidate_vectors: DataFrame,
    probe_matches: DataFrame,
    tile_side: int,
) -> DataFrame:
    """Partition the query and candidate vectors of each pivot's cell into tiles for `match_tiles`.

    A cell with too many probes (e.g. from many identical users) is salted: its queries are split
    across several tiles and its candidates are replicated to each.
    """
    probe_counts = materialize(
        probe_matches.groupBy(col("candidate").alias("pivot")).count()
    )
    num_replicas = ceil(col("count") / tile_side)
    queries = query_vectors.join(probe_counts, "pivot").select(
        "pivot",
        pmod(xxhash64("member"), num_replicas).alias("copy"),
        col("member").alias("seeker"),
        col("features").alias("vector"),
    )
    candidates = candidate_vectors.join(probe_counts, "pivot").select(
        "pivot",
        explode(sequence(lit(0), num_replicas - 1)).alias("copy"),
        col("member").alias("candidate"),
        col("features").alias("vector"),
    )
    tiles = union_by_name(queries, candidates).withColumn(
        "tile", xxhash64("pivot", "copy")
    )
    num_partitions = max(
        parallelism(probe_matches.sparkSession),
        task_count(probe_matches.count(), _PROBES_PER_TASK),
    )
    return tiles.drop("pivot", "copy").repartition(num_partitions, "tile")
