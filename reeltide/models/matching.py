"""Exact top-k search by dot product between two tables of vectors, of any size.

The score matrix is partitioned into tiles of bounded size. A task computes one tile and emits only
the top `k` per query, so the cross join is never materialized and neither side is broadcast or
collected. Query ids are stored in the `seeker` column.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence

from reeltide.functions.numbers import rounded_sort_key
from reeltide.models.arrays import to_matrix, top_k_per_row
from reeltide.models.tiles import hash_block, spread_tiles, task_count
from reeltide.operators.frames import union_by_name
from reeltide.operators.ranking import top_k
from reeltide.session import parallelism

# Target limits per tile on the number of vectors from each side and on excluded pairs.
TILE_SIZE = 32_768
_EXCLUSIONS_PER_TILE = 2_000_000
# Minimum number of scores that justifies a separate task.
_SCORES_PER_TASK = 4_000_000
# Scores computed per chunk, sized to fit in the CPU cache.
_SCORES_PER_CHUNK = 250_000
# Target number of vector replicas produced by one task.
_REPLICAS_PER_TASK = 2_000_000


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    barred: DataFrame | None = None,
    skip_self: bool = False,
    decimals: int | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return the top `k` candidates for each query as (seeker, place, candidate, score).

    Both inputs have two columns, a unique id and a vector. `barred` holds distinct id pairs to
    exclude, and `skip_self` excludes pairs with equal ids. Scores are compared to `decimals` places
    if given, and ties go to the smaller candidate id.
    """
    queries = queries.toDF("seeker", "vector")
    candidates = candidates.toDF("candidate", "vector")
    num_queries = max(queries.count(), 1)
    num_candidates = max(candidates.count(), 1)
    min_tiles = min(
        parallelism(queries.sparkSession),
        num_queries * num_candidates / _SCORES_PER_TASK,
    )
    if barred is not None:
        min_tiles = max(min_tiles, barred.count() / _EXCLUSIONS_PER_TILE)
    grid_rows, grid_cols = _grid_shape(
        num_queries, num_candidates, tile_side, min_tiles
    )
    row_block = hash_block("seeker", grid_rows)
    col_block = hash_block("candidate", grid_cols)
    tile_inputs = [
        _replicate_to_tiles(
            queries, num_queries, first=row_block * grid_cols, step=1, copies=grid_cols
        ),
        _replicate_to_tiles(
            candidates,
            num_candidates,
            first=col_block,
            step=grid_cols,
            copies=grid_rows,
        ),
    ]
    if barred is not None:
        # Spark's Arrow writer takes quadratic time on consecutive null lists, so use empty ones.
        extra_cols = {"vector": array(), "tile": row_block * grid_cols + col_block}
        tile_inputs.append(barred.toDF("seeker", "candidate").withColumns(extra_cols))
    tiles = spread_tiles(union_by_name(*tile_inputs), grid_rows * grid_cols)
    matches = match_tiles(tiles, k, skip_self=skip_self, decimals=decimals)
    return matches if grid_cols == 1 else merge_matches(matches, k, decimals)


def match_tiles(
    tiles: DataFrame, k: int, *, skip_self: bool = False, decimals: int | None = None
) -> DataFrame:
    """Return the top `k` matches for each query within each `tile`.

    An input row is a query with its `vector`, a candidate with its `vector`, or an excluded id pair.
    """
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _match_tile(tile, k, skip_self, decimals),
        "seeker bigint, place int, candidate bigint, score double",
    )


def merge_matches(matches: DataFrame, k: int, decimals: int | None = None) -> DataFrame:
    """Merge per-tile matches into the overall top `k` for each query."""
    score = rounded_sort_key(col("score"), decimals)
    return top_k(matches, k, [score.desc(), "candidate"], within=["seeker"])


def _grid_shape(
    num_queries: int, num_candidates: int, tile_side: int, min_tiles: float
) -> tuple[int, int]:
    """Return the grid's (rows, columns) for `tile_side`, splitting the longer side to reach `min_tiles`."""
    grid_rows = math.ceil(num_queries / tile_side)
    grid_cols = math.ceil(num_candidates / tile_side)
    if num_queries >= num_candidates:
        return max(grid_rows, math.ceil(min_tiles / grid_cols)), grid_cols
    return grid_rows, max(grid_cols, math.ceil(min_tiles / grid_rows))


def _replicate_to_tiles(
    df: DataFrame, num_rows: int, first: Column, step: int, copies: int
) -> DataFrame:
    """Replicate each row to its tiles, repartitioning first if the output is too large for one task."""
    if copies > 1 and num_rows * copies > _REPLICAS_PER_TASK:
        df = df.repartition(
            task_count(num_rows * copies, _REPLICAS_PER_TASK), df.columns[0]
        )
    tile_ids = sequence(first, first + step * (copies - 1), lit(step))
    return df.withColumn("tile", explode(tile_ids))


def _match_tile(
    tile: pa.Table, k: int, skip_self: bool, decimals: int | None
) -> pa.Table:
    queries = tile.filter(tile["candidate"].is_null())
    candidates = tile.filter(tile["seeker"].is_null()).sort_by("candidate")
    query_ids = queries["seeker"]
    candidate_ids = candidates["candidate"]
    rows = ranks = columns = np.empty(0, dtype=np.int32)
    scores = np.empty(0)
    if len(queries) and len(candidates):
        excluded_pairs = tile.select(["seeker", "candidate"]).drop_null()
        if skip_self:
            excluded_pairs = pa.concat_tables(
                [
                    excluded_pairs,
                    pa.table([query_ids] * 2, schema=excluded_pairs.schema),
                ]
            )
        left = to_matrix(queries["vector"])
        right = to_matrix(candidates["vector"])
        excluded_indices = _flat_indices(excluded_pairs, query_ids, candidate_ids)
        rows, ranks, columns = _compute_top_cells(
            left, right, excluded_indices, k, decimals
        )
        scores = (left[rows] * right[columns]).sum(axis=1)
        # Sort by the recomputed scores, which are consistent across tiles, unlike the BLAS results.
        sort_keys = scores if decimals is None else np.rint(scores * 10.0**decimals)
        order = np.lexsort((columns, -sort_keys, rows))
        columns, scores = columns[order], scores[order]
    result_arrays = [query_ids.take(rows), ranks, candidate_ids.take(columns), scores]
    return pa.table(result_arrays, names=["seeker", "place", "candidate", "score"])


def _flat_indices(
    pairs: pa.Table, query_ids: pa.ChunkedArray, candidate_ids: pa.ChunkedArray
) -> np.ndarray:
    """Return the sorted row-major indices of the pairs that fall within the tile's score matrix."""
    rows = pc.index_in(pairs["seeker"], query_ids).cast(pa.int64())
    columns = pc.index_in(pairs["candidate"], candidate_ids)
    return np.sort(pc.add(pc.multiply(rows, len(candidate_ids)), columns).drop_null())


def _compute_top_cells(
    left: np.ndarray,
    right: np.ndarray,
    barred: np.ndarray,
    k: int,
    decimals: int | None,
) -> tuple[np.ndarray, ...]:
    """Apply `top_k_per_row` to `left @ right.T` in row chunks, masking the flat indices in `barred`."""
    num_candidates = len(right)
    _, first_indices, inverse = np.unique(
        right, axis=0, return_index=True, return_inverse=True
    )
    duplicate_cols = np.flatnonzero(first_indices[inverse] != np.arange(num_candidates))
    canonical_cols = first_indices[inverse[duplicate_cols]]
    scaled = np.ascontiguousarray(right.T) * 10.0 ** (decimals or 0)
    chunk_size = max(16, _SCORES_PER_CHUNK // num_candidates)
    results = []
    for offset in range(0, len(left), chunk_size):
        scores = left[offset : offset + chunk_size] @ scaled
        if decimals is not None:
            np.rint(scores, out=scores)
        # Identical vectors must tie, although BLAS may sum their columns in different orders.
        scores[:, duplicate_cols] = scores[:, canonical_cols]
        start, stop = np.searchsorted(
            barred, [offset * num_candidates, (offset + chunk_size) * num_candidates]
        )
        scores.put(barred[start:stop] - offset * num_candidates, -np.inf)
        rows, ranks, columns = top_k_per_row(scores, k)
        results.append((rows + offset, ranks, columns))
    return tuple(map(np.concatenate, zip(*results)))
