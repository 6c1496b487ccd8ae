"""Alternating least squares (ALS) step: fit one side's factors while the other side's stay fixed.

For a user or movie with n ratings, x minimizes sum((rating - dot(x, y))^2) + reg_param * n * |x|^2,
where y is the fixed vector (Zhou et al. 2008, "Large-scale parallel collaborative filtering").

The solution depends only on sums over the ratings. These sufficient statistics, the `moments`, are
the upper triangle of [Y^T Y | Y^T r] in row-major order. They can be partially aggregated within each
task and across micro-batches, so even a key with a billion ratings shuffles at most one row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit

from reeltide.functions.vectors import components
from reeltide.models.arrays import to_lists, to_matrix
from reeltide.models.factors import RANK
from reeltide.operators.joins import join_salted

REGULARISATION = 0.1
# Linear systems solved per vectorized batch, sized to fit in the CPU cache.
_SOLVE_BATCH_SIZE = 2048


def moment_indices(rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the moments in [Y^T Y | Y^T r]."""
    return np.triu_indices(rank, m=rank + 1)


def moment_count(rank: int) -> int:
    return rank * (rank + 3) // 2


def ratings_as_cells(ratings: DataFrame) -> DataFrame:
    """Convert each rating to its own cell, for when aggregating duplicates is not worth a shuffle."""
    rating_count = lit(1).alias("rating_count")
    return ratings.select(
        "user_id", "movie_id", rating_count, col("rating").alias("rating_sum")
    )


def aggregate_moments(
    cells: DataFrame,
    fixed_factors: DataFrame,
    id_col: str,
    rank: int,
    rating_history: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `rating_count` and `moments` by `id_col` over the cells that match `fixed_factors`.

    `cells` may be a streaming DataFrame, in which case hot join keys come from `rating_history`.
    """
    join_key = "movie_id" if id_col == "user_id" else "user_id"
    vector = components(col("features"), rank)
    weighted = [*(x * col("rating_count") for x in vector), col("rating_sum")]
    sums = [
        F.sum(vector[row] * weighted[column])
        for row, column in zip(*moment_indices(rank))
    ]
    joined = join_salted(
        cells,
        fixed_factors.select(join_key, "features"),
        join_key,
        keys_from=rating_history,
    )
    return joined.groupBy(id_col).agg(
        F.sum("rating_count").alias("rating_count"), array(*sums).alias("moments")
    )


def solve_factors(moments: DataFrame, rank: int, reg_param: float) -> DataFrame:
    """Solve each row's normal equations, replacing `moments` with the fitted `features`."""

    @arrow_udf("array<double>")
    def solve_udf(sums: pa.Array, counts: pa.Array) -> pa.Array:
        return to_lists(solve(to_matrix(sums), np.asarray(counts), rank, reg_param))

    return moments.withColumn("features", solve_udf("moments", "rating_count")).drop(
        "moments"
    )


def fold_in_users(
    ratings: DataFrame,
    movies: DataFrame,
    rank: int = RANK,
    reg_param: float = REGULARISATION,
) -> DataFrame:
    """Fit (user_id, rating_count, features) for each user who rated a movie with a known vector."""
    moments = aggregate_moments(ratings_as_cells(ratings), movies, "user_id", rank)
    return solve_factors(moments, rank, reg_param)


def solve(
    moments: np.ndarray, counts: np.ndarray, rank: int, reg_param: float
) -> np.ndarray:
    """Solve for one vector per row of `moments`, scaling the L2 penalty by the rating `counts`."""
    solutions = np.empty((len(moments), rank))
    for start in range(0, len(moments), _SOLVE_BATCH_SIZE):
        batch = slice(start, start + _SOLVE_BATCH_SIZE)
        solutions[batch] = _gaussian_elimination(
            moments[batch].T.copy(), reg_param * counts[batch], rank
        ).T
    return solutions


def _gaussian_elimination(
    packed_systems: np.ndarray, penalties: np.ndarray, rank: int
) -> np.ndarray:
    """Solve one linear system per column by Gaussian elimination, overwriting `packed_systems`.

    The penalty makes each system positive definite, so none needs pivoting and all take the same
    steps. For systems this small, vectorizing is several times faster than a LAPACK call for each.
    """
    rows = np.split(packed_systems, np.cumsum(np.arange(rank + 1, 2, -1)))
    for i, row in enumerate(rows):
        row[0] += penalties
        scaled = row[1:] / row[0]
        for offset, lower_row in enumerate(rows[i + 1 :]):
            lower_row -= row[offset + 1] * scaled[offset:]
        row[1:] = scaled
    solutions = np.empty((rank, len(penalties)))
    for i, row in reversed(list(enumerate(rows))):
        solutions[i] = row[-1] - sum(row[1:-1] * solutions[i + 1 :])
    return solutions
