"""Approximate statistics on valid ratings. Tasks shuffle small sketches instead of distinct ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.operators.catalog import categorise_ratings
from reeltide.operators.exploration import sparsity
from reeltide.operators.frames import union_users_and_movies
from reeltide.operators.ratings import with_month

# A HyperLogLog sketch of 2**precision registers has a standard error of 1.04 / sqrt(2**precision).
_REACH_HLL_PRECISION = 14
_MATRIX_HLL_PRECISION = 16
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def category_reach(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings and estimate monthly and cumulative raters per category and UTC month."""
    monthly = (
        categorise_ratings(with_month(ratings), movies)
        .groupBy("category", "month_start")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", _REACH_HLL_PRECISION).alias("raters"),
        )
    )
    cumulative_sketch = hll_union_agg("raters").over(
        Window.partitionBy("category").orderBy("month_start")
    )
    return monthly.select(
        "category",
        "month_start",
        "rating_count",
        _estimate_distinct_count(col("raters")).alias("monthly_raters"),
        _estimate_distinct_count(cumulative_sketch).alias("raters_so_far"),
    )


def matrix_size(ratings: DataFrame) -> DataFrame:
    """Return one row: the rating count, estimated distinct users, movies and pairs, and sparsity."""
    distinct_keys = {
        "user_count": col("user_id"),
        "movie_count": col("movie_id"),
        "pair_count": xxhash64("user_id", "movie_id"),
    }
    counts = ratings.agg(
        count("*").alias("rating_count"),
        *(
            null_to_zero(
                _estimate_distinct_count(hll_sketch_agg(key, _MATRIX_HLL_PRECISION))
            ).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    matrix_sparsity = sparsity(col("pair_count"), col("user_count"), col("movie_count"))
    return counts.withColumn("sparsity", matrix_sparsity)


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate quantiles of the number of ratings per user and per movie."""
    counts = union_users_and_movies(
        ratings.groupBy("user_id").count(), ratings.groupBy("movie_id").count()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = counts.groupBy("side").agg(
        lit(list(percentiles)).alias("pct"),
        percentile_approx("count", probabilities, _QUANTILE_ACCURACY).alias(
            "rating_count"
        ),
        count("*").alias("member_count"),
    )
    return quantiles.select(
        "side", inline(arrays_zip("pct", "rating_count")), "member_count"
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from the sketch's registers alone.

    The self-union is needed because an unmerged sketch's estimate also depends on row order.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
