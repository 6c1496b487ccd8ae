"""Baseline for evaluating factor models: predicted rating = global mean + user bias + movie bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from reeltide.operators.frames import union_users_and_movies
from reeltide.operators.joins import join_salted
from reeltide.operators.ratings import PAIR_KEY, rating_cells
from reeltide.sources.scratch import ScratchDir, materialize


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit biases to valid ratings, returning (side, member_id, rating_count, bias, global_mean).

    Each iteration updates the movie biases, then the user biases. `damping` is a pseudo-count that
    shrinks the bias toward zero when there are few ratings. The cells stay partitioned by user, so
    if Spark can broadcast the catalog, an iteration shuffles only per-movie sums.
    """
    global_mean = lit(ratings.agg(avg("rating")).first()[0]).cast("double")
    count = col("rating_count")
    centered_sum = (col("rating_sum") - global_mean * count).alias("excess")
    cells = rating_cells(ratings).select(*PAIR_KEY, count, centered_sum)
    cells = cells.repartition("user_id").sortWithinPartitions("user_id").persist()

    def sum_residuals() -> Column:
        return F.sum(col("excess") - count * col("bias"))

    def compute_biases(df: DataFrame, id_col: str) -> DataFrame:
        bias = sum_residuals() / (F.sum(count) + damping)
        return df.groupBy(id_col).agg(
            F.sum(count).alias("rating_count"), bias.alias("bias")
        )

    user_window = Window.partitionBy("user_id")
    user_bias = sum_residuals().over(user_window) / (
        F.sum(count).over(user_window) + damping
    )
    try:
        with ScratchDir(ratings.sparkSession) as scratch:
            with_user_bias = cells.withColumn("bias", lit(0.0))
            for _ in range(iterations):
                movie_biases = scratch.store(compute_biases(with_user_bias, "movie_id"))
                with_movie_bias = join_salted(
                    cells, movie_biases.select("movie_id", "bias"), "movie_id"
                )
                with_user_bias = with_movie_bias.withColumn("bias", user_bias)
            biases = union_users_and_movies(
                compute_biases(with_movie_bias, "user_id"), movie_biases
            )
            return materialize(biases.withColumn("global_mean", global_mean))
    finally:
        cells.unpersist()
