"""Leave-last-out validation and hyperparameter tuning for the factor model."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, greatest, lit, sqrt, struct

from reeltide.functions.numbers import null_to_zero
from reeltide.models.als import AlsSettings, Trainer
from reeltide.models.factors import FactorModel
from reeltide.operators.ranking import top_k
from reeltide.operators.ratings import PAIR_KEY, rating_cells
from reeltide.sources.scratch import ScratchDir, materialize

_TRIALS_SCHEMA = pa.schema(
    {
        "model_rank": pa.int32(),
        "regularisation": pa.float64(),
        "train_count": pa.int64(),
        "test_count": pa.int64(),
        "train_rmse": pa.float64(),
        "test_rmse": pa.float64(),
    }
)


def split_leave_last_out(
    ratings: DataFrame, scratch: ScratchDir, min_movies: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split rating cells into (training, holdout), holding out each user's last rated movie.

    Only users with at least `min_movies` movies contribute to the holdout set. Null timestamps sort
    as oldest, and ties go to the greater movie id. The training cells are backed by `scratch`.
    """
    cells = scratch.store(rating_cells(ratings))
    latest = F.max(
        struct("rated_at", "movie_id", "rating_count", "rating_sum", "square_sum")
    )
    users = cells.groupBy("user_id").agg(
        F.count("*").alias("movies"), latest.alias("last")
    )
    holdout = materialize(
        users.filter(col("movies") >= min_movies).select("user_id", "last.*")
    )
    return cells.join(holdout, PAIR_KEY, "left_anti"), holdout


def holdout_predictions(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Return (user_id, movie_id, actual, predicted) for the holdout pairs the model can score."""
    with ScratchDir(ratings.sparkSession) as scratch:
        training, holdout = split_leave_last_out(ratings, scratch)
        scored = Trainer(training, scratch).fit(settings).score(holdout)
    actual = (col("rating_sum") / col("rating_count")).alias("actual")
    return scored.select(*PAIR_KEY, actual, col("score").alias("predicted"))


def prediction_error(model: FactorModel, cells: DataFrame) -> Row:
    """Return the number of `ratings` in the cells the model can score, and its `rmse` on them."""
    score = col("score")
    count = col("rating_count")
    squared_error = (
        count * score * score - 2 * score * col("rating_sum") + col("square_sum")
    )
    rmse = sqrt(F.sum(greatest(squared_error, lit(0.0))) / F.sum(count))
    total_ratings = null_to_zero(F.sum(count)).alias("ratings")
    return model.score(cells).agg(total_ratings, rmse.alias("rmse")).first()


def search_parameters(
    ratings: DataFrame,
    ranks: Sequence[int] = (5, 10, 20),
    regularisations: Sequence[float] = (0.01, 0.1, 1.0),
    base_settings: AlsSettings = AlsSettings(),
    concurrent_fits: int = 9,
) -> DataFrame:
    """Run a grid search and return one row of error metrics per parameter combination.

    `chosen` marks the lowest holdout RMSE, with ties going to the simpler model. All fits share the
    same train/test split and data layout.
    """
    spark = ratings.sparkSession

    def run_trial(rank: int, regularisation: float) -> dict:
        settings = replace(base_settings, rank=rank, regularisation=regularisation)
        with ScratchDir(spark) as trial_scratch:
            model, train_metrics = trainer.try_out(settings, trial_scratch)
            test_metrics = prediction_error(model, holdout)
        result = (
            rank,
            regularisation,
            train_metrics.ratings,
            test_metrics.ratings,
            train_metrics.rmse,
            test_metrics.rmse,
        )
        return dict(zip(_TRIALS_SCHEMA.names, result))

    with ScratchDir(spark) as scratch, ThreadPoolExecutor(concurrent_fits) as pool:
        training, holdout = split_leave_last_out(ratings, scratch)
        trainer = Trainer(training, scratch)
        with trainer.cached():
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_trial), *params)
                for params in product(sorted(ranks, reverse=True), regularisations)
            ]
            results = pa.Table.from_pylist(
                [future.result() for future in futures], _TRIALS_SCHEMA
            )
    trials = spark.createDataFrame(results)
    order = [asc_nulls_last("test_rmse"), "model_rank", desc("regularisation")]
    ranked = top_k(trials, len(results), order)
    return ranked.select(*trials.columns, (col("place") == 1).alias("chosen"))
