"""Streaming jobs for ratings, which arrive as files in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.streaming import StreamingQuery

from reeltide import schemas
from reeltide.models.factors import RANK, FactorModel, filter_valid_vectors
from reeltide.models.least_squares import (
    REGULARISATION,
    aggregate_moments,
    ratings_as_cells,
    solve_factors,
)
from reeltide.models.votes import vote_changes
from reeltide.operators.deliveries import parse_rating_lines
from reeltide.operators.ranking import TIE_DECIMALS
from reeltide.operators.ratings import EXACT_SUM_TYPE, apply_vote_changes
from reeltide.operators.recommendations import LIST_SIZE, nest_recommendations
from reeltide.sources.csv_files import read_arrived_lines, stream_lines
from reeltide.sources.tables import KeyedTable, read_table
from reeltide.streaming.runner import StreamConfig, start_foreach_batch

_TOTALS_SCHEMA = f"movie_id bigint, rater_count bigint, rating_sum {EXACT_SUM_TYPE}, mean_rating double"
_RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, rec_count int, "
    "recs array<struct<rec_rank: int, movie_id: bigint, score: double>>"
)


def rating_stream(spark: SparkSession, setup: StreamConfig) -> DataFrame:
    """Parse incoming files into a stream of ratings, dropping invalid lines."""
    return parse_rating_lines(stream_lines(spark, setup.source, setup.source_options))


def start_reputation(spark: SparkSession, setup: StreamConfig) -> StreamingQuery:
    """Maintain each movie's rater count and mean rating, using each user's latest rating.

    Each current rating has its own key in the state store, so a batch accesses only the ratings it
    changes. The resulting deltas are applied to the movie totals as they were before the batch,
    which makes batch retries idempotent.
    """
    table = _open_movie_totals_table(spark, setup.target)

    def update_totals(changes: DataFrame, batch_id: int) -> None:
        totals = table.read(before=batch_id, matching=changes)
        table.upsert(apply_vote_changes(totals, changes), batch_id)

    changes = vote_changes(rating_stream(spark, setup))
    return start_foreach_batch(
        changes, update_totals, setup, mode="update", target_filled=table.exists()
    )


def read_reputation(spark: SparkSession, path: str) -> DataFrame:
    """Read each movie's current rater count and mean rating."""
    return _open_movie_totals_table(spark, path).read().drop("rating_sum")


def start_recommendation_refresh(
    spark: SparkSession,
    setup: StreamConfig,
    movie_vectors: str,
    size: int = LIST_SIZE,
    rank: int = RANK,
    regularisation: float = REGULARISATION,
) -> StreamingQuery:
    """Refresh recommendations for users with new ratings, without retraining the movie vectors.

    Each user's vector is solved from fixed-size moments kept in state, so no rating history is
    stored. The moments are valid only for these movie vectors, so a new model needs a new
    checkpoint and target. If the vectors are too large to broadcast, skewed movie keys are
    detected from the files present at startup.
    """
    movie_factors = filter_valid_vectors(
        read_table(spark, movie_vectors, schemas.MOVIE_VECTORS), rank
    )
    table = _lists(spark, setup.target)

    def refresh_recs(updated_moments: DataFrame, batch_id: int) -> None:
        model = FactorModel(
            solve_factors(updated_moments, rank, regularisation), movie_factors, rank
        )
        table.upsert(
            nest_recommendations(model.recommend(size, decimals=TIE_DECIMALS)), batch_id
        )

    cells = ratings_as_cells(rating_stream(spark, setup))
    initial_ratings = parse_rating_lines(
        read_arrived_lines(spark, setup.source, setup.source_options)
    )
    moments = aggregate_moments(cells, movie_factors, "user_id", rank, initial_ratings)
    return start_foreach_batch(
        moments, refresh_recs, setup, mode="update", target_filled=table.exists()
    )


def read_refreshed_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read each user's latest recommendations, with one row per recommendation."""
    return _lists(spark, path).read().select("user_id", inline("recs"))


def _open_movie_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/movies", _TOTALS_SCHEMA, ["movie_id"])


def _lists(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _RECOMMENDATIONS_SCHEMA, ["user_id"])
