"""Matrix factorization model: the dot product of a user vector and a movie vector predicts a rating."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, size, sqrt, try_divide

from reeltide.functions.numbers import null_to_zero
from reeltide.functions.vectors import components, dot, is_valid_vector
from reeltide.models.matching import find_top_k_matches
from reeltide.operators.catalog import with_category
from reeltide.operators.frames import union_users_and_movies, select_side
from reeltide.operators.joins import join_salted
from reeltide.operators.ranking import TIE_DECIMALS
from reeltide.operators.ratings import rated_pairs
from reeltide.operators.recommendations import LIST_SIZE
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import read_table, write_table

RANK = 10
RECOMMENDATION_COLUMNS = ("user_id", "rec_rank", "movie_id", "score")


def filter_valid_vectors(vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """Keep the rows whose `features` contain exactly `rank` finite values."""
    return vectors.filter(is_valid_vector(col("features"), rank))


def normalize_vectors(vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """L2-normalize valid vectors so dot products equal cosine similarity, dropping zero vectors."""
    features = col("features")
    norm = col("length")
    with_norm = vectors.withColumn("length", sqrt(dot(features, features, rank)))
    unit_vector = array(*(try_divide(x, norm) for x in components(features, rank)))
    return with_norm.filter(norm > 0).withColumn("features", unit_vector).drop("length")


def similar_movies(movies: DataFrame, k: int = 10, rank: int = RANK) -> DataFrame:
    """Return each movie's `k` nearest neighbors by cosine similarity, given valid vectors."""
    unit_vectors = normalize_vectors(movies, rank).select("movie_id", "features")
    matches = find_top_k_matches(
        unit_vectors, unit_vectors, k, skip_self=True, decimals=TIE_DECIMALS
    )
    return matches.toDF("movie_id", "place", "similar_id", "similarity")


@dataclass(frozen=True)
class FactorModel:
    """Valid factor vectors for `users` (user_id, features) and `movies` (movie_id, features)."""

    users: DataFrame
    movies: DataFrame
    rank: int = RANK

    @classmethod
    def from_vectors(
        cls, users: DataFrame, movies: DataFrame, rank: int = RANK
    ) -> FactorModel:
        """Build a model from raw vectors, treating users and movies with invalid ones as unknown."""
        return cls(
            filter_valid_vectors(users, rank), filter_valid_vectors(movies, rank), rank
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load the latest model saved at `path`."""
        factors = read_table(spark, path)
        (rank,) = factors.select(size("features")).first() or (RANK,)
        return cls(select_side(factors, "user"), select_side(factors, "movie"), rank)

    def save(self, path: str) -> None:
        """Write user and movie factors as one table version, so readers never mix two models."""
        factors = self.members().withColumn(
            "features", col("features").cast("array<float>")
        )
        write_table(factors, path)

    def members(self) -> DataFrame:
        """Return the union of the user and movie factors, keyed by (side, member_id)."""
        return union_users_and_movies(self.users, self.movies)

    def score(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped `score`. Rows with unknown ids are dropped, or get null if `keep_unknown`."""
        join_type = "left" if keep_unknown else "inner"
        users = self._user_vectors.toDF("user_id", "_user")
        movies = self._movie_vectors.toDF("movie_id", "_movie")
        joined = join_salted(pairs, users, "user_id", join_type)
        joined = join_salted(joined, movies, "movie_id", join_type, keys_from=pairs)
        score = dot(col("_user"), col("_movie"), self.rank)
        return joined.select(*pairs.columns, score.alias("score"))

    def recommend(
        self,
        k: int = LIST_SIZE,
        *,
        users: DataFrame | None = None,
        exclude: DataFrame | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return the top `k` movies for each of `users` (default: all), omitting pairs in `exclude`."""
        queries = self._user_vectors
        if users is not None:
            queries = materialize(queries.join(users, "user_id", "left_semi"))
        excluded_pairs = None if exclude is None else materialize(rated_pairs(exclude))
        matches = find_top_k_matches(
            queries, self._movie_vectors, k, barred=excluded_pairs, decimals=decimals
        )
        return matches.toDF(*RECOMMENDATION_COLUMNS)

    def audiences(self, k: int = 10, *, exclude: DataFrame | None = None) -> DataFrame:
        """Return the top `k` users for each movie by predicted rating, omitting pairs in `exclude`."""
        excluded_pairs = None
        if exclude is not None:
            excluded_pairs = materialize(rated_pairs(exclude)).select(
                "movie_id", "user_id"
            )
        matches = find_top_k_matches(
            self._movie_vectors, self._user_vectors, k, barred=excluded_pairs
        )
        return matches.toDF("movie_id", "place", "user_id", "score")

    def errors_by_category(self, ratings: DataFrame, catalog: DataFrame) -> DataFrame:
        """Compute valid and scored rating counts, RMSE, MAE and mean error for each category."""
        error = col("score") - col("rating")
        movie_errors = (
            self.score(ratings, keep_unknown=True)
            .groupBy("movie_id")
            .agg(
                count("*").alias("rating_count"),
                count("score").alias("scored_count"),
                F.sum(error * error).alias("squared"),
                F.sum(F.abs(error)).alias("absolute"),
                F.sum(error).alias("signed"),
            )
        )
        scored_count = F.sum("scored_count")
        return (
            with_category(movie_errors, catalog)
            .groupBy("category")
            .agg(
                F.sum("rating_count").alias("rating_count"),
                null_to_zero(scored_count).alias("scored_count"),
                sqrt(try_divide(F.sum("squared"), scored_count)).alias("rmse"),
                try_divide(F.sum("absolute"), scored_count).alias("mae"),
                try_divide(F.sum("signed"), scored_count).alias("mean_error"),
            )
        )

    @property
    def _user_vectors(self) -> DataFrame:
        return self.users.select("user_id", "features")

    @property
    def _movie_vectors(self) -> DataFrame:
        return self.movies.select("movie_id", "features")


def factor_weights(vectors: DataFrame, decimals: int = 9) -> DataFrame:
    """Explode each vector into one (factor_no, weight) row per component, for use outside Spark."""
    other_cols = [name for name in vectors.columns if name != "features"]
    exploded = vectors.select(
        *other_cols, posexplode("features").alias("index", "weight")
    )
    weight = F.round("weight", decimals).alias("weight")
    return exploded.select(*other_cols, (col("index") + 1).alias("factor_no"), weight)
