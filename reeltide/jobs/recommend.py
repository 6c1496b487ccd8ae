"""Jobs that train the matrix factorization model and fold in new users."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide import schemas
from reeltide.jobs.inputs import InputFiles, sift_lines
from reeltide.jobs.store import publish_recommendations, read_store_for_requests
from reeltide.models.als import AlsSettings, fit_als
from reeltide.models.factors import RANK, FactorModel
from reeltide.models.least_squares import REGULARISATION, fold_in_users
from reeltide.operators.catalog import get_latest_entries, with_title
from reeltide.operators.deliveries import validate_catalog_lines, validate_rating_lines
from reeltide.operators.evaluation import run_size
from reeltide.operators.frames import upsert
from reeltide.operators.joins import join_salted
from reeltide.operators.ratings import valid_ratings
from reeltide.operators.recommendations import LIST_SIZE, nest_recommendations
from reeltide.operators.store import lookup_records
from reeltide.reporting import report
from reeltide.sources.csv_files import read_lines
from reeltide.sources.scratch import ScratchDir, materialize
from reeltide.sources.tables import BucketedTable, read_table, write_table


def run_recommender(
    spark: SparkSession,
    files: InputFiles,
    store: str,
    seed_from: str | None = None,
    size: int = LIST_SIZE,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train on ratings files and upsert each user's top-N movies, with titles, into the store.

    Invalid lines are written to the `quarantine` subdirectory of the store.
    """
    with ScratchDir(spark) as scratch:
        ratings, movies = files.load(scratch, f"{store}/quarantine")
        recs = materialize(_recommend_with_titles(ratings, movies, size, settings))
    run_stats = run_size(recs).first()
    report(
        f"{run_stats.rec_count} recommendations for {run_stats.users_served} users",
        recs,
        20,
    )
    publish_recommendations(recs, store, seed_from)
    return recs


def answer_from_deliveries(
    spark: SparkSession,
    ratings: str,
    catalog: str,
    requests: str,
    store: str,
    size: int = LIST_SIZE,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train on input files, upsert into a typed store and serve a table of requests from it.

    Each movie's title comes from its last valid catalog line. Invalid lines are written to the
    `quarantine` subdirectory of the store.
    """
    with ScratchDir(spark) as scratch:
        quarantine_invalid = partial(
            sift_lines, scratch=scratch, quarantine=f"{store}/quarantine"
        )
        ratings_df = quarantine_invalid(
            "ratings", validate_rating_lines(read_lines(spark, ratings))
        )
        catalog_df = quarantine_invalid(
            "movies", validate_catalog_lines(read_lines(spark, catalog))
        )
        records = nest_recommendations(
            _recommend_with_titles(
                ratings_df, get_latest_entries(catalog_df), size, settings
            )
        )
        BucketedTable(spark, store).upsert(records, "user_id")
    requests_df = read_table(spark, requests, schemas.REQUESTS)
    return lookup_records(
        read_store_for_requests(spark, store, requests_df, schemas.TYPED_STORE),
        requests_df,
    )


def train_model(
    spark: SparkSession,
    ratings: str,
    target: str,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train on a ratings table, save the model and return the reloaded factor vectors."""
    fit_als(valid_ratings(read_table(spark, ratings, schemas.RATINGS)), settings).save(
        target
    )
    return FactorModel.load(spark, target).members()


def fold_in_new_users(
    spark: SparkSession,
    ratings: str,
    user_vectors: str,
    movie_vectors: str,
    target: str,
    rank: int = RANK,
    regularisation: float = REGULARISATION,
) -> DataFrame:
    """Compute vectors for users missing from a saved model and write the merged user table."""
    user_factors = read_table(spark, user_vectors, schemas.USER_VECTORS)
    movie_factors = read_table(spark, movie_vectors, schemas.MOVIE_VECTORS)
    model = FactorModel.from_vectors(user_factors, movie_factors, rank)
    ratings_df = valid_ratings(read_table(spark, ratings, schemas.RATINGS))
    new_user_ratings = join_salted(
        ratings_df, model.users.select("user_id"), "user_id", "left_anti"
    )
    new_user_factors = materialize(
        fold_in_users(new_user_ratings, model.movies, rank, regularisation)
    )
    updates = new_user_factors.select("user_id", col("features").cast("array<float>"))
    write_table(upsert(user_factors, updates, ["user_id"]).drop("outcome"), target)
    return new_user_factors


def _recommend_with_titles(
    ratings: DataFrame, movies: DataFrame, size: int, settings: AlsSettings
) -> DataFrame:
    recs = with_title(fit_als(ratings, settings).recommend(size), movies)
    return recs.select(
        "user_id", "rec_rank", "movie_id", "title", col("score").cast("float")
    )
