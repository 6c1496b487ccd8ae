"""Queries that train recommender models or run inference with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.jobs import recommend as jobs
from reeltide.jobs.inputs import InputFiles
from reeltide.models import approximate, neighbours, validation
from reeltide.models.als import continue_als, fit_als
from reeltide.models.baseline import fit_biases
from reeltide.models.factors import (
    FactorModel,
    factor_weights,
    similar_movies,
    filter_valid_vectors,
)
from reeltide.models.segments import segment_users
from reeltide.operators.catalog import with_title
from reeltide.operators.deliveries import parse_rating_lines
from reeltide.operators.ratings import active_users, valid_ratings
from reeltide.operators.recommendations import listed_pairs
from reeltide.sources.datasets import exported_as_csv, load, table_path
from reeltide.sources.scratch import scratch_path


def recommend_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch recommender from files to store, returning each user's top three with titles."""
    store_path = scratch_path(spark)
    seed_path = table_path(data_dir, "rec_store")
    with exported_as_csv(spark, data_dir) as paths:
        return jobs.run_recommender(
            spark, InputFiles(*paths, multi_line=True), store_path, seed_path
        )


def rating_files_to_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full offline pipeline: ingest files, train, build a typed store and serve lookups."""
    paths = [
        table_path(data_dir, name)
        for name in ("rating_lines", "movie_lines", "rec_requests")
    ]
    return jobs.answer_from_deliveries(spark, *paths, store=scratch_path(spark))


def als_train_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on all ratings, save the model and return the reloaded user and movie vectors."""
    return jobs.train_model(spark, table_path(data_dir, "ratings"), scratch_path(spark))


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's most recently rated movie from training and predict its rating."""
    return validation.holdout_predictions(_load_valid_ratings(spark, data_dir))


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout error for nine combinations of rank and regularisation."""
    return validation.search_parameters(_load_valid_ratings(spark, data_dir))


def als_unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on historical and incoming ratings, then recommend three unrated movies per user."""
    new_ratings = parse_rating_lines(load(spark, data_dir, "rating_lines"))
    ratings = _load_valid_ratings(spark, data_dir).unionByName(new_ratings)
    recs = fit_als(ratings).recommend(exclude=ratings)
    return recs.withColumn("score", col("score").cast("float"))


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start ALS from the saved movie vectors and return all weights after ten iterations."""
    model = continue_als(
        _load_valid_ratings(spark, data_dir), _vectors(spark, data_dir, "movie_vectors")
    )
    return factor_weights(model.members().drop("rating_count"))


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases to separate users' rating tendencies from movie quality."""
    return fit_biases(_load_valid_ratings(spark, data_dir))


def model_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's top three movies for every active user, with titles."""
    users = active_users(load(spark, data_dir, "ratings"))
    recs = _load_saved_model(spark, data_dir).recommend(users=users)
    with_titles = with_title(recs, load(spark, data_dir, "movies"))
    return with_titles.select("user_id", "rec_rank", "movie_id", "title", "score")


def model_top_three_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's top three movies per user, excluding those the user has rated."""
    return _load_saved_model(spark, data_dir).recommend(
        exclude=load(spark, data_dir, "ratings")
    )


def model_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate pairs with the saved model, skipping unknown users and movies."""
    pairs = listed_pairs(load(spark, data_dir, "candidate_lists"))
    return _load_saved_model(spark, data_dir).score(pairs)


def model_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten highest-scoring users among those who have not rated it."""
    return _load_saved_model(spark, data_dir).audiences(
        exclude=load(spark, data_dir, "ratings")
    )


def model_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours in the saved model's latent factor space."""
    return similar_movies(_vectors(spark, data_dir, "movie_vectors"))


def model_error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's coverage and error per category to decide whether to retrain."""
    movies = load(spark, data_dir, "movies")
    return _load_saved_model(spark, data_dir).errors_by_category(
        _load_valid_ratings(spark, data_dir), movies
    )


def model_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users missing from the saved model, solving their weights from its movie vectors."""
    sources = [
        table_path(data_dir, name)
        for name in ("ratings", "user_vectors", "movie_vectors")
    ]
    new_user_vectors = jobs.fold_in_new_users(
        spark, *sources, target=scratch_path(spark)
    )
    return factor_weights(new_user_vectors).select(
        "user_id", "factor_no", "weight", "rating_count"
    )


def corated_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten most similar movies, based on ratings from users who rated both."""
    return neighbours.find_similar_movies(
        neighbours.mean_votes(_load_valid_ratings(spark, data_dir))
    )


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unrated movies per user with item-based collaborative filtering."""
    mean_ratings = neighbours.mean_votes(_load_valid_ratings(spark, data_dir))
    return neighbours.recommend_from_neighbours(
        mean_ratings, neighbours.find_similar_movies(mean_ratings)
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their saved factor vectors."""
    return segment_users(_vectors(spark, data_dir, "user_vectors"))


def approx_model_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the saved model's top three per user by scoring only a subset of pairs."""
    return approximate.recommend_from_cells(_load_saved_model(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per user without comparing all pairs."""
    return approximate.similar_users(_vectors(spark, data_dir, "user_vectors"))


def _load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(load(spark, data_dir, "ratings"))


def _vectors(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return filter_valid_vectors(load(spark, data_dir, name))


def _load_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    user_vectors = load(spark, data_dir, "user_vectors")
    movie_vectors = load(spark, data_dir, "movie_vectors")
    return FactorModel.from_vectors(user_vectors, movie_vectors)
