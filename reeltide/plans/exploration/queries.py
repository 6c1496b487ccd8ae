"""Queries for exploratory analysis of the ratings."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.jobs.explore import explore_ratings
from reeltide.jobs.inputs import InputFiles
from reeltide.models import graph
from reeltide.operators import estimates, exploration
from reeltide.operators.catalog import with_title
from reeltide.operators.clicks import parse_clicks
from reeltide.operators.ratings import active_users, valid_ratings
from reeltide.sources.datasets import exported_as_csv, load
from reeltide.sources.scratch import scratch_path


def rating_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return its overall, category, movie and user reports."""
    with exported_as_csv(spark, data_dir) as paths:
        return explore_ratings(
            spark, InputFiles(*paths, multi_line=True), scratch_path(spark)
        )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, rating count and mean rating per catalog category."""
    return exploration.category_stats(
        _load_valid_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def movie_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean, range and dispersion for every catalog movie."""
    return exploration.movie_rating_stats(
        _load_valid_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's rating volume, average rating and most rated category."""
    return exploration.user_profiles(
        _load_valid_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def rating_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with a valid rating, whom the next training run will cover."""
    return active_users(_load_valid_ratings(spark, data_dir))


def rating_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-movie matrix sparsity over the full catalog and over rated movies only."""
    return exploration.matrix_sparsity(
        _load_valid_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating distribution in half-star buckets, overall and per category."""
    return exploration.star_distribution(
        _load_valid_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def rating_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and active, new and retained users per month."""
    return exploration.monthly_activity(_load_valid_ratings(spark, data_dir))


def top_rated_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per category by damped mean rating, with one vote per user."""
    movies = load(spark, data_dir, "movies")
    return exploration.top_rated_by_category(
        _load_valid_ratings(spark, data_dir), movies
    )


def rating_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated ratings are among the most rated movies and most active users."""
    return exploration.long_tail(_load_valid_ratings(spark, data_dir))


def user_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's category affinity relative to all users and to their own mean."""
    return exploration.category_affinity(
        _load_valid_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def clicks_versus_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clicks with ratings per movie to find movies where the two diverge."""
    clicks = parse_clicks(load(spark, data_dir, "click_messages"))
    comparison = exploration.compare_clicks_and_ratings(
        clicks, _load_valid_ratings(spark, data_dir)
    )
    with_titles = with_title(comparison, load(spark, data_dir, "movies"))
    return with_titles.select("movie_id", "title", *comparison.drop("movie_id").columns)


def rating_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's 5-core, where every user and movie has at least five neighbours."""
    return graph.find_k_core(_load_valid_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-movie connected components; collaborative filtering cannot learn across them."""
    return graph.find_connected_components(_load_valid_ratings(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct raters per category."""
    return estimates.category_reach(
        _load_valid_ratings(spark, data_dir), load(spark, data_dir, "movies")
    )


def approx_rating_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating matrix's size and sparsity in a single scan."""
    return estimates.matrix_size(_load_valid_ratings(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating counts per user and movie, to size training and detect skew."""
    return estimates.activity_quantiles(_load_valid_ratings(spark, data_dir))


def _load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(load(spark, data_dir, "ratings"))
