"""Validation, aggregation and merging of ratings: (user_id, movie_id, rating, rated_at)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    struct,
    timestamp_seconds,
    trunc,
    when,
)

from reeltide.functions.times import utc_date
from reeltide.operators.frames import repartition_by_row_count, union_by_name

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
PAIR_KEY = ["user_id", "movie_id"]
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
# The end of 2099 in epoch seconds; larger timestamps are usually in milliseconds.
MAX_EPOCH_SECONDS = 4_102_444_799
# Running sums use decimals so that retracting a rating leaves no rounding error.
EXACT_SUM_TYPE = "decimal(38, 18)"


def is_valid_rating(rating: Column) -> Column:
    """Check whether a rating is within the valid range. Null and NaN evaluate to false."""
    return rating.isNotNull() & rating.between(LOWEST_RATING, HIGHEST_RATING)


def has_ids() -> Column:
    """Check that both `user_id` and `movie_id` are non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with both ids and a valid rating, without deduplicating."""
    return ratings.filter(has_ids() & is_valid_rating(col("rating")))


def active_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids in the ratings."""
    return ratings.select("user_id").filter(col("user_id").isNotNull()).distinct()


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user_id, movie_id) pairs, excluding null ids."""
    return ratings.filter(has_ids()).select(PAIR_KEY).distinct()


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings into counts and sums per non-empty cell of the user-movie matrix.

    The result has one row per user-movie pair, even if the user rated the movie several times.
    """
    return (
        repartition_by_row_count(ratings, *PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
            F.sum(col("rating") * col("rating")).alias("square_sum"),
            F.max("rated_at").alias("rated_at"),
        )
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie.

    Null timestamps sort as oldest, and ties go to the higher rating.
    """
    latest = F.max(struct("rated_at", "rating")).alias("newest")
    return (
        ratings.groupBy(PAIR_KEY)
        .agg(latest)
        .select(*PAIR_KEY, "newest.rating", "newest.rated_at")
    )


def with_month(ratings: DataFrame) -> DataFrame:
    """Keep ratings with a valid timestamp and add `month_start`, the first day of the UTC month."""
    in_range = ratings.filter(col("rated_at").between(1, MAX_EPOCH_SECONDS))
    return in_range.withColumn(
        "month_start", trunc(utc_date(timestamp_seconds("rated_at")), "mm")
    )


def merge_ratings(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the latest valid rating per user and movie, with its `source` and count of `versions`.

    Timestamp ties go to `updates`, then to the higher rating, so the merge is idempotent.
    """
    versions = union_by_name(
        history.select(*RATING_COLUMNS, lit(False).alias("delivered")),
        updates.select(*RATING_COLUMNS, lit(True).alias("delivered")),
    )
    latest = F.max(struct("rated_at", "delivered", "rating")).alias("winner")
    merged = (
        valid_ratings(versions)
        .groupBy(PAIR_KEY)
        .agg(latest, count("*").alias("versions"))
    )
    source = (
        when(col("winner.delivered"), "delivery").otherwise("history").alias("source")
    )
    return merged.select(
        *PAIR_KEY, "winner.rating", "winner.rated_at", source, "versions"
    )


def apply_vote_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Incrementally update each movie's (rater_count, rating_sum, mean_rating).

    Each change retracts its `old_rating` and adds its `rating`.
    """

    def build_deltas(rating_col: str, sign: int) -> DataFrame:
        delta = (col(rating_col) * sign).cast(EXACT_SUM_TYPE).alias("rating_sum")
        votes = changes.filter(col(rating_col).isNotNull())
        return votes.select("movie_id", lit(sign).alias("rater_count"), delta)

    rater_count = F.sum("rater_count")
    rating_sum = F.sum("rating_sum")
    by_movie = union_by_name(
        totals, build_deltas("old_rating", -1), build_deltas("rating", 1)
    ).groupBy("movie_id")
    return by_movie.agg(
        rater_count.alias("rater_count"),
        rating_sum.alias("rating_sum"),
        (rating_sum.cast("double") / rater_count).alias("mean_rating"),
    )
