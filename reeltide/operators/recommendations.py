"""Ranking and reshaping recommendations.

The schema is either nested, (user_id, recs), or flat, (user_id, rec_rank, movie_id, score).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    col,
    collect_list,
    element_at,
    explode,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from reeltide.functions.numbers import is_finite, null_to_zero, rounded_sort_key
from reeltide.operators.clicks import clicks_per_movie
from reeltide.operators.frames import union_by_name
from reeltide.operators.joins import join_salted
from reeltide.operators.leaderboards import leaderboard_order
from reeltide.operators.ranking import with_row_number, top_k
from reeltide.operators.ratings import PAIR_KEY
from reeltide.sources.scratch import materialize

LIST_SIZE = 3


def top_per_user(
    scored: DataFrame, k: int = LIST_SIZE, decimals: int | None = None
) -> DataFrame:
    """Return each user's top `k` rows by score, comparing to `decimals` places if given."""
    score = rounded_sort_key(col("score"), decimals)
    ranked = top_k(
        scored, k, [score.desc(), "movie_id"], within=["user_id"], name="rec_rank"
    )
    return ranked.select("user_id", "rec_rank", "movie_id", "score")


def sort_entries_by_score(recs: Column) -> Column:
    """Keep entries with a movie id and a finite score, sorted by descending score, then movie id."""
    valid_recs = F.filter(
        recs, lambda rec: rec["movie_id"].isNotNull() & is_finite(rec["score"])
    )

    def with_sort_key(rec: Column) -> Column:
        fields = [rec[name].alias(name) for name in ("movie_id", "score")]
        return struct((-rec["score"]).alias("key"), *fields)

    return sort_array(transform(valid_recs, with_sort_key))


def first_k_movies(entries: Column, k: int = LIST_SIZE) -> Column:
    """Return the first `k` distinct movie ids in a recommendation list."""
    return F.slice(array_distinct(entries["movie_id"]), 1, k)


def rank_lists(rec_lists: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """Return each user's top `k` movies with their highest scores as flat rows, with no shuffle."""
    entries = col("entries")
    ranked = rec_lists.select(
        "user_id", sort_entries_by_score(col("recs")).alias("entries")
    )
    ranked = ranked.select(
        "*", posexplode(first_k_movies(entries, k)).alias("index", "movie_id")
    )
    first_position = array_position(entries["movie_id"], col("movie_id")).cast("int")
    score = element_at(entries, first_position)["score"].alias("score")
    return ranked.select(
        "user_id", (col("index") + 1).alias("rec_rank"), "movie_id", score
    )


def flatten_lists(rec_lists: DataFrame) -> DataFrame:
    """Explode each list into one row per entry, with its original position as `entry_no`."""
    exploded = rec_lists.select("user_id", posexplode("recs").alias("index", "rec"))
    entry_no = (col("index") + 1).alias("entry_no")
    return exploded.select("user_id", entry_no, "rec.movie_id", "rec.score")


def listed_pairs(rec_lists: DataFrame) -> DataFrame:
    """Return a (user_id, movie_id) row for each distinct movie in a user's list."""
    movie_ids = array_distinct(array_compact(col("recs.movie_id")))
    return rec_lists.select("user_id", explode(movie_ids).alias("movie_id"))


def nest_recommendations(recs: DataFrame) -> DataFrame:
    """Nest flat recommendations into (user_id, rec_count, recs) in rank order, keeping any titles."""
    fields = [
        name
        for name in ("rec_rank", "movie_id", "title", "score")
        if name in recs.columns
    ]
    entries = sort_array(collect_list(struct(*fields)))
    nested = recs.groupBy("user_id").agg(entries.alias("recs"))
    return nested.select("user_id", size("recs").alias("rec_count"), "recs")


def fill_with_trending(
    rec_lists: DataFrame, ratings: DataFrame, clicks: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Pad each user's top recommendations to `k` with the most clicked movies they have not rated.

    To avoid a cross join of users and trending movies, each user's recommended and rated movies are
    mapped to excluded trending ranks, and fallbacks come from the first gaps between those ranks.
    """
    personalised = materialize(rank_lists(rec_lists, k).drop("score"))
    trending = with_row_number(clicks_per_movie(clicks), leaderboard_order())
    trending = materialize(trending.select("movie_id", "place"))
    user_movies = union_by_name(
        ratings.select(PAIR_KEY), rec_lists.select("user_id"), personalised
    )
    user_movies = join_salted(
        user_movies.filter(col("user_id").isNotNull()), trending, "movie_id", "left"
    )
    # Rank 0 is a sentinel that starts the gap before a user's first excluded rank.
    ranks = explode(array_compact(array(lit(0), "place"))).alias("place")
    excluded_ranks = (
        user_movies.select("user_id", "rec_rank", ranks)
        .groupBy("user_id", "place")
        .agg(F.max("rec_rank").alias("rec_rank"))
    )
    fallbacks = (
        _first_available_ranks(excluded_ranks, k).join(trending, "place").drop("place")
    )
    return union_by_name(
        personalised.withColumn("source", lit("personal")),
        fallbacks.withColumn("source", lit("trending")),
    )


def _first_available_ranks(excluded_ranks: DataFrame, k: int) -> DataFrame:
    """Return the available trending ranks that fill each list, as (user_id, rec_rank, place)."""
    user_window = Window.partitionBy("user_id").orderBy("place")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = col("place")
    filled_count = col("filled")
    personalised_count = null_to_zero(F.max("rec_rank").over(unbounded_window))
    available_before = rank + 1 - row_number().over(user_window)
    gaps = excluded_ranks.withColumns(
        {
            "filled": personalised_count + available_before,
            "gap": lead(rank).over(user_window) - rank - 1,
        }
    ).withColumn("wanted", least("gap", k - filled_count))
    gap_offsets = gaps.filter(col("wanted") > 0).withColumn(
        "step", explode(sequence(lit(1), "wanted"))
    )
    return gap_offsets.select(
        "user_id",
        (filled_count + col("step")).cast("int").alias("rec_rank"),
        (rank + col("step")).alias("place"),
    )
