"""Leaderboards of the most clicked movies. Ties are always broken by ascending movie id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    date_add,
    desc,
    explode,
    lead,
    pmod,
    try_divide,
    unix_micros,
    when,
)

from reeltide.functions.display import medal
from reeltide.functions.numbers import null_to_zero
from reeltide.functions.times import utc_date
from reeltide.operators.ranking import Order, with_row_number, top_k
from reeltide.operators.snapshots import latest_snapshot
from reeltide.sources.scratch import materialize

LEADERBOARD_SIZE = 10


def movie_totals(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum window counts per movie. Overlapping windows and snapshots count a click repeatedly."""
    return counts.groupBy(*within, "movie_id").agg(
        F.sum("click_count").alias("click_count")
    )


def leaderboard_order() -> Order:
    """Return the sort order shared by all leaderboards."""
    return [desc("click_count"), "movie_id"]


def leaderboard(totals: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top movies as (place, movie_id, click_count, medal)."""
    top_movies = top_k(totals, size, leaderboard_order())
    return top_movies.select(
        "place", "movie_id", "click_count", medal(col("place")).alias("medal")
    )


def window_leaderboards(counts: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top movies per window, with their share of the window's clicks."""
    counts = materialize(counts.drop("window_end"))
    totals = counts.groupBy("window_start").agg(
        F.sum("click_count").alias("window_clicks")
    )
    top_movies = top_k(counts, size, leaderboard_order(), within=["window_start"])
    share = (col("click_count") / col("window_clicks")).alias("click_share")
    return top_movies.join(totals, "window_start").select(
        "window_start", "place", "movie_id", "click_count", share
    )


def daily_leaderboards(clicks: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top movies per UTC day with their previous day's rank, even if beyond `size`."""
    daily_counts = clicks.groupBy(
        utc_date("click_time").alias("click_day"), "movie_id"
    ).agg(count("*").alias("click_count"))
    ranked = with_row_number(daily_counts, leaderboard_order(), within=["click_day"])
    previous_ranks = ranked.select(
        date_add("click_day", 1).alias("click_day"),
        "movie_id",
        col("place").cast("int").alias("previous_place"),
    )
    top_movies = ranked.filter(col("place") <= size).withColumn(
        "place", col("place").cast("int")
    )
    return top_movies.join(previous_ranks, ["click_day", "movie_id"], "left")


def compare_leaderboards(
    previous: DataFrame, current: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join two leaderboards on rank; `changed` flags rows where the movie or count differs."""
    join_keys = [*within, "place"]
    previous_entries = previous.select(
        *join_keys,
        col("movie_id").alias("previous_movie_id"),
        col("click_count").alias("previous_count"),
    )
    same_movie = col("movie_id").eqNullSafe(col("previous_movie_id"))
    same_count = col("click_count").eqNullSafe(col("previous_count"))
    joined = current.select(*join_keys, "movie_id", "click_count").join(
        previous_entries, join_keys, "full"
    )
    return joined.withColumn("changed", ~(same_movie & same_count))


def snapshot_leaderboard_changes(
    history: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compare each snapshot's leaderboard with that of the previous stored snapshot."""
    return _changes_by_batch(
        movie_totals(history.distinct(), within=["batch_id"]), size
    )


def cumulative_leaderboard_changes(
    history: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Like `snapshot_leaderboard_changes`, but rank by running totals up to each snapshot.

    `redraw` is true if any entry in that snapshot's leaderboard changed.
    """
    totals = materialize(movie_totals(history, within=["batch_id"]))
    movie_window = Window.partitionBy("movie_id").orderBy("batch_id")
    running_totals = totals.withColumns(
        {
            "click_count": F.sum("click_count").over(movie_window),
            "until": lead("batch_id").over(movie_window),
            "batches": totals.agg(collect_set("batch_id")).scalar(),
        }
    )
    # Forward-fill each movie's running total across the snapshots it is missing from.
    start, end = col("batch_id"), col("until")
    covered_batches = F.filter(
        "batches", lambda batch: (batch >= start) & (end.isNull() | (batch < end))
    )
    filled_totals = running_totals.select(
        explode(covered_batches).alias("batch_id"), "movie_id", "click_count"
    )
    redraw = bool_or("changed").over(Window.partitionBy("batch_id"))
    return _changes_by_batch(filled_totals, size).withColumn("redraw", redraw)


def _changes_by_batch(totals: DataFrame, size: int) -> DataFrame:
    top_movies = materialize(
        top_k(totals, size, leaderboard_order(), within=["batch_id"])
    )
    next_batches = top_movies.filter(col("place") == 1).select(
        "batch_id",
        lead("batch_id").over(Window.orderBy("batch_id")).alias("next_batch"),
    )
    previous = top_movies.join(next_batches.dropna(), "batch_id")
    previous = previous.withColumn("batch_id", col("next_batch"))
    return compare_leaderboards(previous, top_movies, within=["batch_id"])


def sum_non_overlapping_clicks(window_seconds: int) -> Column:
    """Sum a group's latest window counts without double-counting clicks.

    Windows starting at a multiple of their length are tumbling: they cover each instant once.
    """
    is_aligned = pmod(unix_micros("window_start"), window_seconds * 1_000_000) == 0
    return null_to_zero(F.sum(when(is_aligned, col("click_count")))).alias(
        "true_clicks"
    )


def true_click_ranking(history: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Rank all movies by actual clicks and by their overcounted totals across the full history."""
    latest_totals = (
        latest_snapshot(history)
        .groupBy("movie_id")
        .agg(
            sum_non_overlapping_clicks(window_seconds),
            F.sum("click_count").alias("snapshot_total"),
        )
    )
    movies = movie_totals(history).join(latest_totals, "movie_id", "left")
    movies = movies.select(
        "movie_id",
        null_to_zero("true_clicks").alias("true_clicks"),
        null_to_zero("snapshot_total").alias("snapshot_total"),
        col("click_count").alias("served_total"),
    )
    movies = with_row_number(
        movies, [desc("true_clicks"), "movie_id"], name="true_place"
    )
    movies = with_row_number(
        movies, [desc("served_total"), "movie_id"], name="served_place"
    )
    return movies.withColumn("inflation", try_divide("served_total", "true_clicks"))
