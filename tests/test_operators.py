"""Unit tests for operators, using inputs small enough to verify by hand."""

import random

from pyspark.sql.functions import desc

from reeltide import schemas
from reeltide.operators import exploration, leaderboards, ranking, store, trending
from reeltide.operators.catalog import with_title
from reeltide.operators.recommendations import (
    fill_with_trending,
    rank_lists,
    top_per_user,
)
from reeltide.operators.spells import bucket_clicks, sessionize_clicks
from tests.builders import (
    timestamp_at,
    make_df,
    collect_rows,
    collect_sorted_rows,
    settings,
)
from tests.odd_tables import SECONDS_PER_DAY, SECONDS_TO_MIDNIGHT

CLICKS_SCHEMA = "movie_id bigint, click_time timestamp"


def make_clicks_df(spark, offsets_by_movie):
    rows = [
        (movie_id, timestamp_at(seconds))
        for movie_id in offsets_by_movie
        for seconds in offsets_by_movie[movie_id]
    ]
    return make_df(spark, CLICKS_SCHEMA, rows)


def test_click_is_counted_in_two_half_open_sliding_windows(spark):
    counts_df = trending.window_counts(make_clicks_df(spark, {9: [0, 4.999], 8: [5]}))
    assert collect_rows(trending.sort_by_click_count(counts_df)) == [
        (timestamp_at(-5), timestamp_at(5), 9, 2),
        (timestamp_at(0), timestamp_at(10), 9, 2),
        (timestamp_at(0), timestamp_at(10), 8, 1),
        (timestamp_at(5), timestamp_at(15), 8, 1),
    ]


def test_leaderboard_sums_window_counts_and_breaks_ties_by_id(spark):
    counts_df = trending.window_counts(
        make_clicks_df(spark, {4: [1], 3: [2], 2: [3], 9: [1, 60], 5: [0]})
    )
    assert collect_sorted_rows(
        leaderboards.leaderboard(leaderboards.movie_totals(counts_df), size=4)
    ) == [
        (1, 9, 4, "gold"),
        (2, 2, 2, "silver"),
        (3, 3, 2, "bronze"),
        (4, 4, 2, None),
    ]


def test_sessions_span_bucket_and_day_boundaries(spark):
    continuous_offsets = range(
        SECONDS_TO_MIDNIGHT - 30, SECONDS_TO_MIDNIGHT + SECONDS_PER_DAY + 31, 10
    )
    offsets_with_gap = [0, 10, 20, 30, 40, 50.000001, 55, 56, 57]
    sessions_df = sessionize_clicks(
        bucket_clicks(
            make_clicks_df(spark, {1: continuous_offsets, 2: offsets_with_gap})
        )
    )
    assert collect_sorted_rows(sessions_df) == [
        (
            1,
            timestamp_at(continuous_offsets[0]),
            timestamp_at(continuous_offsets[-1]),
            len(continuous_offsets),
        ),
        (2, timestamp_at(0), timestamp_at(40), 5),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaab"), rng.randint(0, 5), key) for key in range(500)]
    df = make_df(spark, "kind string, score int, key int", rows)
    order_by = [desc("score"), "key"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        global_ranks = collect_sorted_rows(
            ranking.with_row_number(df, order_by), "place", "key"
        )
        group_ranks = collect_sorted_rows(
            ranking.with_row_number(df, order_by, ["kind"]), "kind", "place", "key"
        )
    rows.sort(key=lambda row: -row[1])
    assert global_ranks == [(rank, row[2]) for rank, row in enumerate(rows, 1)]
    assert group_ranks == [
        (kind, rank, row[2])
        for kind in "ab"
        for rank, row in enumerate([row for row in rows if row[0] == kind], 1)
    ]


def test_scores_tie_when_equal_after_rounding(spark):
    rows = [(1, 2, 0.1 + 0.2), (1, 1, 0.3), (1, 3, 0.2)]
    scores_df = make_df(spark, "user_id int, movie_id int, score double", rows)
    assert collect_sorted_rows(top_per_user(scores_df, 2), "rec_rank", "movie_id") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(
        top_per_user(scores_df, 2, decimals=9), "rec_rank", "movie_id"
    ) == [(1, 1), (2, 2)]


def test_sparsity_is_computed_for_catalog_and_rated_movies(spark):
    rated_pairs = [(1, 1), (1, 1), (1, 2), (2, 9)]
    ratings_df = make_df(
        spark, schemas.RATINGS, [(*pair, 3.0, None) for pair in rated_pairs]
    )
    movies_df = make_df(
        spark,
        schemas.MOVIES,
        [(movie_id, None, None) for movie_id in (1, 1, 2, 3, 4, None)],
    )
    assert collect_sorted_rows(exploration.matrix_sparsity(ratings_df, movies_df)) == [
        ("catalog", 2, 4, 2, 0.75),
        ("rated", 2, 3, 3, 0.5),
    ]


def test_trending_fallback_excludes_rated_movies_for_any_history_length(spark):
    clicks_df = make_clicks_df(
        spark, {movie_id: range(60 - movie_id) for movie_id in range(1, 51)}
    )
    rated_pairs = [(1, movie_id) for movie_id in range(1, 50) if movie_id != 20] + [
        (2, 2),
        (3, None),
    ]
    ratings_df = make_df(
        spark, schemas.RATINGS, [(*pair, None, None) for pair in rated_pairs]
    )
    candidates_df = make_df(spark, schemas.CANDIDATE_LISTS, [(2, [(3, 1.0)])])
    filled_df = fill_with_trending(candidates_df, ratings_df, clicks_df)
    assert collect_sorted_rows(filled_df, "user_id", "rec_rank", "movie_id") == [
        *[(1, 1, 20), (1, 2, 50)],
        *[(2, 1, 3), (2, 2, 1), (2, 3, 4)],
        *[(3, 1, 1), (3, 2, 2), (3, 3, 3)],
    ]


def test_pack_round_trip_drops_only_titles_with_delimiters(spark):
    candidates_df = make_df(
        spark, schemas.CANDIDATE_LISTS, [(5, [(3, 1.5), (2, 3.25), (1, 4.0)])]
    )
    movies_df = make_df(
        spark, schemas.MOVIES, [(1, "灯塔", None), (2, "Harbor: Dawn", None)]
    )
    packed_df = store.pack_recommendations(
        with_title(rank_lists(candidates_df), movies_df)
    )
    assert collect_sorted_rows(packed_df) == [
        ("5", "1:灯塔:4.0|2:Harbor: Dawn:3.25|3::1.5")
    ]
    assert collect_sorted_rows(store.unpack_store(packed_df)) == [
        ("5", 1, 1, 1, "灯塔", 4.0),
        ("5", 3, 2, 3, None, 1.5),
    ]
    assert collect_sorted_rows(store.unreadable_entries(packed_df)) == [
        ("5", 2, "2:Harbor: Dawn:3.25")
    ]
    repaired_df = store.repair_titles(packed_df, movies_df).filter("recovered")
    assert collect_sorted_rows(repaired_df, "stored_title", "retitled") == [
        ("Harbor: Dawn", False)
    ]
