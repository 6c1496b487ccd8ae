"""Tests for operators on a small dataset with hand-calculated expected results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from reeltide import schemas
from reeltide.operators import (
    evaluation,
    exploration,
    leaderboards,
    quality,
    store,
    trending,
)
from reeltide.operators.catalog import join_all_titles
from reeltide.operators.ratings import active_users
from reeltide.operators.recommendations import flatten_lists
from reeltide.operators.snapshots import audit_history, compact_history
from tests.builders import timestamp_at, make_df, collect_sorted_rows

CLICKS_SCHEMA = "movie_id bigint, click_time timestamp"
HOUR, DAY = 3600, 86_400
GENRES = {
    "Sci-Fi": [101, 102, 105, 106],
    "Drama": [103, 107],
    "Romance": [104],
    "Comedy": [108],
}
USER_RATINGS = {
    1: {101: 5, 102: 4, 106: 4.5},
    2: {101: 4.5, 105: 5, 106: 4},
    3: {102: 3.5, 103: 5, 104: 4.5},
    4: {101: 4, 105: 4.5},
    100: {101: 5, 102: 3, 105: 4.5},
}
CLICK_SECONDS = {101: [1, 2, 6, 9], 102: [3, 8], 105: [5, 7]}


def assert_rows(df, expected):
    def round_floats(rows):
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    assert round_floats(collect_sorted_rows(df)) == round_floats(expected)


def make_clicks_df(spark, seconds_by_movie):
    return make_df(
        spark,
        CLICKS_SCHEMA,
        [
            (movie_id, timestamp_at(s))
            for movie_id in seconds_by_movie
            for s in seconds_by_movie[movie_id]
        ],
    )


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (user_id, *movie_rating, 1_670_220_349)
        for user_id in USER_RATINGS
        for movie_rating in USER_RATINGS[user_id].items()
    ]
    return make_df(spark, schemas.RATINGS, rows)


@pytest.fixture(scope="module")
def movies(spark):
    rows = [
        (movie_id, f"Film {movie_id}", genre)
        for genre in GENRES
        for movie_id in GENRES[genre]
    ]
    return make_df(spark, schemas.MOVIES, rows)


@pytest.fixture(scope="module")
def clicks(spark):
    return make_clicks_df(spark, CLICK_SECONDS)


@pytest.fixture(scope="module")
def history(clicks):
    """Return cumulative snapshots for two batches that each ingest the full set of clicks."""
    first_df = trending.window_counts(clicks)
    second_df = trending.window_counts(clicks.union(clicks))
    return first_df.withColumn("batch_id", lit(0)).union(
        second_df.withColumn("batch_id", lit(1))
    )


@pytest.fixture(scope="module")
def recs(spark):
    rows = [(1, 1, 105), (1, 2, 101), (1, 3, 999), (3, 1, 105), (9, 1, 107)]
    return make_df(spark, "user_id bigint, rec_rank int, movie_id bigint", rows)


def test_window_counts_and_leaderboard(clicks):
    counts_df = trending.window_counts(clicks)
    assert collect_sorted_rows(
        counts_df, "window_start", "movie_id", "click_count"
    ) == [
        *[(timestamp_at(-5), 101, 2), (timestamp_at(-5), 102, 1)],
        *[
            (timestamp_at(0), 101, 4),
            (timestamp_at(0), 102, 2),
            (timestamp_at(0), 105, 2),
        ],
        *[
            (timestamp_at(5), 101, 2),
            (timestamp_at(5), 102, 1),
            (timestamp_at(5), 105, 2),
        ],
    ]
    leaderboard_df = leaderboards.leaderboard(leaderboards.movie_totals(counts_df))
    assert_rows(
        leaderboard_df,
        [(1, 101, 8, "gold"), (2, 102, 4, "silver"), (3, 105, 4, "bronze")],
    )


@pytest.mark.parametrize("slide", ["3 seconds", "5 seconds", "10 seconds"])
def test_window_totals_match_summed_window_counts(clicks, slide):
    expected_df = leaderboards.movie_totals(trending.window_counts(clicks, slide=slide))
    assert collect_sorted_rows(
        trending.window_totals(clicks, slide=slide)
    ) == collect_sorted_rows(expected_df)


def test_true_click_ranking_and_compaction_correct_overcounting(history):
    assert_rows(
        leaderboards.true_click_ranking(history),
        [(101, 8, 16, 24, 1, 1, 3), (102, 4, 8, 12, 2, 2, 3), (105, 4, 8, 12, 3, 3, 3)],
    )
    assert_rows(
        compact_history(history).filter("movie_id = 105"),
        [
            (timestamp_at(0), 105, timestamp_at(10), 4, 0, 1, 2),
            (timestamp_at(5), 105, timestamp_at(15), 4, 0, 1, 2),
        ],
    )


def test_snapshot_and_cumulative_leaderboard_changes(spark):
    counts = [(0, 7, 5), (0, 8, 3), (2, 7, 5), (2, 8, 4), (3, 8, 4)]
    history_df = make_df(
        spark,
        schemas.RANKING_HISTORY,
        [
            (batch_id, timestamp_at(0), timestamp_at(10), *values)
            for batch_id, *values in counts
        ],
    )
    columns = "batch_id", "place", "movie_id", "click_count", "changed"
    assert collect_sorted_rows(
        leaderboards.snapshot_leaderboard_changes(history_df), *columns
    ) == [
        *[(0, 1, 7, 5, True), (0, 2, 8, 3, True)],
        *[(2, 1, 7, 5, False), (2, 2, 8, 4, True)],
        *[(3, 1, 8, 4, True), (3, 2, None, None, True)],
    ]
    assert collect_sorted_rows(
        leaderboards.cumulative_leaderboard_changes(history_df), *columns
    ) == [
        *[(0, 1, 7, 5, True), (0, 2, 8, 3, True)],
        *[(2, 1, 7, 10, True), (2, 2, 8, 7, True)],
        *[(3, 1, 8, 11, True), (3, 2, 7, 10, True)],
    ]


def test_audit_detects_missing_partial_and_duplicate_writes(spark):
    counts = [(0, 7, 5), (0, 8, 3), (3, 8, 4), (3, 8, 4), (4, 7, 9), (4, 8, 2)]
    history_df = make_df(
        spark,
        schemas.RANKING_HISTORY,
        [
            (batch_id, timestamp_at(0), timestamp_at(10), *values)
            for batch_id, *values in counts
        ],
    )
    assert_rows(
        audit_history(history_df),
        [(0, 2, 0, 0, 2, 0, 0, 0), (3, 2, 1, 2, 0, 1, 1, 0), (4, 2, 0, 0, 1, 0, 0, 1)],
    )


def test_daily_leaderboards_and_totals(spark, clicks):
    next_day_clicks_df = make_clicks_df(spark, {105: [DAY] * 3})
    first_day = date(2025, 3, 12)
    second_day = date(2025, 3, 13)
    leaderboards_df = leaderboards.daily_leaderboards(
        clicks.union(next_day_clicks_df), size=1
    )
    assert_rows(
        leaderboards_df, [(first_day, 101, 4, 1, None), (second_day, 105, 3, 1, 3)]
    )
    totals_df = trending.daily_totals(clicks, next_day_clicks_df).filter(
        "movie_id = 105"
    )
    assert_rows(totals_df, [(105, first_day, 2, 0, 2), (105, second_day, 0, 3, 5)])


def test_surge_requires_five_times_trailing_24_hour_mean(spark):
    current_hour_clicks = [0] * 10
    seconds_by_movie = {
        1: [-HOUR] * 48 + current_hour_clicks,
        2: [-HOUR] * 49 + current_hour_clicks,
        3: [-25 * HOUR] * 49 + current_hour_clicks,
        4: current_hour_clicks[1:],
    }
    surges_df = trending.detect_surges(make_clicks_df(spark, seconds_by_movie)).filter(
        col("hour_start") == timestamp_at(0)
    )
    assert_rows(surges_df.drop("hour_start"), [(1, 10, 48, 5), (3, 10, 0, None)])


def test_offset_runs_and_lateness(spark):
    partition_offsets = [(0, 1), (0, 2), (0, 2), (0, 6), (1, 7)]
    messages_df = make_df(
        spark,
        schemas.MESSAGES,
        [
            (*partition_offset, timestamp_at(0), b"")
            for partition_offset in partition_offsets
        ],
    )
    assert_rows(
        quality.offset_runs(messages_df),
        [(0, 1, 2, 1, 0), (0, 6, 6, 0, 3), (1, 7, 7, 0, 0)],
    )
    delayed_clicks_df = make_clicks_df(spark, {1: [2, -1, -5, -6, -60]}).withColumn(
        "arrived_at", lit(timestamp_at(0))
    )
    assert_rows(
        quality.lateness_profile(delayed_clicks_df),
        [(timestamp_at(0), 5, 1, 2, 5, 60, 60)],
    )


def test_input_row_counts_and_data_quality_issues(spark, ratings, movies):
    assert_rows(quality.row_counts({"m": movies, "r": ratings}), [("m", 8), ("r", 14)])
    assert_rows(active_users(ratings), [(user_id,) for user_id in USER_RATINGS])
    ratings = ratings.union(
        make_df(spark, schemas.RATINGS, [(1, 101, 9, None), (None, 999, 3, 1)])
    )
    movies = movies.union(
        make_df(spark, schemas.MOVIES, [(107, "", None), (None, "Lost", None)])
    )
    issue_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(quality.count_quality_issues(ratings, movies))
    }
    expected_rating_issues = dict(
        all_rows=16, null_id=1, bad_rating=1, null_time=1, repeated_pair=1
    )
    expected_movie_issues = dict(
        all_rows=10, null_id=1, repeated_id=1, no_title=1, no_category=2, unrated=3
    )
    assert {
        name: issue_counts["ratings", name] for name in expected_rating_issues
    } == expected_rating_issues
    assert {
        name: issue_counts["movies", name] for name in expected_movie_issues
    } == expected_movie_issues
    assert issue_counts["ratings", "unlisted_movie"] == 1


def test_category_movie_and_user_stats(ratings, movies):
    assert_rows(
        exploration.category_stats(ratings, movies).drop("rated_movies"),
        [("Comedy", 1, 0, None), ("Drama", 2, 1, 5), ("Romance", 1, 1, 4.5)]
        + [("Sci-Fi", 4, 12, 51.5 / 12)],
    )
    movie_stats_df = exploration.movie_rating_stats(ratings, movies)
    assert_rows(
        movie_stats_df.select("movie_id", "rating_count", "mean_rating"),
        [(101, 4, 4.625), (102, 3, 3.5), (103, 1, 5), (104, 1, 4.5), (105, 3, 14 / 3)]
        + [(106, 2, 4.25), (107, 0, None), (108, 0, None)],
    )
    assert_rows(
        exploration.user_profiles(ratings, movies).drop("movie_count"),
        [
            (1, 3, 4.5, 4, 5, "Sci-Fi"),
            (2, 3, 4.5, 4, 5, "Sci-Fi"),
            (3, 3, 13 / 3, 3.5, 5, "Drama"),
            (4, 2, 4.25, 4, 4.5, "Sci-Fi"),
            (100, 3, 12.5 / 3, 3, 5, "Sci-Fi"),
        ],
    )


def test_rating_matrix_sparsity_and_distributions(ratings, movies):
    sparsity_df = exploration.matrix_sparsity(ratings, movies)
    assert_rows(
        sparsity_df, [("catalog", 5, 8, 14, 0.65), ("rated", 5, 6, 14, 16 / 30)]
    )
    user_long_tail_df = exploration.long_tail(ratings).filter("side = 'user'")
    assert_rows(
        user_long_tail_df, [("user", 2, 1, 1, 1), ("user", 3, 4, 4 / 5, 12 / 14)]
    )
    distribution_df = exploration.star_distribution(ratings, movies).filter("overall")
    expected_counts = {3: 1, 3.5: 1, 4: 3, 4.5: 5, 5: 4}
    assert_rows(
        distribution_df,
        [
            (True, None, rating, count, count / 14)
            for rating, count in expected_counts.items()
        ],
    )


def test_monthly_activity(spark):
    rows = [
        (1, 7, 2, 1),
        (1, 7, 4, 40 * DAY),
        (2, 7, 5, 41 * DAY),
        (2, 7, 1, 100 * DAY),
    ]
    assert_rows(
        exploration.monthly_activity(make_df(spark, schemas.RATINGS, rows)),
        [
            (date(1970, 1, 1), 1, 2, 1, 1, 0),
            (date(1970, 2, 1), 2, 4.5, 2, 1, 1),
            (date(1970, 4, 1), 1, 1, 1, 0, 0),
        ],
    )


def test_top_rated_movies_category_affinity_and_popularity_ranks(
    ratings, movies, clicks
):
    top_rated_df = exploration.top_rated_by_category(
        ratings, movies, size=1, prior_votes=14
    )
    assert_rows(
        top_rated_df.select("category", "movie_id", "damped_mean"),
        [
            ("Drama", 103, 66 / 15),
            ("Romance", 104, 65.5 / 15),
            ("Sci-Fi", 101, 79.5 / 18),
        ],
    )
    assert_rows(
        exploration.category_affinity(ratings, movies)
        .filter("user_id = 3")
        .drop("user_id"),
        [
            ("Drama", 1, 5, 1 / 3, 14 / 3, 2 / 3),
            ("Romance", 1, 4.5, 1 / 3, 14 / 3, 1 / 6),
            ("Sci-Fi", 1, 3.5, 1 / 3, 14 / 36, -5 / 6),
        ],
    )
    ranks_df = exploration.compare_clicks_and_ratings(clicks, ratings)
    assert_rows(
        ranks_df.select("movie_id", "click_place", "rating_place"),
        [(101, 1, 1), (102, 2, 2), (103, 4, 5), (104, 4, 5), (105, 2, 2), (106, 4, 4)],
    )


def test_recommendation_evaluation_metrics(recs, ratings, movies):
    assert_rows(
        evaluation.run_summary(recs, ratings, movies), [(5, 3, 4, 1, 1, 5, 3, 3 / 8)]
    )
    exposure_df = evaluation.exposure(recs, ratings).filter("movie_id = 105")
    assert_rows(exposure_df, [(105, 2, 2, 3, 2 / 5, 3 / 14, 28 / 15)])
    rank_2_discount = 1 / math.log2(3)
    assert_rows(
        evaluation.ranking_quality(recs, ratings),
        [
            (1, 3, 1, 1 / 3, 1 / 3, rank_2_discount / (1.5 + rank_2_discount)),
            (3, 2, 0, 0, 0, 0),
        ],
    )


def test_list_flattening_title_join_and_row_key_order(spark, ratings):
    candidates_df = make_df(
        spark, schemas.CANDIDATE_LISTS, [(1, [(8, 1.0), (7, 2.0)]), (2, []), (3, None)]
    )
    duplicate_movies_df = make_df(
        spark, schemas.MOVIES, [(7, "A", None), (7, "B", None)]
    )
    joined_df = join_all_titles(flatten_lists(candidates_df), duplicate_movies_df)
    assert_rows(joined_df, [(1, 1, 8, 1, None), (1, 2, 7, 2, "A"), (1, 2, 7, 2, "B")])
    row_keys_df = store.list_users(
        active_users(ratings).select(store.row_key(col("user_id")))
    )
    assert_rows(
        row_keys_df.select("place", "row_key"),
        enumerate(["1", "100", "2", "3", "4"], 1),
    )
