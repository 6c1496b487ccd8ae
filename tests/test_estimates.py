import numpy as np
import pytest

from reeltide.operators.estimates import matrix_size
from reeltide.operators.ratings import valid_ratings
from reeltide.plans.registry import QUERIES
from reeltide.sources.datasets import load
from tests.brute_force import select
from tests.builders import collect_sorted_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_category_reach_is_within_tolerance(spark, data_dir):
    exact_rows = select(
        """
        WITH dated AS (
            SELECT *, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month_start,
                min(month_start) OVER (PARTITION BY category, user_id) AS debut
            FROM $valid_ratings LEFT JOIN $catalog USING (movie_id)
            WHERE rated_at BETWEEN 1 AND 4102444799
        )
        SELECT category, month_start, count(*), count(DISTINCT user_id),
            sum(count(DISTINCT user_id) FILTER (debut = month_start))
                OVER (PARTITION BY category ORDER BY month_start)::BIGINT
        FROM dated GROUP BY category, month_start ORDER BY category NULLS FIRST, month_start
        """,
        data_dir,
    )
    approx_rows = collect_sorted_rows(QUERIES["approx_category_reach"](spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_matrix_size_is_within_tolerance_and_ignores_duplicates(spark, data_dir):
    count_exprs = "count(DISTINCT user_id), count(DISTINCT movie_id), count(DISTINCT (user_id, movie_id))"
    [(expected_count, *exact)] = select(
        f"SELECT count(*), {count_exprs} FROM $valid_ratings", data_dir
    )
    [(row_count, *estimates)] = collect_sorted_rows(
        QUERIES["approx_rating_sparsity"](spark, data_dir)
    )
    num_users, num_movies, num_pairs, sparsity = estimates
    assert row_count == expected_count and [
        num_users,
        num_movies,
        num_pairs,
    ] == pytest.approx(exact, rel=0.03, abs=2)
    assert sparsity == pytest.approx(1 - num_pairs / (num_users * num_movies))
    ratings_df = valid_ratings(load(spark, data_dir, "ratings"))
    assert collect_sorted_rows(
        matrix_size(ratings_df.union(ratings_df).repartition(5))
    ) == [(2 * expected_count, *estimates)]


def test_activity_quantiles_are_within_tolerance(spark, data_dir):
    rows = collect_sorted_rows(QUERIES["approx_activity_quantiles"](spark, data_dir))
    assert [row[:2] for row in rows] == [
        (entity_type, pct)
        for entity_type in ("movie", "user")
        for pct in (25, 50, 75, 90, 99)
    ]
    for entity_type, pct, value, num_entities in rows:
        counts_sql = f"SELECT count(*) FROM $valid_ratings GROUP BY {entity_type}_id"
        counts = np.array(select(counts_sql, data_dir))
        assert num_entities == len(counts) and value in counts
        assert (counts < value).sum() <= (pct + 0.5) / 100 * num_entities + 1
        assert (counts <= value).sum() >= (pct - 0.5) / 100 * num_entities - 1
