"""Tests for exact and approximate similarity search, using small tiles to cover tile boundaries."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reeltide import schemas
from reeltide.models.approximate import recommend_from_cells, similar_users
from reeltide.models.factors import FactorModel
from reeltide.models.matching import find_top_k_matches
from reeltide.models.neighbours import (
    find_similar_movies,
    partition_basket_pairs,
    mean_votes,
)
from reeltide.models.segments import segment_users
from reeltide.operators.ratings import valid_ratings
from reeltide.plans.registry import QUERIES
from reeltide.plans.statements import get_query_sql
from reeltide.sources.datasets import load
from reeltide.sources.scratch import ScratchDir
from tests import brute_force
from tests.builders import make_df, collect_rows, collect_sorted_rows, settings
from tests.comparison import assert_same_table, run_duckdb_query


def random_vectors(count, seed):
    vectors = (
        np.random.default_rng(seed)
        .normal(0.2, 0.5, (count, 10))
        .astype("f4")
        .astype("f8")
    )
    return dict(enumerate(vectors, start=-3))


def make_vectors_df(spark, vectors, schema=schemas.USER_VECTORS):
    return make_df(
        spark, schema, [(key, vector.tolist()) for key, vector in vectors.items()]
    )


@pytest.mark.parametrize("tile_side", [7, 1000])
def test_top_k_matches_equal_brute_force(spark, tile_side):
    query_vectors = random_vectors(30, seed=1)
    candidate_vectors = random_vectors(45, seed=2)
    query_vectors[0] = np.zeros(10)
    candidate_vectors.update(dict.fromkeys(range(5, 42, 4), 2 * candidate_vectors[5]))
    excluded_pairs = {(1, key) for key in candidate_vectors} | {
        (2, key) for key in candidate_vectors if key
    }
    excluded_pairs |= {(3, 5), (4, 999), (999, 4)}
    matches_df = find_top_k_matches(
        make_vectors_df(spark, query_vectors),
        make_vectors_df(spark, candidate_vectors),
        4,
        barred=make_df(spark, "a bigint, b bigint", excluded_pairs),
        skip_self=True,
        tile_side=tile_side,
    )
    excluded_pairs |= {(key, key) for key in query_vectors}
    expected = brute_force.best_matches(
        query_vectors, candidate_vectors, 4, excluded_pairs
    )
    brute_force.assert_close(collect_sorted_rows(matches_df), expected)


def test_corated_movies_across_tiles_shards_and_batches(spark, odd_dir):
    mean_ratings_df = mean_votes(valid_ratings(load(spark, odd_dir, "ratings")))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = find_similar_movies(
            mean_ratings_df, tile_side=9, task_work=10_000
        ).toArrow()
    expected = run_duckdb_query(
        get_query_sql(QUERIES["corated_similar_movies"]), odd_dir
    )
    assert_same_table(actual, expected)


def test_skewed_tile_is_split_across_partitions(spark):
    user_id = col("id")
    num_blocks = 60_000 // 2048 + 1
    block_id = when(user_id % 3 == 0, 0).otherwise(pmod(xxhash64(user_id), num_blocks))
    baskets_df = spark.range(90_000).select(
        user_id, block_id, array(struct(lit(0), lit(1.0)))
    )
    with ScratchDir(spark) as scratch:
        pairs_df = partition_basket_pairs(
            baskets_df.toDF("user_id", "block", "basket"), num_blocks, scratch, 200_000
        )
        assignments_pdf = pairs_df.select(
            "tile", spark_partition_id().alias("partition")
        ).toPandas()
    partition_sizes = assignments_pdf["partition"].value_counts()
    assert (
        partition_sizes.sum() == 90_000
        and partition_sizes.max() < 1.2 * partition_sizes.median()
    )
    assert (
        assignments_pdf[assignments_pdf["tile"] == 0]["partition"].nunique()
        > len(partition_sizes) / 3
    )


def test_basket_is_shuffled_once_per_block_rated_by_user(spark):
    basket = array(struct(lit(0), lit(1.0))).alias("basket")
    baskets_df = spark.range(300).selectExpr("id div 3 as user_id", "id % 3 as block")
    with ScratchDir(spark) as scratch:
        pairs_df = partition_basket_pairs(
            baskets_df.select("*", basket), 3, scratch, 200_000
        )
        entries_per_tile = collect_rows(
            pairs_df.groupBy("tile").agg(F.sum(F.size("rows") + F.size("columns")))
        )
    assert dict(entries_per_tile) == {0: 100, 1: 200, 2: 200, 4: 100, 5: 200, 8: 100}


@pytest.mark.parametrize("size", [0, 1, 2, 7])
def test_approximate_search_returns_all_matches_up_to_k_for_small_inputs(spark, size):
    users_df = make_vectors_df(spark, random_vectors(size, seed=6))
    assert recommend_from_cells(
        FactorModel(users_df, users_df.toDF("movie_id", "features"))
    ).count() == (size * min(size, 3))
    assert similar_users(users_df).count() == size * min(size - 1, 5)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approximate_queries_meet_recall_thresholds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    user_vectors, movie_vectors = (
        brute_force.load_vectors(data_dir, f"{entity}_vectors")
        for entity in ("user", "movie")
    )
    top_three = collect_sorted_rows(QUERIES["approx_model_top_three"](spark, data_dir))
    assert (
        brute_force.compute_recall_at_k(
            top_three, user_vectors, movie_vectors, 3, others=False
        )
        >= 0.9
    )
    neighbours = collect_sorted_rows(QUERIES["approx_similar_users"](spark, data_dir))
    unit_vectors = brute_force.normalize_vectors(user_vectors)
    assert (
        brute_force.compute_recall_at_k(
            neighbours, unit_vectors, unit_vectors, 5, others=True
        )
        >= 0.8
    )


def test_cell_probing_has_high_recall_for_diverse_user_vectors(spark):
    user_vectors = random_vectors(12_000, seed=3)
    movie_vectors = brute_force.normalize_vectors(random_vectors(3000, seed=4))
    movie_vectors = {
        key: vector.astype("f4").astype("f8") for key, vector in movie_vectors.items()
    }
    movies_df = make_vectors_df(spark, movie_vectors, schemas.MOVIE_VECTORS)
    recs = collect_sorted_rows(
        recommend_from_cells(
            FactorModel(make_vectors_df(spark, user_vectors), movies_df)
        )
    )
    assert (
        0.95
        <= brute_force.compute_recall_at_k(
            recs, user_vectors, movie_vectors, 3, others=False
        )
        < 1
    )


def test_similar_users_recall_with_multilevel_index_and_many_collinear_vectors(spark):
    user_vectors = random_vectors(9000, seed=5)
    user_vectors.update(
        {key: user_vectors[0] * 2.0 ** (key % 4) for key in range(0, 8000, 3)}
    )
    neighbours_df = similar_users(
        make_vectors_df(spark, user_vectors), probes=16, cell_size=32, tile_side=500
    )
    unit_vectors = brute_force.normalize_vectors(user_vectors)
    assert (
        brute_force.compute_recall_at_k(
            collect_sorted_rows(neighbours_df),
            unit_vectors,
            unit_vectors,
            5,
            others=True,
        )
        >= 0.8
    )


def test_segments_are_compact_and_report_distance_to_centroid(spark, medium_dir):
    user_vectors = brute_force.load_vectors(medium_dir, "user_vectors")
    rows = collect_sorted_rows(QUERIES["user_taste_segments"](spark, medium_dir))
    user_ids, segments, distances = map(np.array, zip(*rows))
    assert user_ids.tolist() == sorted(user_vectors) and set(segments) == set(range(8))
    points = np.array([user_vectors[user_id] for user_id in user_ids])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[range(len(user_ids)), segments]
    )
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (distances**2).sum() < 0.68 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(("distinct", "copies"), [(0, 0), (1, 0), (3, 500), (8, 500)])
def test_segment_count_matches_distinct_vector_count_up_to_k(spark, distinct, copies):
    labels = [*range(distinct), *[0] * copies]
    user_vectors = {
        user_id: np.full(10, 1 + label * 2.0**-20)
        for user_id, label in enumerate(labels)
    }
    rows = collect_sorted_rows(segment_users(make_vectors_df(spark, user_vectors)))
    assert len(rows) == len(user_vectors)
    assert len({segment for _, segment, _ in rows}) == distinct
    assert len({(labels[user_id], segment) for user_id, segment, _ in rows}) == distinct
