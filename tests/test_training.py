"""Tests for training the ALS factor model and the bias baseline."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import greatest, lit

from reeltide import schemas
from reeltide.models.als import AlsSettings, Trainer, fit_als
from reeltide.models.blocks import pack_blocks, unpack_block
from reeltide.models.factors import factor_weights
from reeltide.models.least_squares import fold_in_users, moment_indices, solve
from reeltide.models.tiles import spread_tiles
from reeltide.models.validation import prediction_error, split_leave_last_out
from reeltide.operators.ratings import rating_cells, valid_ratings
from reeltide.plans.registry import QUERIES
from reeltide.session import parallelism
from reeltide.sources.datasets import load
from reeltide.sources.scratch import ScratchDir
from tests import brute_force
from tests.brute_force import assert_close
from tests.builders import make_df, collect_rows, collect_sorted_rows

FAST_ALS_SETTINGS = AlsSettings(rank=3, iterations=2)


@pytest.fixture(scope="module")
def odd_ratings(spark, odd_dir):
    return valid_ratings(load(spark, odd_dir, "ratings"))


def collect_factor_weights(model):
    return collect_sorted_rows(factor_weights(model.members()))


def make_dense_rating_matrix(spark, num_users, num_movies):
    id_exprs = f"id div {num_movies} as user_id", f"id % {num_movies} as movie_id"
    value_exprs = "1 + id % 7 / 2 as rating", "0L as rated_at"
    return rating_cells(
        spark.range(num_users * num_movies).selectExpr(*id_exprs, *value_exprs)
    )


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_warm_start_matches_reference_als(spark, odd_dir):
    initial_factors = brute_force.load_vectors(odd_dir, "movie_vectors")
    expected = brute_force.run_als(
        brute_force.valid_ratings(odd_dir), initial_factors, iterations=10
    )
    assert_close(
        collect_sorted_rows(QUERIES["als_warm_start"](spark, odd_dir)), expected
    )


def test_fold_in_solves_factors_for_new_users_only(spark, odd_dir):
    known_users = brute_force.load_vectors(odd_dir, "user_vectors")
    new_user_ratings = [
        row for row in brute_force.valid_ratings(odd_dir) if row[0] not in known_users
    ]
    movie_factors = brute_force.load_vectors(odd_dir, "movie_vectors")
    result_df = QUERIES["model_fold_in_users"](spark, odd_dir)
    expected = brute_force.weights(
        brute_force.solve_user_factors(new_user_ratings, movie_factors)
    )
    assert_close(collect_sorted_rows(result_df.drop("rating_count")), expected)
    rating_counts = Counter(
        user_id
        for user_id, movie_id, _ in new_user_ratings
        if movie_id in movie_factors
    )
    assert dict(collect_rows(result_df, "user_id", "rating_count")) == rating_counts


def test_als_objective_matches_mllib(odd_ratings):
    int32_ratings_df = odd_ratings.filter(greatest("user_id", "movie_id") < 2**31)
    als = ALS(
        rank=3, maxIter=2, regParam=0.1, userCol="user_id", itemCol="movie_id", seed=1
    )
    mllib_model = als.setNumBlocks(2).fit(int32_ratings_df)
    user_factors_df = fold_in_users(
        int32_ratings_df, mllib_model.itemFactors.toDF("movie_id", "features"), rank=3
    )
    expected = collect_sorted_rows(factor_weights(mllib_model.userFactors))
    assert_close(
        collect_sorted_rows(factor_weights(user_factors_df.drop("rating_count"))),
        expected,
        tolerance=1e-4,
    )


def test_seed_determines_model_regardless_of_partitioning(odd_ratings):
    baseline_weights = collect_factor_weights(fit_als(odd_ratings, FAST_ALS_SETTINGS))
    assert (
        collect_factor_weights(fit_als(odd_ratings.repartition(5), FAST_ALS_SETTINGS))
        == baseline_weights
    )
    with ScratchDir(odd_ratings.sparkSession) as scratch:
        small_block_model = Trainer(
            rating_cells(odd_ratings), scratch, block_cells=7
        ).fit(FAST_ALS_SETTINGS)
    assert_close(collect_factor_weights(small_block_model), baseline_weights)
    assert (
        collect_factor_weights(
            fit_als(odd_ratings, AlsSettings(rank=3, iterations=2, seed=1))
        )
        != baseline_weights
    )


def test_movie_moments_are_aggregated_across_blocks_before_shuffle(spark, monkeypatch):
    num_cores = parallelism(spark)
    shuffle_row_counts = []

    def spy_on_spread_tiles(df, tiles):
        if "moments" in df.columns:
            shuffle_row_counts.append(df.count())
        return spread_tiles(df, tiles)

    monkeypatch.setattr("reeltide.models.als.spread_tiles", spy_on_spread_tiles)
    with ScratchDir(spark) as scratch:
        trainer = Trainer(
            make_dense_rating_matrix(spark, 60 * num_cores, 5), scratch, block_cells=100
        )
        trainer.fit(AlsSettings(rank=2, iterations=1))
    assert shuffle_row_counts == [5 * num_cores]


def test_trial_error_matches_prediction_error(spark, odd_ratings):
    cells_df = rating_cells(odd_ratings)
    with ScratchDir(spark) as scratch:
        model, error = Trainer(cells_df, scratch).try_out(FAST_ALS_SETTINGS, scratch)
        assert tuple(error) == pytest.approx(
            tuple(prediction_error(model, cells_df)), rel=1e-9
        )


def test_packed_block_uses_under_eight_bytes_per_cell(spark):
    cells_df = make_dense_rating_matrix(spark, 500, 40).withColumn("tile", lit(0))
    with ScratchDir(spark) as scratch:
        blocks = pack_blocks(cells_df, scratch).toArrow()
    assert blocks.nbytes < 8 * 20_000
    assert [len(side.partners) for side in unpack_block(blocks["sides"][0])] == [
        20_000
    ] * 2


@pytest.mark.parametrize("rank", [1, 2, 10])
def test_batched_solve_avoids_per_system_lapack_calls(rank, monkeypatch):
    rng = np.random.default_rng(rank)
    samples = rng.normal(size=(5_000, 4, rank + 1))
    rating_counts = rng.integers(1, 9, 5_000)
    normal_equations = samples[..., :rank].swapaxes(1, 2) @ samples
    regularised_gram = normal_equations[..., :rank] + 0.1 * rating_counts[
        :, None, None
    ] * np.eye(rank)
    expected = np.linalg.solve(regularised_gram, normal_equations[..., rank:])[..., 0]
    monkeypatch.delattr(np.linalg, "solve")
    row_indices, col_indices = moment_indices(rank)
    assert (
        np.abs(
            solve(
                normal_equations[:, row_indices, col_indices], rating_counts, rank, 0.1
            )
            - expected
        ).max()
        < 1e-11
    )


def test_empty_ratings_produce_no_recommendations(spark):
    assert (
        collect_sorted_rows(
            fit_als(make_df(spark, schemas.RATINGS, []), FAST_ALS_SETTINGS).recommend()
        )
        == []
    )


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        AlsSettings(regularisation=0)


def test_saved_model_fits_ratings_with_user_factors_solved_last(spark, small_dir):
    ratings = brute_force.valid_ratings(small_dir)
    factors_by_side = defaultdict(dict)
    rating_counts = Counter(
        entity_key for row in ratings for entity_key in zip(("user", "movie"), row)
    )
    for side, entity_id, count, features in collect_rows(
        QUERIES["als_train_factors"](spark, small_dir)
    ):
        assert count == rating_counts.pop((side, entity_id))
        factors_by_side[side][entity_id] = np.array(features)
    assert not rating_counts
    user_factors = factors_by_side["user"]
    movie_factors = factors_by_side["movie"]
    expected_user_factors = brute_force.solve_user_factors(ratings, movie_factors)
    assert_close(
        brute_force.weights(user_factors),
        brute_force.weights(expected_user_factors),
        tolerance=1e-5,
    )
    errors = [
        user_factors[user_id] @ movie_factors[movie_id] - rating
        for user_id, movie_id, rating in ratings
    ]
    assert rmse(errors) < 0.6 * np.std([rating for *_, rating in ratings])


def test_training_split_excludes_holdout_ratings(odd_dir, odd_ratings):
    train_ratings, _ = brute_force.split_latest(odd_dir)
    with ScratchDir(odd_ratings.sparkSession) as scratch:
        cells = collect_rows(
            split_leave_last_out(odd_ratings, scratch)[0],
            "user_id",
            "movie_id",
            "rating_count",
        )
    assert {cell[:2]: cell[2] for cell in cells} == Counter(
        row[:2] for row in train_ratings
    )


def test_holdout_predictions_outperform_global_mean(spark, medium_dir):
    train_ratings, holdout_ratings = brute_force.split_latest(medium_dir)
    ratings_by_pair = defaultdict(list)
    for user_id, movie_id, rating in holdout_ratings:
        ratings_by_pair[user_id, movie_id].append(rating)
    rows = collect_sorted_rows(QUERIES["als_holdout_predictions"](spark, medium_dir))
    assert_close(
        [row[:3] for row in rows],
        [(*key, np.mean(ratings_by_pair[key])) for key in sorted(ratings_by_pair)],
    )
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert rmse(predicted - actual) < 0.85 * rmse(
        actual - np.mean([row[2] for row in train_ratings])
    )


def test_parameter_search_selects_lowest_holdout_rmse(spark, medium_dir):
    train_ratings, holdout_ratings = brute_force.split_latest(medium_dir)
    trials = sorted(QUERIES["als_parameter_search"](spark, medium_dir).collect())
    assert [trial[:4] for trial in trials] == [
        (rank, regularisation, len(train_ratings), len(holdout_ratings))
        for rank in (5, 10, 20)
        for regularisation in (0.01, 0.1, 1.0)
    ]
    assert (
        np.diff(np.reshape([trial.train_rmse for trial in trials], (3, 3))) > 0
    ).all()
    (selected_rmse,) = [trial.test_rmse for trial in trials if trial.chosen]
    global_mean = np.mean([rating for *_, rating in train_ratings])
    assert selected_rmse == min(trial.test_rmse for trial in trials)
    assert selected_rmse < 0.85 * rmse(
        [rating - global_mean for *_, rating in holdout_ratings]
    )


def test_retrained_model_recommends_up_to_three_unseen_movies(spark, odd_dir):
    seen_by_user = defaultdict(set)
    recs_by_user = defaultdict(list)
    ratings = brute_force.valid_ratings(odd_dir) + brute_force.delivered_ratings(
        odd_dir
    )
    for user_id, movie_id, _ in ratings:
        seen_by_user[user_id].add(movie_id)
    rated_movies = set().union(*seen_by_user.values())
    for user_id, *rec in collect_sorted_rows(
        QUERIES["als_unseen_recommendations"](spark, odd_dir)
    ):
        recs_by_user[user_id].append(rec)
    assert set(recs_by_user) == set(seen_by_user)
    for user_id, recs in recs_by_user.items():
        ranks, movie_ids, scores = zip(*recs)
        unseen_movies = rated_movies - seen_by_user[user_id]
        assert ranks == (1, 2, 3)[: len(unseen_movies)] and len(
            set(movie_ids) & unseen_movies
        ) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)


def test_retrained_top_scores_correlate_with_user_mean_ratings(spark, medium_dir):
    ratings_by_user = defaultdict(list)
    for load_ratings in (brute_force.valid_ratings, brute_force.delivered_ratings):
        for user_id, _, rating in load_ratings(medium_dir):
            ratings_by_user[user_id].append(rating)
    top_recs_df = QUERIES["als_unseen_recommendations"](spark, medium_dir).filter(
        "rec_rank = 1"
    )
    score_mean_pairs = [
        (score, np.mean(ratings_by_user[user_id]))
        for user_id, score in collect_rows(top_recs_df, "user_id", "score")
    ]
    assert np.corrcoef(np.transpose(score_mean_pairs))[0, 1] > 0.7


def test_biases_match_reference_implementation(spark, odd_dir):
    ratings = brute_force.valid_ratings(odd_dir)
    result_df = QUERIES["bias_baseline"](spark, odd_dir)
    assert_close(
        collect_sorted_rows(result_df.drop("global_mean")),
        brute_force.compute_biases(ratings),
    )
    assert result_df.first().global_mean == pytest.approx(
        np.mean([row[2] for row in ratings])
    )
