"""End-to-end CLI tests for the batch jobs, from input files to output tables."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from reeltide import schemas
from reeltide.cli import COMMANDS, main
from reeltide.models.als import fit_als
from reeltide.operators.deliveries import parse_rating_lines
from reeltide.plans.registry import QUERIES
from reeltide.sources.datasets import load, table_path
from reeltide.sources.ranking_tables import FolderRankingTable
from reeltide.sources.tables import read_table
from reeltide.sources.topics import FolderTopic
from tests import brute_force
from tests.builders import (
    WIDE_ID,
    timestamp_at,
    make_click_payload,
    collect_rows,
    collect_sorted_rows,
    write_parquet,
)

# Synthetic input files, each with one invalid line.
FILES = {
    "clicks.csv": [
        "m,t",
        *["07,2025-03-12 10:00:00"] * 2,
        "8,2025-03-12 10:00:05",
        "8,",
    ],
    "ratings.csv": [
        "userId,movieId,rating,timestamp",
        *["1,7,5,10", "1,8,1,10", f"{WIDE_ID},7,4,", "1,7,3,20", "2,7,11,10"],
    ],
    "reordered.csv": [
        "Rating, movieId,note,userId",
        "5, 7 ,,1",
        "2,008,b, 1",
        "4,x,c,2",
        "3,7,,2",
    ],
    "unclosed.csv": ["title,movieId", '"Broken,6', " Seven ,7", '"Eight, The", 8'],
    "catalog.csv": [
        "\ufeffmovieId,title,category",
        '7,"灯塔, The",Drama',
        "x,No id,Drama",
    ],
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `~` to the input directory and returns captured output."""
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")

    def run_command(command):
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr()

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: collect_sorted_rows(
        read_table(spark, str(tmp_path / name)), *columns
    )


def test_loaders_write_valid_lines_and_quarantine_invalid_lines(run, stored, tmp_path):
    run("load-ratings --source ~/ratings.csv --target ~/ratings --quarantine ~/bad")
    assert len(stored("ratings")) == 4
    assert stored("bad") == [("ratings.csv", 6, "2,7,11,10", "bad_rating")]
    run("load-catalog --source ~/catalog.csv --target ~/movies --quarantine ~/bad")
    assert stored("movies", "movie_id", "title") == [(7, "灯塔, The")]
    run(
        "load-click-log --source ~/clicks.csv --target ~/clicks --quarantine ~/bad --zone +11:00"
    )
    assert [partition.name for partition in tmp_path.glob("clicks/*/click_day=*")] == [
        "click_day=2025-03-11"
    ]
    assert stored("bad", "line_text", "status") == [("8,", "bad_time")]


def test_merge_is_idempotent(run, stored):
    for _ in range(2):
        run("merge-ratings --source ~/ratings.csv --target ~/history")
        run("merge-catalog --source ~/catalog.csv --target ~/movies")
        assert stored("history", "user_id", "movie_id", "rating", "rated_at") == [
            (1, 7, 3.0, 20),
            (1, 8, 1.0, 10),
            (WIDE_ID, 7, 4.0, None),
        ]
        assert stored("movies", "movie_id", "title", "category") == [
            (7, "灯塔, The", "Drama")
        ]


def test_click_logs_update_leaderboard_via_topic_and_ranking_table(
    spark, run, tmp_path
):
    path_args = "--topic ~/topic --target ~/ranking --checkpoint ~/checkpoint"
    captured = run(f"trending-from-logs --source ~/clicks.csv {path_args}")
    assert "published 3 click messages" in captured.err
    assert (
        run(f"trending-from-logs --source ~/clicks.csv {path_args}").out == captured.out
    )
    messages_df = FolderTopic(spark, str(tmp_path / "topic")).read()
    assert collect_sorted_rows(messages_df, "payload") == [
        (make_click_payload(7, 0),),
        (make_click_payload(7, 0),),
        (make_click_payload(8, 5),),
    ]
    run("publish-clicks --source ~/clicks.csv --target ~/topic")
    run(f"trending {path_args.replace('--topic', '--source')} --trigger available-now")
    assert len(run("results --of trending --source ~/ranking").out.splitlines()) == 5
    for option, total in (("", "8"), ("--history", "12")):
        _, top_row = run(
            f"leaderboard --source ~/ranking --size 1 {option}"
        ).out.splitlines()
        assert top_row.replace("|", " ").split() == ["1", "7", total, "gold", "电影7"]


def test_backfill_is_idempotent_after_another_backfill(spark, run, tmp_path):
    (tmp_path / "more.csv").write_text("movieId,timestamp\n7,2025-03-12 10:00:01\n")
    for name in ("clicks", "more", "clicks"):
        run(f"backfill --source ~/{name}.csv --target ~/ranking")
    history_df = FolderRankingTable(spark, str(tmp_path / "ranking")).history()
    assert collect_sorted_rows(
        history_df.filter("movie_id = 7"), "batch_id", "window_start", "click_count"
    ) == [
        (batch_id, timestamp_at(start), count)
        for batch_id, count in ((0, 2), (1, 3))
        for start in (-5, 0)
    ]


def test_explore_overwrites_existing_reports(run, stored, tmp_path):
    (tmp_path / "fewer.csv").write_text("userId,movieId,rating\n5,9,2\n")
    run("explore --ratings ~/fewer.csv --catalog ~/catalog.csv --target ~/reports")
    run("explore --ratings ~/ratings.csv --catalog ~/catalog.csv --target ~/reports")
    assert stored("reports/all") == [(None, 4, 3.25, 2, 2, 0.25)]
    assert stored("reports/category", "member", "rating_count") == [
        (None, 1),
        ("Drama", 3),
    ]


def test_jobs_resolve_columns_by_name_and_quarantine_invalid_lines(run, stored):
    input_args = "--ratings ~/reordered.csv --catalog ~/unclosed.csv"
    run(f"explore {input_args} --target ~/reports")
    assert stored("reports/user", "member", "mean_rating") == [("1", 3.5), ("2", 3.0)]
    stderr = run(f"recommend {input_args} --store ~/store --rank 2 --iterations 1").err
    assert "ratings: 4 rows, 1 of them set aside" in stderr
    [(cell,), _] = stored("store", "packed")
    assert [entry.split(":")[1] for entry in cell.split("|")] == [
        " Seven ",
        "Eight, The",
    ]
    for quarantine_dir in ("reports/quarantine", "store/quarantine"):
        assert stored(f"{quarantine_dir}/ratings") == [
            ("reordered.csv", "4,x,c,2", "bad_id")
        ]
        assert stored(f"{quarantine_dir}/movies") == [
            ("unclosed.csv", '"Broken,6', "field_count")
        ]
    run(f"load-by-header {input_args} --target ~/titled --quarantine ~/bad")
    assert stored("titled")[:2] == [
        (1, 7, 5, None, " Seven "),
        (1, 8, 2, None, "Eight, The"),
    ]
    with pytest.raises(ValueError, match="ratings.csv lacks title"):
        run(
            "explore --ratings ~/ratings.csv --catalog ~/ratings.csv --target ~/reports"
        )
    with pytest.raises(ValueError, match="catalog.csv lacks userId, rating"):
        run("recommend --ratings ~/catalog.csv --catalog ~/catalog.csv --store ~/store")


def test_recommender_upserts_input_users_and_preserves_others(
    spark, odd_dir, run, stored
):
    seed_path = table_path(odd_dir, "rec_store")
    input_args = (
        f"--ratings ~/ratings.csv --catalog ~/catalog.csv --seed-from {seed_path}"
    )
    stderr = run(f"recommend {input_args} --store ~/store --rank 2 --iterations 3").err
    assert "ratings: 5 rows" in stderr and "4 recommendations for 2 users" in stderr
    store_before = dict(collect_rows(load(spark, odd_dir, "rec_store")))
    store_after = dict(stored("store", "row_key", "packed"))
    for key in ("1", str(WIDE_ID)):
        store_before.pop(key, None)
        entries = [entry.split(":") for entry in store_after.pop(key).split("|")]
        assert [entry[:2] for entry in entries] == [["7", "灯塔, The"], ["8", ""]]
    assert store_after == store_before
    assert "电影8" in run("lookup --store ~/store --user 1").out
    assert len(run("lookup --store ~/store --user 001").out.splitlines()) == 1


def test_top_recommendation_scores_correlate_with_user_mean_ratings(spark, small_dir):
    ratings_by_user = defaultdict(list)
    scores_by_user = defaultdict(list)
    for user_id, _, rating in brute_force.valid_ratings(small_dir):
        ratings_by_user[user_id].append(rating)
    titles = dict(brute_force.select("SELECT movie_id, title FROM $catalog", small_dir))
    recs_df = QUERIES["recommend_batch_job"](spark, small_dir)
    for user_id, rank, movie_id, title, score in collect_sorted_rows(recs_df):
        assert (
            title == titles.get(movie_id) and rank == len(scores_by_user[user_id]) + 1
        )
        scores_by_user[user_id].append(score)
    assert set(scores_by_user) == set(ratings_by_user)
    assert all(
        len(scores) == 3 and scores == sorted(scores)[::-1]
        for scores in scores_by_user.values()
    )
    top_scores, means = np.array(
        [
            (scores_by_user[user_id][0], np.mean(ratings_by_user[user_id]))
            for user_id in ratings_by_user
        ]
    ).T
    assert (
        np.corrcoef(top_scores, means)[0, 1] > 0.7
        and (top_scores >= means - 0.5).mean() >= 0.95
    )


def test_publish_run_is_idempotent(odd_dir, run, stored):
    tables = ("candidate_lists", "movies", "rec_store")
    candidates_path, movies_path, seed_path = (
        table_path(odd_dir, name) for name in tables
    )
    snapshots = []
    for _ in range(2):
        run(
            f"publish-run --source {candidates_path} --catalog {movies_path} --store ~/store --seed-from {seed_path}"
        )
        snapshots.append(stored("store", "row_key", "packed"))
    assert snapshots[0] == snapshots[1]
    assert ("inserted",) not in stored("store", "outcome")
    run("import-store --store ~/store --target ~/entries --quarantine ~/bad")
    entry_count = sum(
        len(cell.split("|")) for _, cell in snapshots[0] if cell is not None
    )
    assert len(stored("entries")) + len(stored("bad")) == entry_count


def test_store_supports_put_get_and_expire(run, stored, tmp_path):
    day_seconds = 86_400
    ratings = [
        (1, 7, 4.0, 10 * day_seconds),
        (2, 7, 4.0, 10 * day_seconds - 1),
        (3, 7, 4.0, None),
    ]
    write_parquet(tmp_path / "ratings.parquet", schemas.RATINGS, ratings)
    for key in ("1", "01", "2", "3"):
        run(f"--rows 0 put --store ~/store --key {key} --cell cell-{key}")
    assert "cell-01" in run("get --store ~/store --key 01").out
    for expired_count in (2, 0):
        expiry_args = "--as-of 1970-01-13 --idle-days 2"
        captured = run(
            f"expire-users --store ~/store --ratings ~/ratings.parquet {expiry_args}"
        )
        assert captured.out.count("expired") == expired_count
        assert stored("store") == [("1", "cell-1"), ("3", "cell-3")]
    assert "None" in run("get --store ~/store --key 2").out


def test_lookups_use_model_trained_on_rating_files(spark, odd_dir):
    trained_user_keys = {
        str(user_id)
        for user_id, *_ in brute_force.delivered_ratings(odd_dir)
        if user_id > 0
    }
    requests = brute_force.select(
        "SELECT request_id, trim(user_key) FROM rec_requests", odd_dir
    )
    responses = collect_sorted_rows(QUERIES["rating_files_to_lookups"](spark, odd_dir))
    assert [response[:3] for response in responses] == [
        (request_id, rank, int(key))
        for request_id, key in requests
        if key in trained_user_keys
        for rank in (1, 2, 3)
    ]
    model = fit_als(parse_rating_lines(load(spark, odd_dir, "rating_lines")))
    model_recs = set(collect_rows(model.recommend(), "rec_rank", "user_id", "movie_id"))
    assert {response[1:4] for response in responses} <= model_recs


def test_fold_in_adds_missing_user_vectors(spark, odd_dir, run, tmp_path):
    tables = ("ratings", "user_vectors", "movie_vectors")
    input_args = " ".join(
        f"--{name.replace('_', '-')} {table_path(odd_dir, name)}" for name in tables
    )
    run(f"fold-in {input_args} --target ~/users")
    user_vectors = dict(collect_rows(read_table(spark, str(tmp_path / "users"))))
    existing_vectors = brute_force.load_vectors(odd_dir, "user_vectors")
    movie_vectors = brute_force.load_vectors(odd_dir, "movie_vectors")
    solved_vectors = brute_force.solve_user_factors(
        brute_force.valid_ratings(odd_dir), movie_vectors
    )
    for user_id, vector in (solved_vectors | existing_vectors).items():
        np.testing.assert_allclose(user_vectors[user_id], vector, atol=1e-6)


def test_readme_lists_every_command_and_query(run):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in [*COMMANDS, *QUERIES] if f"`{name}`" not in readme] == []
    assert len(run("queries").out.splitlines()) == len(QUERIES)
