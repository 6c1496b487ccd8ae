"""Plain single-machine versions of the models, written for clarity, to check the jobs against."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from reeltide.plans.statements import expand_subqueries
from tests.comparison import run_duckdb_query

Vectors = dict[int, np.ndarray]


def assert_close(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-8
) -> None:
    """Rows are equal, but for a tolerance in the last column."""
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    last = [[row[-1] for row in rows] for rows in (actual, expected)]
    np.testing.assert_allclose(*last, rtol=0, atol=tolerance)


def select(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_duckdb_query(expand_subqueries(sql), data_dir).to_pylist()
    ]


def valid_ratings(data_dir: str) -> list[tuple]:
    return select("SELECT user_id, movie_id, rating FROM $valid_ratings", data_dir)


def delivered_ratings(data_dir: str) -> list[tuple]:
    return select("SELECT user_id, movie_id, rating FROM $delivered_ratings", data_dir)


def load_vectors(data_dir: str, table: str) -> Vectors:
    rows = [
        row.values() for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]
    arrays = {key: np.array(features, dtype=float) for key, features in rows}
    return {
        key: v for key, v in arrays.items() if len(v) == 10 and np.isfinite(v).all()
    }


def normalize_vectors(members: Vectors) -> Vectors:
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in members.items()
        if vector.any()
    }


def solve_user_factors(
    ratings: list[tuple], movies: Vectors, regularisation: float = 0.1
) -> Vectors:
    histories = defaultdict(list)
    for user, movie, rating in ratings:
        if movie in movies:
            histories[user].append((movies[movie], rating))
    solved = {}
    for user, history in histories.items():
        design, targets = map(np.array, zip(*history))
        ridge = regularisation * len(history) * np.eye(design.shape[1])
        solved[user] = np.linalg.solve(design.T @ design + ridge, design.T @ targets)
    return solved


def run_als(ratings: list[tuple], movies: Vectors, iterations: int) -> list[tuple]:
    """(side, member, factor, weight) after solving users and then movies so many times."""
    ratings = [row for row in ratings if row[1] in movies]
    for _ in range(iterations):
        users = solve_user_factors(ratings, movies)
        movies = solve_user_factors(
            [(movie, user, rating) for user, movie, rating in ratings], users
        )
    sides = {"movie": movies, "user": users}
    return [(side, *row) for side, members in sides.items() for row in weights(members)]


def weights(members: Vectors) -> list[tuple]:
    return [
        (key, *factor)
        for key in sorted(members)
        for factor in enumerate(members[key], 1)
    ]


def best_matches(
    seekers: Vectors,
    candidates: Vectors,
    k: int,
    barred=frozenset(),
    decimals: int = 15,
) -> list[tuple]:
    found = []
    for seeker in sorted(seekers):
        allowed = [
            other for other in sorted(candidates) if (seeker, other) not in barred
        ]
        scores = {other: sum(seekers[seeker] * candidates[other]) for other in allowed}
        best = sorted(allowed, key=lambda other: -round(scores[other], decimals))[:k]
        found += [
            (seeker, place, other, scores[other]) for place, other in enumerate(best, 1)
        ]
    return found


def compute_recall_at_k(
    found: list[tuple], seekers: Vectors, candidates: Vectors, k: int, others: bool
) -> float:
    """The share of rows in the true top `k`. Lists must be whole, ordered and truly scored."""
    lists, hits = defaultdict(list), 0
    for seeker, *entry in sorted(found):
        lists[seeker].append(entry)
    assert set(lists) == set(seekers)
    ids = np.array(list(candidates))
    matrix = np.array(list(candidates.values()))
    for seeker, entries in lists.items():
        places, chosen, scores = zip(*entries)
        true = (matrix @ seekers[seeker])[(ids != seeker) | (not others)]
        assert places == tuple(range(1, min(k, len(true)) + 1)) and len(
            set(chosen)
        ) == len(chosen)
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        assert not (others and seeker in chosen)
        true_scores = [candidates[other] @ seekers[seeker] for other in chosen]
        np.testing.assert_allclose(scores, true_scores, atol=1e-9)
        hits += (np.array(scores) >= np.sort(true)[-len(scores)] - 1e-9).sum()
    return hits / len(found)


def compute_biases(ratings: list[tuple]) -> list[tuple]:
    """(side, member, ratings, bias) after ten damped passes."""
    mean = np.mean([rating for *_, rating in ratings])
    rows = [
        (("movie", movie), ("user", user), rating) for user, movie, rating in ratings
    ]
    counts = Counter(member for row in rows for member in row[:2])
    bias = defaultdict(float)
    for own in [0, 1] * 10:
        sums = defaultdict(float)
        for row in rows:
            sums[row[own]] += row[2] - mean - bias[row[1 - own]]
        bias.update(
            {member: total / (counts[member] + 10) for member, total in sums.items()}
        )
    return sorted((*member, counts[member], bias[member]) for member in counts)


def compute_k_core(ratings: list[tuple], k: int = 5) -> list[tuple]:
    links = {(("user", user), ("movie", movie)) for user, movie, *_ in ratings}
    degrees = full = Counter(end for link in links for end in link)
    while degrees and min(degrees.values()) < k:
        links = {link for link in links if all(degrees[end] >= k for end in link)}
        degrees = Counter(end for link in links for end in link)
    return sorted((*member, degree, full[member]) for member, degree in degrees.items())


def components(ratings: list[tuple]) -> list[tuple]:
    groups = []
    for user, movie, *_ in ratings:
        ends = {("user", user), ("movie", movie)}
        touched = [group for group in groups if group & ends]
        groups = [group for group in groups if not group & ends] + [
            ends.union(*touched)
        ]
    found = []
    for group in groups:
        users = [member for side, member in group if side == "user"]
        found += [
            (*member, min(users), len(users), len(group) - len(users))
            for member in group
        ]
    return sorted(found)


def split_latest(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Training ratings, and the held-out ratings of the movies among them."""
    histories = defaultdict(list)
    for user, movie, _, time in select("SELECT * FROM $valid_ratings", data_dir):
        histories[user].append((time is not None, time or 0, movie))
    held = {
        (user, max(history)[2])
        for user, history in histories.items()
        if len({movie for *_, movie in history}) >= 5
    }
    ratings = valid_ratings(data_dir)
    training = [row for row in ratings if row[:2] not in held]
    trained = {movie for _, movie, _ in training}
    return training, [row for row in ratings if row[:2] in held and row[1] in trained]
