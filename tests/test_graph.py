import random

import pytest

from reeltide import schemas
from reeltide.models import graph
from reeltide.plans.registry import QUERIES
from tests import brute_force
from tests.builders import make_df, collect_sorted_rows


def make_ratings_df(spark, pairs):
    return make_df(spark, schemas.RATINGS, [(*pair, 3.0, None) for pair in pairs])


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_graph_queries_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings = brute_force.valid_ratings(data_dir)
    core = collect_sorted_rows(QUERIES["rating_dense_core"](spark, data_dir))
    assert core and core == brute_force.compute_k_core(ratings)
    components = collect_sorted_rows(
        QUERIES["rating_graph_components"](spark, data_dir)
    )
    assert components == brute_force.components(ratings)


def test_k_core_prunes_entire_chain(spark):
    cycle = [(0, 0), (0, -1), (-1, 0), (-1, -1)]
    chain = [(user, movie) for user in range(1, 4) for movie in (user - 1, user)]
    core = collect_sorted_rows(
        graph.find_k_core(make_ratings_df(spark, cycle + chain), min_partners=2)
    )
    assert core == [
        ("movie", -1, 2, 2),
        ("movie", 0, 2, 3),
        ("user", -1, 2, 2),
        ("user", 0, 2, 2),
    ]
    assert (
        collect_sorted_rows(
            graph.find_k_core(make_ratings_df(spark, cycle), min_partners=3)
        )
        == []
    )


@pytest.mark.parametrize(
    ("length", "tile_pairs"), [(2000, graph.PAIRS_PER_TILE), (5, 10)]
)
def test_k_core_pruning_cascades_within_and_across_tiles(spark, length, tile_pairs):
    core = [(user, movie) for user in range(-5, 0) for movie in range(-5, 0)]
    # Every node in the chain has degree 5, except the last.
    chain = [
        (user, movie)
        for user in range(length)
        for movie in (user, user + 1, -1, -2, -3)
    ]
    chain += [(user, movie) for movie in range(length + 1) for user in (-1, -2, -3)] + [
        (-4, 0)
    ]
    actual = collect_sorted_rows(
        graph.find_k_core(make_ratings_df(spark, core + chain), tile_pairs=tile_pairs)
    )
    assert [row[:3] for row in actual] == [
        (node_type, node_id, 5)
        for node_type in ("movie", "user")
        for node_id in range(-5, 0)
    ]


def test_long_chains_are_contracted_into_components(spark):
    movies = random.Random(2).sample(range(-500, 500), 600)
    users = [user for user in range(599) if user % 250]
    pairs = [(user, movie) for user in users for movie in movies[user : user + 2]]
    components_df = graph.find_connected_components(make_ratings_df(spark, pairs))
    assert collect_sorted_rows(components_df) == brute_force.components(pairs)
