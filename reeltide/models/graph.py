"""Algorithms on the bipartite user-movie graph, where each valid rating is an edge."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from reeltide.models.arrays import concat_ranges
from reeltide.models.tiles import hash_block, spread_tiles, tile_count
from reeltide.operators.connectivity import connected_components
from reeltide.operators.exploration import entity_degrees
from reeltide.operators.frames import union_users_and_movies
from reeltide.operators.joins import join_salted
from reeltide.operators.ratings import PAIR_KEY, rated_pairs
from reeltide.sources.scratch import ScratchDir, materialize

MEMBER_COLUMNS = ["side", "member_id"]
PAIRS_PER_TILE = 1_000_000


def find_k_core(
    ratings: DataFrame, min_partners: int = 5, *, tile_pairs: int = PAIRS_PER_TILE
) -> DataFrame:
    """Return the nodes of the k-core: the largest subgraph with all degrees at least `min_partners`.

    Each iteration partitions the remaining edges into tiles by user, and each tile prunes nodes
    until none is known to be below the threshold. Another iteration is needed only when removals
    cascade across tiles.
    """
    with ScratchDir(ratings.sparkSession) as scratch:
        edges = all_edges = scratch.store(rated_pairs(ratings))
        while True:
            movie_degrees = scratch.store(
                edges.groupBy("movie_id").agg(count("*").alias("degree"))
            )
            num_edges, min_degree = movie_degrees.agg(
                F.sum("degree"), F.min("degree")
            ).first()
            # Each iteration removes all low-degree users, so after the first only movies need checking.
            if not num_edges or (edges is not all_edges and min_degree >= min_partners):
                break
            num_tiles = tile_count(scratch.spark, num_edges, tile_pairs)
            with_degree = join_salted(edges, movie_degrees, "movie_id")
            with_degree = spread_tiles(
                with_degree.withColumn("tile", hash_block("user_id", num_tiles)),
                num_tiles,
            )
            remaining_edges = with_degree.groupBy("tile").applyInArrow(
                lambda tile: _peel(tile, min_partners), edges.schema
            )
            edges = scratch.store(remaining_edges)
        core_degrees = entity_degrees(edges).withColumnRenamed("degree", "core_degree")
        full_degrees = entity_degrees(all_edges).withColumnRenamed(
            "degree", "full_degree"
        )
        return materialize(core_degrees.join(full_degrees, MEMBER_COLUMNS))


def _peel(tile: pa.Table, min_partners: int) -> pa.Table:
    """Iteratively prune low-degree nodes from a tile and return the remaining edges.

    A movie's global `degree` minus the edges removed here is an upper bound on its final degree.
    """
    user_indices, movie_indices = (
        np.unique(tile[name], return_inverse=True)[1] for name in PAIR_KEY
    )
    endpoints = np.stack([user_indices, movie_indices + user_indices.max() + 1])
    local_degrees = np.bincount(endpoints.ravel())
    offsets = np.cumsum(local_degrees) - local_degrees
    edges_by_node = np.argsort(endpoints.ravel()) % len(tile)
    degrees = local_degrees.copy()
    is_active = np.ones(len(tile), dtype=bool)
    degrees[endpoints[1]] = tile["degree"]
    nodes_to_prune = np.flatnonzero(degrees < min_partners)
    while len(nodes_to_prune):
        removed_edges = edges_by_node[
            concat_ranges(offsets[nodes_to_prune], local_degrees[nodes_to_prune])
        ]
        removed_edges = np.unique(removed_edges[is_active[removed_edges]])
        is_active[removed_edges] = False
        affected_nodes, removed_counts = np.unique(
            endpoints[:, removed_edges], return_counts=True
        )
        met_threshold = degrees[affected_nodes] >= min_partners
        degrees[affected_nodes] -= removed_counts
        nodes_to_prune = affected_nodes[
            met_threshold & (degrees[affected_nodes] < min_partners)
        ]
    return tile.select(PAIR_KEY).filter(is_active)


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Label each user and movie with its component's id (the smallest user id in it) and size.

    The graph is contracted first: each user is merged into one of their movies (the anchor), which
    gains an edge to their other movies. The remaining graph has only one node per movie.
    """
    with ScratchDir(ratings.sparkSession) as scratch:
        anchors = scratch.store(
            ratings.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
        )
        edges = (
            join_salted(ratings, anchors, "user_id")
            .select("movie_id", "anchor")
            .distinct()
        )
        movie_labels = connected_components(edges.toDF("node", "other"), scratch).toDF(
            "movie_id", "label"
        )
        user_labels = join_salted(
            anchors, movie_labels.toDF("anchor", "label"), "anchor"
        ).drop("anchor")
        nodes = scratch.store(union_users_and_movies(user_labels, movie_labels))
        is_user = col("side") == "user"
        component_sizes = nodes.groupBy("label").agg(
            F.min(when(is_user, col("member_id"))).alias("component_id"),
            count_if(is_user).alias("component_users"),
            count_if(~is_user).alias("component_movies"),
        )
        return materialize(
            join_salted(nodes, scratch.store(component_sizes), "label").drop("label")
        )
