"""User segmentation by k-means clustering of user feature vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_set,
    lit,
    struct,
    when,
)

from reeltide.functions.vectors import components, euclidean_distance
from reeltide.models.factors import RANK
from reeltide.sources.scratch import materialize


def segment_users(
    users: DataFrame, k: int = 8, rank: int = RANK, seed: int = 42
) -> DataFrame:
    """Cluster valid user vectors and return (user_id, segment, distance to the centroid).

    All `k` segments are non-empty if there are at least `k` distinct vectors.
    """
    assignments = materialize(_cluster(users.select("user_id", "features"), k, seed))
    used_segments = assignments.agg(collect_set("segment")).first()[0]
    for empty_segment in sorted(set(range(k)) - set(used_segments)):
        if (outlier := _find_farthest_vector(assignments, rank)) is None:
            break
        segment = when(col("features") == lit(outlier), empty_segment).otherwise(
            col("segment")
        )
        assignments = materialize(assignments.withColumn("segment", segment))
    return _with_distance(assignments, rank).drop("features")


def _cluster(users: DataFrame, k: int, seed: int) -> DataFrame:
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    points = users.withColumn("point", array_to_vector("features"))
    # The block solver fails on fewer than k distinct points.
    kmeans = KMeans(
        k=k, seed=seed, solver="row", featuresCol="point", predictionCol="segment"
    )
    return kmeans.setMaxIter(30).fit(points).transform(points).drop("point")


def _with_distance(assignments: DataFrame, rank: int) -> DataFrame:
    """Add each user's distance to their segment centroid. Only the `k` centroids are broadcast."""
    features = col("features")
    centroid = array(*(avg(component) for component in components(features, rank)))
    centroids = broadcast(assignments.groupBy("segment").agg(centroid.alias("centre")))
    distance = euclidean_distance(features, col("centre"), rank).alias("distance")
    return assignments.join(centroids, "segment").select(
        "user_id", "segment", distance, features
    )


def _find_farthest_vector(assignments: DataFrame, rank: int) -> list[float] | None:
    """Find the vector farthest from its centroid among segments with several distinct vectors."""
    segments = (
        _with_distance(assignments, rank)
        .groupBy("segment")
        .agg(
            F.max(struct("distance", "features")).alias("farthest"),
            (F.min("features") != F.max("features")).alias("mixed"),
        )
    )
    return segments.filter("mixed").agg(F.max("farthest")["features"]).first()[0]
