"""Offline evaluation of a run's flat recommendations against valid ratings before publishing."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    get,
    least,
    lit,
    try_divide,
    when,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.operators.catalog import deduplicate_catalog
from reeltide.operators.frames import combine_summaries, union_by_name, global_sum
from reeltide.operators.ratings import PAIR_KEY
from reeltide.operators.recommendations import LIST_SIZE
from reeltide.sources.scratch import materialize


def run_size(recs: DataFrame) -> DataFrame:
    """Return one row with the number of recommendations and the number of users served."""
    users_served = count_if(col("rec_rank") == 1)
    return recs.agg(count("*").alias("rec_count"), users_served.alias("users_served"))


def run_summary(recs: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row summarising the run's size, catalog coverage and unserved active users."""
    recs = materialize(recs)
    user_stats = (
        _combine_recs_and_ratings(recs, ratings)
        .groupBy("user_id")
        .agg(
            count("rec_rank").alias("entries"),
            bool_or("rated").alias("active"),
            count(when(col("rated"), col("rec_rank"))).alias("repeats"),
        )
    )
    user_summary = user_stats.agg(
        null_to_zero(F.sum("repeats")).alias("already_rated"),
        count_if("active").alias("active_users"),
        count_if(col("entries") == 0).alias("active_unserved"),
    )
    rec_counts = recs.groupBy("movie_id").agg(count("*").alias("entries"))
    catalog_ids = deduplicate_catalog(movies).select(
        "movie_id", lit(True).alias("listed")
    )
    covered_count = count(when(col("listed"), col("entries")))
    catalog_summary = rec_counts.join(catalog_ids, "movie_id", "full").agg(
        count("entries").alias("movies_used"),
        null_to_zero(F.sum(when(col("listed").isNull(), col("entries")))).alias(
            "unlisted_recs"
        ),
        try_divide(covered_count, count("listed")).alias("catalog_coverage"),
    )
    size_summary = run_size(recs)
    return combine_summaries(size_summary, catalog_summary, user_summary).select(
        *size_summary.columns,
        "movies_used",
        "unlisted_recs",
        *user_summary.columns,
        "catalog_coverage",
    )


def exposure(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each movie's share of the recommendations with its share of the raters."""
    rec_counts = recs.groupBy("movie_id").agg(
        count("*").alias("rec_count"),
        count_if(col("rec_rank") == 1).alias("first_count"),
    )
    rater_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("rater_count")
    )
    counts = materialize(rec_counts.join(rater_counts, "movie_id", "full").fillna(0))
    shares = counts.withColumns(
        {
            "rec_share": try_divide("rec_count", global_sum(counts, "rec_count")),
            "rater_share": try_divide("rater_count", global_sum(counts, "rater_count")),
        }
    )
    return shares.withColumn("amplification", try_divide("rec_share", "rater_share"))


def ranking_quality(
    recs: DataFrame,
    later_ratings: DataFrame,
    k: int = LIST_SIZE,
    min_liked_rating: float = 4.0,
) -> DataFrame:
    """Compute hits, precision, recall and NDCG at `k` per user.

    Only users with at least one recommendation and one liked movie are included.
    """
    discounts = [1 / math.log2(rank + 1) for rank in range(1, k + 1)]
    liked = later_ratings.filter(col("rating") >= min_liked_rating)
    hit_rank = when(col("rated"), col("rec_rank"))
    user_stats = (
        _combine_recs_and_ratings(recs.filter(col("rec_rank") <= k), liked)
        .groupBy("user_id")
        .agg(
            count("rec_rank").alias("entries"),
            count_if("rated").alias("liked_count"),
            count(hit_rank).cast("int").alias("hits"),
            null_to_zero(F.sum(get(lit(discounts), hit_rank - 1))).alias("gain"),
        )
    )
    max_hits = least("liked_count", lit(k)).cast("int")
    ideal_dcg = get(lit(list(accumulate(discounts))), max_hits - 1)
    return user_stats.filter((col("entries") > 0) & (col("liked_count") > 0)).select(
        "user_id",
        "liked_count",
        "hits",
        (col("hits") / k).alias(f"precision_at_{k}"),
        (col("hits") / col("liked_count")).alias(f"recall_at_{k}"),
        (col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def _combine_recs_and_ratings(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per recommended or rated pair, with a nullable `rec_rank` and `rated` flag."""
    pairs = union_by_name(recs.select(*PAIR_KEY, "rec_rank"), ratings.select(PAIR_KEY))
    return pairs.groupBy(PAIR_KEY).agg(
        F.min("rec_rank").alias("rec_rank"),
        bool_or(col("rec_rank").isNull()).alias("rated"),
    )
