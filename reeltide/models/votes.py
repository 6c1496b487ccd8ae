"""Stateful streaming aggregation that tracks each user's current vote on each movie."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, current_timestamp, struct

from reeltide.operators.ratings import PAIR_KEY

# The current vote is the one that sorts last by these columns. Null timestamps sort as oldest.
_DEDUP_ORDER = ["is_dated", "rated_at", "rating"]


def vote_changes(ratings: DataFrame) -> DataFrame:
    """Emit (movie_id, old_rating, rating) per user-movie pair in a micro-batch, in update mode.

    A pair's state is its ratings, each tagged with its batch timestamp, so Spark's built-in
    aggregation can manage it. Tasks first deduplicate to the latest rating per pair, so the state
    grows with the number of batches containing the pair rather than with its row count.
    """
    filled = ratings.withColumn("is_dated", col("rated_at").isNotNull()).fillna(
        0, "rated_at"
    )
    # All rows in a micro-batch get the same timestamp, even when it is replayed after a restart.
    batch_column = {"batch": current_timestamp()}
    latest = filled.mapInPandas(_get_latest_per_pair, filled.schema).withColumns(
        batch_column
    )
    pairs = latest.groupBy(PAIR_KEY).agg(
        collect_set(struct(*_DEDUP_ORDER, "batch")).alias("votes")
    )
    previous_votes = F.filter("votes", lambda vote: vote["batch"] != col("batch"))
    return pairs.withColumns(batch_column).select(
        "movie_id",
        array_max(previous_votes)["rating"].alias("old_rating"),
        array_max("votes")["rating"].alias("rating"),
    )


def _get_latest_per_pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        pdf.sort_values(_DEDUP_ORDER).drop_duplicates(PAIR_KEY, keep="last")
        for pdf in batches
    )
