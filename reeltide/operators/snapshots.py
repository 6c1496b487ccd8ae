"""Maintenance of the ranking history, where each batch stores a full snapshot of window counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, max_by, when

from reeltide.functions.numbers import null_to_zero
from reeltide.operators.frames import union_by_name


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the rows with the highest batch id, dropping duplicates from retried writes."""
    return history.filter(
        col("batch_id") == history.agg(F.max("batch_id")).scalar()
    ).distinct()


def compact_history(history: DataFrame) -> DataFrame:
    """Compact the history to one row per window and movie, keeping its latest count."""
    return history.groupBy("window_start", "movie_id").agg(
        max_by("window_end", "batch_id").alias("window_end"),
        max_by("click_count", "batch_id").alias("click_count"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        count("*").alias("stored_rows"),
    )


def audit_history(history: DataFrame) -> DataFrame:
    """Count each snapshot's duplicate rows, skipped batch ids and (window, movie) changes since the
    previous snapshot. A valid history has no duplicates, gaps, lost pairs or decreasing counts.
    """
    click_count = col("click_count")
    batch_id = col("batch_id")
    pairs = history.groupBy("window_start", "movie_id", "batch_id").agg(
        F.max(click_count).alias("click_count"), count("*").alias("copies")
    )
    pair_window = Window.partitionBy("window_start", "movie_id").orderBy(batch_id)
    pairs = pairs.withColumns(
        {
            "last_seen": lag(batch_id).over(pair_window),
            "rise": click_count - lag(click_count).over(pair_window),
        }
    )
    # This aggregation leaves only a few rows per snapshot, one per `last_seen` batch.
    transitions = pairs.groupBy(batch_id, "last_seen").agg(
        F.sum("copies").alias("rows"),
        count("*").alias("pairs"),
        count_if(col("rise") > 0).alias("raised"),
        count_if(col("rise") < 0).alias("lowered"),
    )
    batch_window = Window.orderBy(batch_id)
    prev_batch_id = F.max(batch_id).over(
        batch_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    retained_aggs = [
        null_to_zero(F.sum(when(col("last_seen") == col("before"), col(name)))).alias(
            name
        )
        for name in ("pairs", "raised", "lowered")
    ]
    batches = (
        transitions.withColumn("before", prev_batch_id)
        .groupBy(batch_id, "before")
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.sum("pairs").alias("size"),
            *retained_aggs
        )
    )
    pair_count = col("size")
    retained_count = col("pairs")
    return batches.select(
        batch_id,
        "stored_rows",
        (col("stored_rows") - pair_count).alias("repeated_rows"),
        null_to_zero(batch_id - col("before") - 1).alias("skipped_batches"),
        (pair_count - retained_count).alias("new_pairs"),
        (null_to_zero(lag(pair_count).over(batch_window)) - retained_count).alias(
            "lost_pairs"
        ),
        col("raised").alias("raised_pairs"),
        col("lowered").alias("lowered_pairs"),
    )


def add_counts(snapshot: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add new window counts to a snapshot, deduplicating snapshot rows from retried writes."""
    counts = union_by_name(
        snapshot.withColumnRenamed("click_count", "stored_count"),
        new_counts.withColumnRenamed("click_count", "added_count"),
    )
    merged = counts.groupBy("window_start", "movie_id").agg(
        F.max("window_end").alias("window_end"),
        null_to_zero(F.max("stored_count")).alias("stored_count"),
        null_to_zero(F.sum("added_count")).alias("added_count"),
    )
    return merged.withColumn("click_count", col("stored_count") + col("added_count"))


def compare_snapshots(
    earlier: DataFrame, later: DataFrame, output_col: str
) -> DataFrame:
    """Left join the earlier snapshot's counts to the later one as `output_col`, defaulting to 0."""
    join_keys = ["window_start", "window_end", "movie_id"]
    joined = later.join(
        earlier.select(*join_keys, col("click_count").alias(output_col)),
        join_keys,
        "left",
    )
    return joined.select(
        *join_keys, null_to_zero(output_col).alias(output_col), "click_count"
    )


def cumulative_movie_totals(history: DataFrame) -> DataFrame:
    """Count windows and sum clicks per batch and movie, with a running total across batches."""
    snapshots = history.groupBy("batch_id", "movie_id").agg(
        count("*").alias("window_rows"), F.sum("click_count").alias("snapshot_total")
    )
    cumulative_window = Window.partitionBy("movie_id").orderBy("batch_id")
    return snapshots.withColumn(
        "served_total", F.sum("snapshot_total").over(cumulative_window)
    )
