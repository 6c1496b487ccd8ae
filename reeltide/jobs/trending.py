"""Jobs that query and maintain the ranking table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from reeltide.functions.display import movie_label
from reeltide.functions.times import UTC
from reeltide.jobs.ingest import publish_click_log
from reeltide.operators.deliveries import parse_click_lines
from reeltide.operators.leaderboards import (
    LEADERBOARD_SIZE,
    leaderboard,
    movie_totals,
    sum_non_overlapping_clicks,
)
from reeltide.operators.snapshots import add_counts, compact_history
from reeltide.operators.trending import WINDOW_SIZE, WINDOW_SLIDE, window_counts
from reeltide.sources.csv_files import read_lines
from reeltide.sources.ranking_tables import (
    aggregate_counts,
    open_ranking_table,
    read_leaderboard_counts,
    read_ranking_rows,
)
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import write_table
from reeltide.streaming.runner import AVAILABLE_NOW, StreamConfig
from reeltide.streaming.trending import start_trending


def serve_leaderboard(
    spark: SparkSession,
    source: str,
    size: int = LEADERBOARD_SIZE,
    history: bool = False,
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """Build the leaderboard from a ranking table's latest snapshot or the sum of its `history`.

    A table without batch ids is always aggregated in full.
    """
    counts = read_leaderboard_counts(spark, source, history, source_options)
    leaderboard_df = leaderboard(movie_totals(counts), size)
    return leaderboard_df.withColumn("label", movie_label(col("movie_id")))


def explain_leaderboard(
    spark: SparkSession,
    source: str,
    size: int = LEADERBOARD_SIZE,
    window_seconds: int = 10,
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """Return the leaderboard with actual click counts summed from non-overlapping windows.

    Also supports tables without batch ids: counts never decrease, so a window's current count is
    its maximum stored value.
    """
    leaderboard_df = serve_leaderboard(
        spark, source, size, source_options=source_options
    )
    leaderboard_df = materialize(
        leaderboard_df.select("place", "movie_id", "click_count")
    )
    current_counts = aggregate_counts(
        spark, source, source_options, "max", ["movie_id", "window_start"]
    )
    is_on_leaderboard = col("movie_id").isin(
        [row.movie_id for row in leaderboard_df.collect()]
    )
    actual_counts = (
        current_counts.filter(is_on_leaderboard)
        .groupBy("movie_id")
        .agg(sum_non_overlapping_clicks(window_seconds))
    )
    return leaderboard_df.join(actual_counts, "movie_id").select(
        *leaderboard_df.columns, "true_clicks"
    )


def compact_ranking_table(
    spark: SparkSession,
    source: str,
    target: str,
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """Compact a ranking table's snapshots into one current row per window and movie."""
    return write_table(
        compact_history(read_ranking_rows(spark, source, source_options)), target
    )


def backfill_clicks(
    spark: SparkSession,
    source: str,
    target: str,
    zone: str = UTC,
    window: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    target_options: dict[str, str] | None = None,
) -> DataFrame:
    """Add click log counts to a ranking table's latest snapshot and append it as a new snapshot.

    The snapshot is tagged with a fingerprint of the files, so reruns are idempotent. Do not use a
    table that a stream writes to: streaming snapshots only include clicks from the stream's topic.
    """
    lines = read_lines(spark, source)
    table = open_ranking_table(spark, target, target_options)
    table.create()
    tag = f"backfill-{_fingerprint(lines)}"
    existing_ids = table.batch_ids()
    batch_id = min(table.batch_ids(tag), default=max(existing_ids, default=-1) + 1)
    base_snapshot = table.read(
        [existing_id for existing_id in existing_ids if existing_id < batch_id][-1:]
    )
    counts = materialize(
        add_counts(
            base_snapshot, window_counts(parse_click_lines(lines, zone), window, slide)
        )
    )
    table.append(counts, batch_id, tag)
    return counts


def run_trending_path(
    spark: SparkSession,
    source: str,
    topic: str,
    target: str,
    checkpoint: str,
    size: int = LEADERBOARD_SIZE,
    target_options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish click logs, stream the topic into the ranking table and return the leaderboard.

    Reruns do not republish the same files to a file-based topic.
    """
    publish_click_log(
        spark, source, topic, tag=f"logs-{_fingerprint(read_lines(spark, source))}"
    )
    config = StreamConfig(topic, target, checkpoint, AVAILABLE_NOW)
    start_trending(spark, config, target_options=target_options).awaitTermination()
    snapshot = open_ranking_table(spark, target, target_options).latest()
    return leaderboard(movie_totals(snapshot), size)


def _fingerprint(lines: DataFrame) -> str:
    """Compute a fingerprint of the input file names and contents, independent of row order."""
    count, digest = lines.agg(
        F.count("*"), F.hex(bit_xor(xxhash64(*lines.columns)))
    ).first()
    return f"{count}-{digest}"
