"""Streaming windowed click counts from the click topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, unix_micros, unix_millis
from pyspark.sql.streaming import StreamingQuery

from reeltide import schemas
from reeltide.operators.catalog import with_category
from reeltide.operators.clicks import parse_clicks
from reeltide.operators.trending import (
    WINDOW_SIZE,
    WINDOW_SLIDE,
    sort_by_click_count,
    window_counts,
)
from reeltide.reporting import report
from reeltide.sources.ranking_tables import open_ranking_table
from reeltide.sources.scratch import scratch_path
from reeltide.sources.tables import KeyedTable, read_table
from reeltide.sources.topics import open_topic
from reeltide.streaming.runner import (
    DEFAULT_TRIGGER,
    StreamConfig,
    start_foreach_batch,
    start_sink,
    start_upserts,
    apply_trigger,
)

# Observation name for the per-batch arrival time metrics in the trending job's progress reports.
ARRIVALS = "arrivals"


def read_message_stream(spark: SparkSession, setup: StreamConfig) -> DataFrame:
    """Read the source topic as a stream of raw records."""
    return open_topic(spark, setup.source, setup.source_options).stream()


def read_click_stream(spark: SparkSession, setup: StreamConfig) -> DataFrame:
    """Read click events from the source topic, silently dropping other messages."""
    return parse_clicks(read_message_stream(spark, setup))


def start_trending(
    spark: SparkSession,
    setup: StreamConfig,
    window: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    debug_rows: int = 20,
    target_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Count clicks in sliding windows and append each complete snapshot to the ranking table.

    There is no watermark: late clicks are always counted and state is never evicted, so snapshots
    keep growing. For an unbounded topic, `start_window_upsert` and `start_closed_windows` cost
    less per batch.
    """
    table = open_ranking_table(spark, setup.target, target_options)
    table.create()

    def report_snapshot(snapshot_df: DataFrame, batch_id: int, row_count: int) -> None:
        sorted_df = sort_by_click_count(snapshot_df) if debug_rows else None
        report(f"snapshot {batch_id}: {row_count} rows", sorted_df, debug_rows)

    arrival_ms = unix_millis("arrived_at")
    messages_df = read_message_stream(spark, setup).observe(
        ARRIVALS, F.min(arrival_ms).alias("oldest"), avg(arrival_ms).alias("mean")
    )
    counts_df = window_counts(parse_clicks(messages_df), window, slide)
    has_batches = bool(table.batch_ids())
    return start_foreach_batch(
        counts_df,
        table.append,
        setup,
        mode="complete",
        target_filled=has_batches,
        then=report_snapshot,
    )


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the window counts from the latest completed batch."""
    return open_ranking_table(spark, path).latest()


def start_watching(
    spark: SparkSession,
    source: str,
    window: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    trigger: str = DEFAULT_TRIGGER,
    sink: str = "console",
) -> StreamingQuery:
    """Show a topic's window counts after each batch, highest first, without persisting them."""
    counts_df = window_counts(
        parse_clicks(open_topic(spark, source).stream()), window, slide
    )
    writer = (
        sort_by_click_count(counts_df)
        .writeStream.outputMode("complete")
        .queryName("hottest_windows")
    )
    writer = writer.option("checkpointLocation", scratch_path(spark))
    return apply_trigger(writer, trigger).start(format=sink, truncate=False)


def start_window_upsert(
    spark: SparkSession,
    setup: StreamConfig,
    window: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> StreamingQuery:
    """Maintain a table of current window counts, upserting only the rows each batch changes."""
    counts_df = window_counts(read_click_stream(spark, setup), window, slide)
    return start_upserts(
        counts_df, _get_current_windows_table(spark, setup.target), setup
    )


def read_current_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current click count for each window and movie."""
    return _get_current_windows_table(spark, path).read()


def start_closed_windows(
    spark: SparkSession,
    setup: StreamConfig,
    window: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    lateness: str = "10 minutes",
    max_lead_seconds: int = 60,
) -> StreamingQuery:
    """Append each window once and evict its state when event time is `lateness` past its end.

    Clicks timestamped more than `max_lead_seconds` after their arrival are dropped first, because
    a single one would advance the watermark and close earlier windows prematurely.
    """
    lead_micros = unix_micros("click_time") - unix_micros("arrived_at")
    valid_clicks_df = read_click_stream(spark, setup).filter(
        lead_micros <= max_lead_seconds * 1_000_000
    )
    counts_df = window_counts(
        valid_clicks_df.withWatermark("click_time", lateness), window, slide
    )
    writer = (
        counts_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", setup.target)
    )
    return start_sink(spark, writer, setup)


def read_closed_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the final counts of the windows closed so far."""
    return spark.read.schema(schemas.WINDOW_COUNTS).parquet(path)


def start_category_windows(
    spark: SparkSession,
    setup: StreamConfig,
    catalog: str,
    window: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> StreamingQuery:
    """Count clicks per sliding window and category, reloading the catalog for each batch.

    Clicks are pre-aggregated per movie before the catalog join, so a hot key cannot skew it.
    """
    table = _get_category_windows_table(spark, setup.target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        movies_df = read_table(spark, catalog, schemas.MOVIES)
        movie_counts_df = with_category(
            window_counts(batch_df, window, slide), movies_df
        )
        totals_df = movie_counts_df.groupBy(table.keys).agg(
            F.sum("click_count").alias("click_count")
        )
        table.upsert(totals_df, batch_id)

    clicks_df = read_click_stream(spark, setup).select("movie_id", "click_time")
    return start_foreach_batch(
        clicks_df, upsert_batch, setup, target_filled=table.exists()
    )


def read_category_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current click count for each window and category, including the null category."""
    return _get_category_windows_table(spark, path).read()


def _get_current_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.WINDOW_COUNTS, ["window_start", "movie_id"])


def _get_category_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "window_start timestamp, window_end timestamp, category string, click_count bigint"
    keys = ["window_start", "window_end", "category"]
    return KeyedTable(spark, path, schema, keys, additive=True)
