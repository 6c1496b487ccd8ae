"""Additional click topic consumers: live leaderboard, archive, sessionization and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from reeltide import schemas
from reeltide.functions.times import utc_date
from reeltide.operators.catalog import with_title
from reeltide.operators.clicks import MESSAGE_KEY, clicks_per_movie
from reeltide.operators.heavy_hitters import (
    MAX_COUNTERS,
    SUMMARY_SCHEMA,
    heavy_hitters,
    merge_summary,
)
from reeltide.operators.leaderboards import LEADERBOARD_SIZE, leaderboard
from reeltide.operators.spells import bucket_clicks, sessionize_clicks
from reeltide.sources.files import Folder
from reeltide.sources.tables import (
    KeyedTable,
    NumberedPartitions,
    VersionedTable,
    empty_table,
    read_table,
)
from reeltide.streaming.runner import StreamConfig, start_foreach_batch, start_upserts
from reeltide.streaming.trending import read_click_stream

_LEADERBOARD_SCHEMA = (
    "place int, movie_id bigint, title string, click_count bigint, medal string"
)
_ARCHIVE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, arrived_at timestamp, "
    "movie_id bigint, click_time timestamp, click_day date"
)
_SLOTS_SCHEMA = "movie_id bigint, slot bigint, first_click timestamp, last_click timestamp, click_count bigint"


def start_live_board(
    spark: SparkSession, setup: StreamConfig, catalog: str, size: int = LEADERBOARD_SIZE
) -> StreamingQuery:
    """Maintain a movie leaderboard by valid clicks, with titles. Rewrite it only on change."""
    table = VersionedTable(spark, setup.target)

    def refresh_leaderboard(totals: DataFrame, _batch_id: int) -> None:
        current = table.read(_LEADERBOARD_SCHEMA)
        movies = read_table(spark, catalog, schemas.MOVIES)
        updated = with_title(leaderboard(totals, size), movies).select(current.columns)
        if set(updated.take(size)) != set(current.take(size + 1)):
            table.replace(updated)

    totals = clicks_per_movie(read_click_stream(spark, setup))
    return start_foreach_batch(totals, refresh_leaderboard, setup, mode="complete")


def read_live_board(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed leaderboard."""
    return VersionedTable(spark, path).read(_LEADERBOARD_SCHEMA)


def start_archive(spark: SparkSession, setup: StreamConfig) -> StreamingQuery:
    """Archive each click record exactly once, partitioned by day.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state.
    Instead, each batch is anti-joined against the archive and only new records are appended. This
    also lets a retry complete a partially written batch.
    """
    archive = Folder(spark, setup.target)
    archive.create()

    def append_new_clicks(clicks: DataFrame, _batch_id: int) -> None:
        new_clicks = clicks.distinct().join(
            _find_duplicate_candidates(clicks, archive), MESSAGE_KEY, "left_anti"
        )
        writer = new_clicks.hint("rebalance", "click_day").write.partitionBy(
            "click_day"
        )
        writer.mode("append").parquet(archive.path)

    clicks = read_click_stream(spark, setup).withColumn(
        "click_day", utc_date("click_time")
    )
    return start_foreach_batch(clicks, append_new_clicks, setup)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived clicks with their topic partitions and offsets."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(path).drop("arrived_at")


def start_spell_tracking(spark: SparkSession, setup: StreamConfig) -> StreamingQuery:
    """Track click sessions per movie. A late click may extend or merge sessions."""
    slots = bucket_clicks(read_click_stream(spark, setup))
    return start_upserts(slots, _open_slots_table(spark, setup.target), setup)


def read_hot_spells(spark: SparkSession, path: str, min_clicks: int = 5) -> DataFrame:
    """Return the sessions with at least `min_clicks` clicks received so far."""
    return sessionize_clicks(
        _open_slots_table(spark, path).read(), min_clicks=min_clicks
    )


def start_heavy_hitters(
    spark: SparkSession, setup: StreamConfig, counters: int = MAX_COUNTERS
) -> StreamingQuery:
    """Track the most clicked movies, keeping at most `counters` counters between batches."""
    summaries = NumberedPartitions(spark, setup.target, "batch_id")

    def update_summary(clicks: DataFrame, batch_id: int) -> None:
        merged = merge_summary(
            summaries.latest(SUMMARY_SCHEMA), clicks_per_movie(clicks), counters
        )
        summaries.add(merged, batch_id)

    clicks = read_click_stream(spark, setup).select("movie_id")
    return start_foreach_batch(
        clicks, update_summary, setup, target_filled=bool(summaries.numbers())
    )


def read_heavy_hitters(
    spark: SparkSession, path: str, share: float = 0.01
) -> DataFrame:
    """Return movies that may account for `share` of all clicks so far, with estimated counts."""
    return heavy_hitters(
        NumberedPartitions(spark, path, "batch_id").latest(SUMMARY_SCHEMA), share
    )


def _open_slots_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _SLOTS_SCHEMA, ["movie_id", "slot"])


def _find_duplicate_candidates(clicks: DataFrame, archive: Folder) -> DataFrame:
    """Read possible duplicates: archived rows in the batch's day partitions and arrival range."""
    arrival_micros = unix_micros("arrived_at")
    days, *arrival_range = clicks.agg(
        collect_set("click_day").cast("array<string>"),
        F.min(arrival_micros),
        F.max(arrival_micros),
    ).first()
    partitions = sorted({f"click_day={day}" for day in days} & set(archive.names()))
    if not partitions:
        return empty_table(archive.spark, _ARCHIVE_SCHEMA)
    reader = archive.spark.read.schema(_ARCHIVE_SCHEMA).option("basePath", archive.path)
    archived_clicks = reader.parquet(*(f"{archive.path}/{name}" for name in partitions))
    min_arrival, max_arrival = (timestamp_micros(lit(bound)) for bound in arrival_range)
    return archived_clicks.filter(col("arrived_at").between(min_arrival, max_arrival))
