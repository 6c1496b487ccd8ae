"""Queries that replay a stored table through a streaming job and return the job's output."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    get,
    lit,
    unix_micros,
    xxhash64,
)

from reeltide.functions.times import DAY_SECONDS, time_bucket_index
from reeltide.jobs.trending import run_trending_path
from reeltide.operators.snapshots import compare_snapshots, cumulative_movie_totals
from reeltide.sources.datasets import load, table_path
from reeltide.sources.ranking_tables import FolderRankingTable
from reeltide.sources.scratch import ScratchDir, scratch_path
from reeltide.streaming import clicks, lookups, ratings, trending
from reeltide.streaming.replay import (
    Replay,
    StreamJob,
    batch_by_arrival,
    batch_by_range,
    replay,
)

RESTART_AT = datetime(2025, 3, 13, tzinfo=timezone.utc)


def trending_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click topic through the trending job and return the latest snapshot."""
    output_path = _replay_clicks(trending.start_trending, spark, data_dir)
    return trending.read_latest_snapshot(spark, output_path)


def trending_stream_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Compare window counts when the trending job stops and after it restarts and catches up."""
    after_stop = (col("arrived_at") >= lit(stop_at)).cast("int")
    with Replay(load(spark, data_dir, "click_messages"), after_stop) as replayer:
        table = FolderRankingTable(spark, replayer.setup.target)
        replayer.run(trending.start_trending, up_to=0)
        snapshot_at_stop = table.latest()
        replayer.run(trending.start_trending)
        return compare_snapshots(snapshot_at_stop, table.latest(), "count_at_stop")


def click_log_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (logs, topic, stream, ranking table) and return the top ten movies."""
    source_path = table_path(data_dir, "click_log_lines")
    with ScratchDir(spark) as scratch:
        topic = scratch.new_path()
        checkpoint = scratch.new_path()
        return run_trending_path(
            spark, source_path, topic, scratch_path(spark), checkpoint
        )


def stream_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative totals per movie when the trending job writes one snapshot a day."""
    arrival_day = time_bucket_index("arrived_at", DAY_SECONDS)
    with Replay(load(spark, data_dir, "click_messages"), arrival_day) as replayer:
        replayer.run(partial(trending.start_trending, debug_rows=0))
    totals = cumulative_movie_totals(
        FolderRankingTable(spark, replayer.setup.target).history()
    )
    day = get(lit(replayer.batches).cast("array<int>"), col("batch_id").cast("int"))
    return totals.select(date_from_unix_date(day).alias("batch_day"), "*").drop(
        "batch_id"
    )


def stream_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upserted counts for one-hour windows that slide every 15 minutes."""
    job = partial(trending.start_window_upsert, window="1 hour", slide="15 minutes")
    return trending.read_current_windows(spark, _replay_clicks(job, spark, data_dir))


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows finalized by the bounded-state trending job after a ten-minute delay."""
    output_path = _replay_clicks(trending.start_closed_windows, spark, data_dir)
    return trending.read_closed_windows(spark, output_path)


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed clicks per sliding window and catalog category."""
    job = partial(
        trending.start_category_windows, catalog=table_path(data_dir, "movies")
    )
    return trending.read_category_windows(spark, _replay_clicks(job, spark, data_dir))


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top ten by actual clicks, with titles, after consuming the whole topic."""
    job = partial(clicks.start_live_board, catalog=table_path(data_dir, "movies"))
    return clicks.read_live_board(spark, _replay_clicks(job, spark, data_dir))


def stream_click_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click archive, with redelivered records deduplicated."""
    return clicks.read_archive(
        spark, _replay_clicks(clicks.start_archive, spark, data_dir)
    )


def stream_hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-movie sessions with at least five clicks and no gap over ten seconds."""
    output_path = _replay_clicks(clicks.start_spell_tracking, spark, data_dir)
    return clicks.read_hot_spells(spark, output_path)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with roughly 1% or more of the streamed clicks, using a fixed-size sketch."""
    output_path = _replay_clicks(clicks.start_heavy_hitters, spark, data_dir)
    return clicks.read_heavy_hitters(spark, output_path)


def stream_movie_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rater count and mean current rating after streaming the rating files."""
    output_path = _replay_ratings(ratings.start_reputation, spark, data_dir)
    return ratings.read_reputation(spark, output_path)


def stream_recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three from the saved movie vectors, refreshed as ratings stream in."""
    vectors_path = table_path(data_dir, "movie_vectors")
    job = partial(ratings.start_recommendation_refresh, movie_vectors=vectors_path)
    return ratings.read_refreshed_lists(spark, _replay_ratings(job, spark, data_dir))


def stream_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of streamed lookups that were served, and of misses by reason."""
    requests = load(spark, data_dir, "rec_requests")
    job = partial(
        lookups.start_lookup_outcomes, store=table_path(data_dir, "rec_store")
    )
    output_path = replay(
        job, requests, batch_by_range(requests, unix_micros("requested_at"))
    )
    return lookups.read_lookup_outcomes(spark, output_path)


def _replay_clicks(job: StreamJob, spark: SparkSession, data_dir: str) -> str:
    messages = load(spark, data_dir, "click_messages")
    return replay(job, messages, batch_by_arrival(messages))


def _replay_ratings(job: StreamJob, spark: SparkSession, data_dir: str) -> str:
    """Replay rating files in arbitrary order, keeping each file within one micro-batch."""
    lines = load(spark, data_dir, "rating_lines")
    return replay(job, lines, batch_by_range(lines, xxhash64("file_name")))
