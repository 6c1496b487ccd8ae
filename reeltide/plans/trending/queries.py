"""Queries for window counts and leaderboards, computed in batch."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.jobs import trending as jobs
from reeltide.operators import leaderboards, trending
from reeltide.operators.catalog import with_title
from reeltide.operators.clicks import parse_clicks
from reeltide.operators.deliveries import parse_click_lines
from reeltide.operators.snapshots import audit_history
from reeltide.sources.datasets import load, table_path
from reeltide.sources.ranking_tables import FolderRankingTable
from reeltide.sources.scratch import scratch_path


def topic_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten by window counts, with titles, from a batch read of the stored topic."""
    totals = trending.window_totals(_load_clicks(spark, data_dir))
    return with_title(leaderboards.leaderboard(totals), load(spark, data_dir, "movies"))


def window_counts_hottest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sliding window counts of the stored topic by descending click count."""
    return trending.rank_window_counts(
        trending.window_counts(_load_clicks(spark, data_dir))
    )


def window_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked movies in each window."""
    return leaderboards.window_leaderboards(
        trending.window_counts(_load_clicks(spark, data_dir))
    )


def window_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill logged clicks into a copy of the ranking table and return its latest snapshot."""
    copy_path = scratch_path(spark)
    FolderRankingTable.copy_of(load(spark, data_dir, "ranking_history"), copy_path)
    counts = jobs.backfill_clicks(
        spark, table_path(data_dir, "click_log_lines"), copy_path
    )
    return counts.drop("window_end")


def leaderboard_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's top ten, ranked by counts summed over the entire ranking table."""
    return jobs.serve_leaderboard(
        spark, table_path(data_dir, "ranking_history"), history=True
    )


def leaderboard_true_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by actual clicks and measure the dashboard's overcounts and rank shifts."""
    return leaderboards.true_click_ranking(load(spark, data_dir, "ranking_history"))


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard positions that changed between consecutive snapshots."""
    return leaderboards.snapshot_leaderboard_changes(
        load(spark, data_dir, "ranking_history")
    )


def served_board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions that each snapshot changed on the dashboard's cumulative leaderboard."""
    return leaderboards.cumulative_leaderboard_changes(
        load(spark, data_dir, "ranking_history")
    )


def ranking_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, partial and duplicate snapshot writes, which distort the served leaderboard."""
    return audit_history(load(spark, data_dir, "ranking_history"))


def ranking_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ranking table to one current row per window and movie."""
    source_path = table_path(data_dir, "ranking_history")
    return jobs.compact_ranking_table(spark, source_path, scratch_path(spark))


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most clicked movies, with titles and the previous day's rank."""
    rankings = leaderboards.daily_leaderboards(_load_clicks(spark, data_dir))
    return with_title(rankings, load(spark, data_dir, "movies")).select(
        "click_day", "place", "movie_id", "title", "click_count", "previous_place"
    )


def click_totals_log_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and running click totals per movie across the archived logs and the topic."""
    logged_clicks = parse_click_lines(load(spark, data_dir, "click_log_lines"))
    return trending.daily_totals(logged_clicks, _load_clicks(spark, data_dir))


def trending_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a movie's clicks far exceed its baseline from the previous day."""
    return trending.detect_surges(_load_clicks(spark, data_dir))


def _load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_clicks(load(spark, data_dir, "click_messages"))
