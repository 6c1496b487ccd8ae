"""Trending metrics: clicks (movie_id, click_time) aggregated by sliding window, hour and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    unix_micros,
    window,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.functions.times import HOUR_SECONDS, time_bucket_index, utc_date, utc_hour
from reeltide.operators.frames import union_by_name
from reeltide.operators.ranking import Order, with_row_number

# Trending windows are ten seconds long and slide every five seconds.
WINDOW_SIZE = "10 seconds"
WINDOW_SLIDE = "5 seconds"


def window_counts(
    clicks: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    group_col: str = "movie_id",
) -> DataFrame:
    """Count clicks per epoch-aligned window [window_start, window_end) and `group_col`.

    Supports both batch and streaming DataFrames.
    """
    windows = clicks.groupBy(window("click_time", size, slide), group_col)
    return windows.agg(count("*").alias("click_count")).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        group_col,
        "click_count",
    )


def window_totals(
    clicks: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Compute each movie's sum of `window_counts` by counting the windows containing each click."""
    size_micros, slide_micros = (
        unix_micros(timestamp_seconds(lit(0)) + expr(f"INTERVAL {duration}"))
        for duration in (size, slide)
    )
    num_windows = ceil(
        (size_micros - pmod(unix_micros("click_time"), slide_micros)) / slide_micros
    )
    return clicks.groupBy("movie_id").agg(F.sum(num_windows).alias("click_count"))


def sort_by_click_count(counts: DataFrame) -> DataFrame:
    """Sort window counts by click count descending, then by window start and movie id."""
    return counts.orderBy(*_click_count_order())


def rank_window_counts(counts: DataFrame) -> DataFrame:
    """Add a global row number (`place`) to the window counts, in `sort_by_click_count` order."""
    return with_row_number(counts, _click_count_order())


def daily_totals(log_clicks: DataFrame, topic_clicks: DataFrame) -> DataFrame:
    """Count log and topic clicks per movie and UTC day, with a combined running total."""
    from_log = col("from_log")
    clicks = union_by_name(
        log_clicks.select("movie_id", "click_time", lit(True).alias("from_log")),
        topic_clicks.select("movie_id", "click_time", lit(False).alias("from_log")),
    )
    daily_counts = clicks.groupBy(
        "movie_id", utc_date("click_time").alias("click_day")
    ).agg(
        count_if(from_log).alias("log_clicks"),
        count_if(~from_log).alias("topic_clicks"),
    )
    cumulative_window = Window.partitionBy("movie_id").orderBy("click_day")
    total_clicks = col("log_clicks") + col("topic_clicks")
    return daily_counts.withColumn(
        "running_clicks", F.sum(total_clicks).over(cumulative_window)
    )


def detect_surges(
    clicks: DataFrame, lookback_hours: int = 24, min_clicks: int = 10, min_lift: int = 5
) -> DataFrame:
    """Find hours when a movie's clicks are at least `min_lift` times its trailing hourly mean."""
    hourly_counts = clicks.groupBy(
        "movie_id", utc_hour("click_time").alias("hour_start")
    ).agg(count("*").alias("click_count"))
    movie_window = Window.partitionBy("movie_id").orderBy(
        time_bucket_index("hour_start", HOUR_SECONDS)
    )
    prior_clicks = null_to_zero(
        F.sum("click_count").over(movie_window.rangeBetween(-lookback_hours, -1))
    )
    projected_clicks = col("click_count") * lookback_hours
    return (
        hourly_counts.withColumn("prior_clicks", prior_clicks)
        .filter(col("click_count") >= min_clicks)
        .filter(projected_clicks >= col("prior_clicks") * min_lift)
        .withColumn("lift", try_divide(projected_clicks, "prior_clicks"))
    )


def _click_count_order() -> Order:
    return [desc("click_count"), "window_start", "movie_id"]
