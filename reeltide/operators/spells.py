"""Click sessionization: a movie's session ends when the time between clicks exceeds the gap.

A click interval has the schema (movie_id, first_click, last_click, click_count).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    unix_micros,
    unix_seconds,
    when,
)

from reeltide.functions.times import DAY_SECONDS, time_bucket_index

GAP_SECONDS = 10


def bucket_clicks(clicks: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Aggregate clicks into one interval per movie and time bucket (`slot`).

    Buckets are `gap_seconds` wide, so a bucket's clicks always belong to the same session.
    Unlike a session window, this is a plain aggregation: it spreads a hot movie over many keys,
    and a streaming query can update it from out-of-order clicks without a watermark.
    """
    return clicks.groupBy(
        "movie_id", time_bucket_index("click_time", gap_seconds).alias("slot")
    ).agg(
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
        count("*").alias("click_count"),
    )


def sessionize_clicks(
    buckets: DataFrame, gap_seconds: int = GAP_SECONDS, min_clicks: int = 5
) -> DataFrame:
    """Merge time buckets into sessions and keep those with at least `min_clicks` clicks.

    Buckets are first merged within each day. Only intervals near midnight are merged across days.
    """
    daily_buckets = buckets.withColumn(
        "day", time_bucket_index("first_click", DAY_SECONDS)
    )
    intervals = _merge_intervals(daily_buckets, gap_seconds)
    # The previous day's last bucket can extend up to one gap into this day.
    midnight = col("day") * DAY_SECONDS
    margin = 2 * gap_seconds
    is_within_day = (unix_seconds("first_click") > midnight + margin) & (
        unix_seconds("last_click") < midnight + DAY_SECONDS - margin
    )
    has_min_clicks = col("click_count") >= min_clicks
    candidates = intervals.filter(has_min_clicks | ~is_within_day).withColumn(
        "day", when(is_within_day, col("day"))
    )
    return _merge_intervals(candidates, gap_seconds).filter(has_min_clicks).drop("day")


def _merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge intervals at most `gap_seconds` apart per movie and `day`. Null days form one group."""
    movie_day_window = Window.partitionBy("movie_id", "day").orderBy("first_click")
    idle_micros = unix_micros("first_click") - unix_micros(
        lag("last_click").over(movie_day_window)
    )
    flagged = intervals.withColumn("opens", idle_micros > gap_seconds * 1_000_000)
    with_session_ids = flagged.withColumn(
        "spell", count_if("opens").over(movie_day_window)
    )
    merged = with_session_ids.groupBy("movie_id", "day", "spell").agg(
        F.min("first_click").alias("first_click"),
        F.max("last_click").alias("last_click"),
        F.sum("click_count").alias("click_count"),
    )
    return merged.drop("spell")
