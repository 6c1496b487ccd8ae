"""Data quality checks: invalid ratings and catalog rows, and click topic offset gaps and delays."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_distinct,
    count_if,
    floor,
    inline,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.functions.times import utc_hour
from reeltide.operators.clicks import MESSAGE_KEY
from reeltide.operators.frames import union_with_labels
from reeltide.operators.joins import join_lookup
from reeltide.operators.ranking import with_row_number
from reeltide.operators.ratings import has_ids, is_valid_rating
from reeltide.sources.scratch import materialize

FRESHNESS_GOAL_SECONDS = 5
_MICROS_PER_SECOND = 1_000_000
_DELAY_PERCENTILES = {"median_delay": 50, "p99_delay": 99}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, row_count) for each named table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_labels("table_name", counts)


def count_quality_issues(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return twelve quality metrics as (source, check_name, row_count), scanning each table once."""
    rating_stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("ratings"),
        count_if(has_ids()).alias("identified"),
        count_if(~is_valid_rating(col("rating"))).alias("off_scale"),
        count_if(col("rated_at").isNull()).alias("undated"),
        count_distinct("user_id").alias("raters"),
    )
    catalog_stats = movies.groupBy("movie_id").agg(
        F.count("*").alias("listings"),
        count_if(null_to_zero(length("title")) == 0).alias("untitled"),
        count_if(null_to_zero(length("category")) == 0).alias("uncategorised"),
    )
    has_id = col("movie_id").isNotNull()
    rating_count = col("ratings")
    catalog_count = col("listings")
    checks = {
        ("ratings", "all_rows"): rating_count,
        ("ratings", "null_id"): rating_count - col("identified"),
        ("ratings", "bad_rating"): col("off_scale"),
        ("ratings", "null_time"): col("undated"),
        ("ratings", "repeated_pair"): when(has_id, col("identified") - col("raters")),
        ("ratings", "unlisted_movie"): when(
            has_id & catalog_count.isNull(), rating_count
        ),
        ("movies", "all_rows"): catalog_count,
        ("movies", "null_id"): when(~has_id, catalog_count),
        ("movies", "repeated_id"): when(has_id, catalog_count - 1),
        ("movies", "no_title"): col("untitled"),
        ("movies", "no_category"): col("uncategorised"),
        ("movies", "unrated"): when(has_id & rating_count.isNull(), catalog_count),
    }
    results = [
        struct(
            lit(source).alias("source"),
            lit(name).alias("check_name"),
            null_to_zero(F.sum(count)).alias("row_count"),
        )
        for (source, name), count in checks.items()
    ]
    report = rating_stats.join(catalog_stats, "movie_id", "full").agg(
        array(*results).alias("results")
    )
    return report.select(inline("results"))


def offset_runs(messages: DataFrame) -> DataFrame:
    """Find runs of consecutive offsets per partition, with redeliveries and the gap before each.

    A topic has few partitions, so a window per partition would sort a third of it in one task.
    Instead, number all messages globally and group by offset minus row number, which is constant
    within a run (gaps and islands).
    """
    records = messages.groupBy(MESSAGE_KEY).agg((F.count("*") - 1).alias("copies"))
    records = with_row_number(records, MESSAGE_KEY, name="number")
    runs = records.groupBy("partition_id", col("msg_offset") - col("number")).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum("copies").alias("redelivered"),
        F.min("number").alias("first_number"),
        F.max("number").alias("last_number"),
    )
    previous_runs = runs.select(
        "partition_id",
        (col("last_number") + 1).alias("first_number"),
        col("last_offset").alias("offset_before"),
    )
    gap_size = null_to_zero(col("first_offset") - col("offset_before") - 1)
    return runs.join(previous_runs, ["partition_id", "first_number"], "left").select(
        "partition_id",
        "first_offset",
        "last_offset",
        "redelivered",
        gap_size.alias("lost_before"),
    )


def lateness_profile(
    clicks: DataFrame, goal_seconds: int = FRESHNESS_GOAL_SECONDS
) -> DataFrame:
    """Compute early and late click counts and exact delay percentiles (seconds) per arrival hour."""
    delay, count = col("delay"), col("size")
    delay_counts = clicks.groupBy(
        utc_hour("arrived_at").alias("hour_start"),
        (unix_micros("arrived_at") - unix_micros("click_time")).alias("delay"),
    ).agg(F.count("*").alias("size"))
    delay_counts = materialize(delay_counts)
    hourly_stats = delay_counts.groupBy("hour_start").agg(
        F.sum(count).alias("click_count"),
        null_to_zero(F.sum(when(delay < 0, count))).alias("early_count"),
        null_to_zero(
            F.sum(when(delay > goal_seconds * _MICROS_PER_SECOND, count))
        ).alias("late_count"),
        (F.max(delay) / _MICROS_PER_SECOND).alias("max_delay"),
    )
    return hourly_stats.join(_delay_percentiles(delay_counts), "hour_start").select(
        "hour_start",
        "click_count",
        "early_count",
        "late_count",
        *_DELAY_PERCENTILES,
        "max_delay",
    )


def _delay_percentiles(delay_counts: DataFrame) -> DataFrame:
    """Compute exact delay percentiles by sorting only the one-second buckets that contain them.

    This avoids sorting a busy hour in one task: a bucket has at most a million distinct delays.
    """

    def reaches_percentile(running_count: Column, percentile: int) -> Column:
        return running_count * 100 >= col("total") * percentile

    hour_window = Window.partitionBy("hour_start")
    count = col("size")
    prior_count = col("before")
    bucket_keys = ["hour_start", "second"]
    delay_counts = delay_counts.withColumn(
        "second", floor(col("delay") / _MICROS_PER_SECOND)
    )
    buckets = delay_counts.groupBy(bucket_keys).agg(F.sum(count).alias("size"))
    buckets = buckets.withColumns(
        {
            "total": F.sum(count).over(hour_window),
            "before": F.sum(count).over(hour_window.orderBy("second")) - count,
        }
    )
    percentile_flags = [
        ~reaches_percentile(prior_count, percentile)
        & reaches_percentile(prior_count + count, percentile)
        for percentile in _DELAY_PERCENTILES.values()
    ]
    percentile_buckets = buckets.filter(
        array_contains(array(*percentile_flags), True)
    ).drop("size")
    candidates = join_lookup(
        delay_counts, percentile_buckets, bucket_keys, "inner"
    ).withColumn(
        "so_far",
        prior_count
        + F.sum(count).over(Window.partitionBy(bucket_keys).orderBy("delay")),
    )
    return candidates.groupBy("hour_start").agg(
        *(
            (
                F.min(when(reaches_percentile(col("so_far"), percentile), col("delay")))
                / _MICROS_PER_SECOND
            ).alias(name)
            for name, percentile in _DELAY_PERCENTILES.items()
        )
    )
