"""Estimate the most clicked movies with a fixed-size summary (Misra and Gries 1982).

A summary is a single row holding the counters, the exact click total, and the maximum undercount
for any movie. With k counters the undercount is at most 1/(k + 1) of all clicks, regardless of
ordering and batching (Agarwal et al. 2012, "Mergeable summaries").
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    inline,
    struct,
    transform,
    when,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.operators.frames import union_by_name, global_sum
from reeltide.operators.leaderboards import leaderboard_order, movie_totals

SUMMARY_SCHEMA = (
    "counters array<struct<movie_id: bigint, click_count: bigint>>, "
    "total_clicks bigint, undercount bigint"
)
MAX_COUNTERS = 1000


def merge_summary(
    summary: DataFrame, counts: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Merge new per-movie click counts into a summary, which may be empty."""
    merged = movie_totals(union_by_name(summary.select(inline("counters")), counts))
    top_counts = merged.orderBy(*leaderboard_order()).limit(counters + 1)
    aggregated = top_counts.agg(
        collect_list(struct("movie_id", "click_count")).alias("counters"),
        null_to_zero(when(count("*") > counters, F.min("click_count"))).alias("cut"),
    )

    def decrement(counter: Column) -> Column:
        return counter.withField("click_count", counter["click_count"] - col("cut"))

    positive_counters = F.filter(
        transform("counters", decrement), lambda counter: counter["click_count"] > 0
    )
    return aggregated.select(
        positive_counters.alias("counters"),
        (global_sum(summary, "total_clicks") + global_sum(counts, "click_count")).alias(
            "total_clicks"
        ),
        (global_sum(summary, "undercount") + col("cut")).alias("undercount"),
    )


def heavy_hitters(summary: DataFrame, min_share: float) -> DataFrame:
    """Return the tracked movies whose upper-bound count reaches `min_share` of all clicks."""
    movies = summary.select(inline("counters"), "total_clicks", "undercount")
    upper_bound = col("click_count") + col("undercount")
    candidates = movies.filter(upper_bound >= floor(col("total_clicks") * min_share))
    return candidates.select(
        "movie_id", col("click_count").alias("estimated_clicks"), "total_clicks"
    )
