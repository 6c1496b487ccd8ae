"""Exploratory analysis of ratings by category, movie, user and month.

Every operator expects valid ratings and the raw catalog. Ratings are pre-aggregated before a
shuffle, salted, or partitioned by user-movie pair to avoid skew from popular movies or heavy users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    grouping,
    inline,
    lag,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.operators.catalog import (
    deduplicate_catalog,
    categorise_ratings,
    with_category,
)
from reeltide.operators.clicks import clicks_per_movie
from reeltide.operators.frames import (
    union_users_and_movies,
    repartition_by_row_count,
    combine_summaries,
    global_sum,
)
from reeltide.operators.ranking import TIE_DECIMALS, rank_by_count, top_k
from reeltide.operators.ratings import (
    PAIR_KEY,
    latest_ratings,
    rated_pairs,
    rating_cells,
    with_month,
)
from reeltide.sources.scratch import materialize


def sparsity(pairs: Column, users: Column, movies: Column) -> Column:
    """Return the fraction of empty cells in a user-movie matrix, or null if it has no cells."""
    return 1 - try_divide(pairs, users.cast("double") * movies)


def category_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute movie count, rated movie count, rating count and mean rating per catalog category."""
    movie_stats = ratings.groupBy("movie_id").agg(*_partial_aggregates())
    catalog_stats = deduplicate_catalog(movies).join(movie_stats, "movie_id", "left")
    return catalog_stats.groupBy("category").agg(
        F.count("*").alias("movie_count"),
        F.count("rating_count").alias("rated_movies"),
        *_final_aggregates(),
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating and rater counts, mean, range and stddev per catalog movie, rated or not."""
    agg_funcs = {
        "mean_rating": avg,
        "min_rating": F.min,
        "max_rating": F.max,
        "rating_spread": stddev_pop,
    }
    movie_stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        count_distinct("user_id").alias("rater_count"),
        *(agg_func("rating").alias(name) for name, agg_func in agg_funcs.items()),
    )
    counts = [
        null_to_zero(name).alias(name) for name in ("rating_count", "rater_count")
    ]
    catalog_stats = deduplicate_catalog(movies).join(movie_stats, "movie_id", "left")
    return catalog_stats.select("movie_id", "title", *counts, *agg_funcs)


def user_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's rating statistics and most frequently rated category."""
    pair_stats = ratings.groupBy(PAIR_KEY).agg(
        *_partial_aggregates(),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    # A user has at most one row per movie, so both aggregations can share one shuffle by user.
    pair_stats = categorise_ratings(pair_stats, movies, keys_from=ratings).repartition(
        "user_id"
    )
    sums = [F.sum(name).alias(name) for name in ("rating_count", "rating_sum")]
    min_max = [
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    ]
    per_user_category = pair_stats.groupBy("user_id", "category").agg(
        *sums, *min_max, F.count("*").alias("movie_count")
    )
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("rating_count"), "category")
    )
    rating_count, mean_rating = _final_aggregates()
    return per_user_category.groupBy("user_id").agg(
        rating_count,
        F.sum("movie_count").alias("movie_count"),
        mean_rating,
        *min_max,
        F.min(category_sort_key)["category"].alias("top_category"),
    )


def matrix_sparsity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating matrix sparsity for each `basis`: `rated` movies and the full `catalog`."""
    # The user and movie counts both reuse the shuffle that deduplicates the pairs.
    pairs = rated_pairs(ratings)
    rater_counts = pairs.groupBy("movie_id").agg(F.count("*").alias("raters"))
    catalog = deduplicate_catalog(movies).select("movie_id", lit(True).alias("listed"))
    basis_structs = [
        struct(
            lit(basis).alias("basis"),
            F.count(marker).alias("movie_count"),
            null_to_zero(F.sum(when(col(marker).isNotNull(), col("raters")))).alias(
                "pair_count"
            ),
        )
        for basis, marker in (("rated", "raters"), ("catalog", "listed"))
    ]
    counts = combine_summaries(
        pairs.groupBy("user_id")
        .count()
        .agg(count_if(col("count") > 0).alias("user_count")),
        rater_counts.join(catalog, "movie_id", "full").agg(
            array(*basis_structs).alias("bases")
        ),
    ).select("user_count", inline("bases"))
    sparsity_col = sparsity(col("pair_count"), col("user_count"), col("movie_count"))
    return counts.select(
        "basis",
        "user_count",
        "movie_count",
        "pair_count",
        sparsity_col.alias("sparsity"),
    )


def star_distribution(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and share per half-star bucket, by category and `overall`."""
    star_level = (floor(col("rating") * 2 + 0.5) / 2).alias("star_level")
    per_movie = ratings.groupBy("movie_id", star_level).agg(
        F.count("*").alias("rating_count")
    )
    histogram = (
        with_category(per_movie, movies)
        .rollup("star_level", "category")
        .agg(
            (grouping("category") == 1).alias("overall"),
            F.sum("rating_count").alias("rating_count"),
        )
        .filter(col("star_level").isNotNull())
    )
    total = F.sum("rating_count").over(Window.partitionBy("overall", "category"))
    share = (col("rating_count") / total).alias("rating_share")
    return histogram.select("overall", "category", "star_level", "rating_count", share)


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """Compute rating count, mean rating, and active, new and retained users per UTC month."""
    user_months = (
        with_month(ratings)
        .groupBy("user_id", "month_start")
        .agg(*_partial_aggregates())
    )
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    user_months = user_months.withColumn(
        "last_seen", lag("month_start").over(user_window)
    )
    return user_months.groupBy("month_start").agg(
        *_final_aggregates(),
        F.count("*").alias("active_users"),
        count_if(col("last_seen").isNull()).alias("new_users"),
        count_if(add_months("last_seen", 1) == col("month_start")).alias(
            "retained_users"
        ),
    )


def top_rated_by_category(
    ratings: DataFrame, movies: DataFrame, size: int = 10, prior_votes: int = 10
) -> DataFrame:
    """Return the top movies per category by the Bayesian average of each user's latest rating.

    Every movie gets `prior_votes` votes at the global mean, so a few high ratings cannot dominate.
    """
    votes = latest_ratings(ratings).groupBy("movie_id").agg(*_partial_aggregates())
    votes = materialize(votes.withColumnRenamed("rating_count", "vote_count"))
    global_mean = global_sum(votes, "rating_sum") / global_sum(votes, "vote_count")
    damped_mean = (col("rating_sum") + global_mean * prior_votes) / (
        col("vote_count") + prior_votes
    )
    categorised = deduplicate_catalog(movies).filter(col("category").isNotNull())
    scored = votes.withColumn("damped_mean", damped_mean).join(categorised, "movie_id")
    order = [F.round("damped_mean", TIE_DECIMALS).desc(), "movie_id"]
    return top_k(scored, size, order, within=["category"]).select(
        "category", "place", "movie_id", "title", "vote_count", "damped_mean"
    )


def entity_degrees(pairs: DataFrame) -> DataFrame:
    """Count the distinct pairs per user and per movie, as (side, member_id, degree)."""
    degree = F.count("*").alias("degree")
    return union_users_and_movies(
        pairs.groupBy("user_id").agg(degree), pairs.groupBy("movie_id").agg(degree)
    )


def long_tail(ratings: DataFrame) -> DataFrame:
    """Compute the degree distribution per side, with cumulative shares at or above each degree.

    The cumulative sums run over distinct degrees, of which there are at most sqrt(2n) for n pairs.
    """
    degrees = entity_degrees(rated_pairs(ratings))
    histogram = degrees.groupBy("side", "degree").agg(
        F.count("*").alias("member_count")
    )
    side_window = Window.partitionBy("side")

    def cumulative_share(weight: Column) -> Column:
        return F.sum(weight).over(side_window.orderBy(desc("degree"))) / F.sum(
            weight
        ).over(side_window)

    return histogram.withColumns(
        {
            "member_share": cumulative_share(col("member_count")),
            "pair_share": cumulative_share(col("member_count") * col("degree")),
        }
    )


def category_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's rating share per category and its lift over the global share.

    `mean_gap` is the user's mean rating in the category minus their mean across all categories.
    """
    categorised = categorise_ratings(ratings, movies).filter(
        col("category").isNotNull()
    )
    per_user_category = materialize(
        categorised.groupBy("user_id", "category").agg(*_partial_aggregates())
    )
    totals = materialize(
        per_user_category.groupBy("category").agg(F.sum("rating_count").alias("size"))
    )
    baseline = totals.select(
        "category", (col("size") / global_sum(totals, "size")).alias("usual_share")
    )
    user_window = Window.partitionBy("user_id")
    user_count = F.sum("rating_count").over(user_window)
    user_sum = F.sum("rating_sum").over(user_window)
    mean = col("rating_sum") / col("rating_count")
    per_user_category = per_user_category.withColumns(
        {
            "mean_rating": mean,
            "rating_share": col("rating_count") / user_count,
            "mean_gap": mean - user_sum / user_count,
        }
    )
    lift = (col("rating_share") / col("usual_share")).alias("lift")
    return per_user_category.join(baseline, "category").select(
        "user_id",
        "category",
        "rating_count",
        "mean_rating",
        "rating_share",
        lift,
        "mean_gap",
    )


def compare_clicks_and_ratings(clicks: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return click and rating counts, their ranks and the mean rating per clicked or rated movie."""
    rating_stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"), avg("rating").alias("mean_rating")
    )
    movie_stats = clicks_per_movie(clicks).join(rating_stats, "movie_id", "full")
    movie_stats = materialize(movie_stats.fillna(0, ["click_count", "rating_count"]))
    movie_stats = rank_by_count(movie_stats, "click_count", "click_place")
    return rank_by_count(movie_stats, "rating_count", "rating_place")


def dimension_reports(ratings: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """Compute the same metrics for `all` ratings and per `category`, `movie` and `user`.

    The raw ratings are aggregated once. Because a movie has one category, distinct counts can be
    rolled up from two smaller tables: totals per movie, and totals per user and category.
    """
    pair_stats = materialize(
        rating_cells(ratings).select(*PAIR_KEY, "rating_count", "rating_sum")
    )
    row_count = pair_stats.count()
    pair_stats = categorise_ratings(pair_stats, movies).withColumn("pair_count", lit(1))
    sums = [
        F.sum(name).alias(name) for name in ("rating_count", "rating_sum", "pair_count")
    ]
    per_movie = materialize(pair_stats.groupBy("movie_id", "category").agg(*sums))
    by_user = repartition_by_row_count(pair_stats, "user_id", count=row_count)
    per_user_category = materialize(by_user.groupBy("user_id", "category").agg(*sums))

    user_count = F.count("*").alias("user_count")
    movie_count = F.count("*").alias("movie_count")
    rater_counts = per_user_category.groupBy(
        col("category").alias("rated_category")
    ).agg(user_count)
    per_category = per_movie.groupBy("category").agg(*sums, movie_count)
    per_category = per_category.join(
        rater_counts, col("category").eqNullSafe(col("rated_category"))
    )
    per_user = materialize(
        repartition_by_row_count(per_user_category, "user_id")
        .groupBy("user_id")
        .agg(*sums)
    )
    overall = combine_summaries(
        per_movie.agg(*sums, movie_count), per_user.agg(user_count)
    )
    one = lit(1).cast("bigint")
    pair_count = col("pair_count")
    count_cols = col("user_count"), col("movie_count")
    return {
        "all": _build_report(overall.filter(pair_count > 0), lit(None), *count_cols),
        "category": _build_report(per_category, col("category"), *count_cols),
        "movie": _build_report(
            per_movie, col("movie_id"), users=pair_count, movies=one
        ),
        "user": _build_report(per_user, col("user_id"), users=one, movies=pair_count),
    }


def _build_report(
    totals: DataFrame, member: Column, users: Column, movies: Column
) -> DataFrame:
    return totals.select(
        member.cast("string").alias("member"),
        "rating_count",
        (col("rating_sum") / col("rating_count")).alias("mean_rating"),
        users.alias("user_count"),
        movies.alias("movie_count"),
        sparsity(col("pair_count"), users, movies).alias("sparsity"),
    )


def _partial_aggregates() -> list[Column]:
    """Return rating count and sum expressions, which can be rolled up to a coarser grain."""
    return [F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")]


def _final_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates into a rating count and mean."""
    count = F.sum("rating_count")
    mean = F.sum("rating_sum") / count
    return [null_to_zero(count).alias("rating_count"), mean.alias("mean_rating")]
