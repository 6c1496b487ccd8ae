"""Operators for the movie catalog (movie_id, title, category), where ids may be null or repeat."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from reeltide.functions.text import empty_to_null
from reeltide.operators.frames import upsert
from reeltide.operators.joins import join_lookup, join_salted


def deduplicate_catalog(movies: DataFrame) -> DataFrame:
    """Return one row per movie id, with its minimum non-empty title and category."""
    aggregates = [
        F.min(empty_to_null(col(name))).alias(name) for name in ("title", "category")
    ]
    return (
        movies.filter(col("movie_id").isNotNull()).groupBy("movie_id").agg(*aggregates)
    )


def with_title(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the `title` of each row's movie, null if unknown. No rows are dropped or duplicated."""
    return _with_catalog_column(df, movies, "title")


def with_category(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the `category` of each row's movie, null if unknown. No rows are dropped or duplicated."""
    return _with_catalog_column(df, movies, "category")


def categorise_ratings(
    ratings: DataFrame, movies: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `category` like `with_category`, using a salted join for unaggregated ratings."""
    categories = deduplicate_catalog(movies).select("movie_id", "category")
    return join_salted(ratings, categories, "movie_id", "left", keys_from=keys_from)


def join_all_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join titles without deduplication, so a row appears once per matching catalog row."""
    joined = df.join(movies.select("movie_id", "title"), "movie_id", "left")
    return joined.select(*df.columns, "title")


def get_latest_entries(delivery: DataFrame) -> DataFrame:
    """Deduplicate a delivery's valid lines to the last per movie, even if its values are empty."""
    latest = F.max(struct("file_name", "line_no", "title", "category")).alias("last")
    return (
        delivery.groupBy("movie_id")
        .agg(latest)
        .select("movie_id", "last.title", "last.category")
    )


def merge_catalog(movies: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery's latest entry for each movie into the deduplicated catalog."""
    return upsert(
        deduplicate_catalog(movies), get_latest_entries(delivery), ["movie_id"]
    )


def _with_catalog_column(df: DataFrame, movies: DataFrame, column: str) -> DataFrame:
    lookup = deduplicate_catalog(movies).select("movie_id", column)
    return join_lookup(df, lookup, "movie_id").select(*df.columns, column)
