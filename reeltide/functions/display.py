"""Display formatting for the leaderboard and the recommendation page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, floor, get, greatest, lit

from reeltide.functions.text import empty_to_null

# Chinese for "movie"; prepended to the id when a movie has no title.
LABEL_PREFIX = "电影"
# Medals for the top three leaderboard ranks.
MEDALS = ("gold", "silver", "bronze")


def medal(place: Column) -> Column:
    """Return the medal for a 1-based rank, or null outside the top three."""
    return get(lit(list(MEDALS)), place - 1)


def movie_label(
    movie_id: Column, title: Column | None = None, prefix: str = LABEL_PREFIX
) -> Column:
    """Return the title, falling back to `prefix` plus the id if it is empty or missing."""
    fallback = concat(lit(prefix), movie_id.cast("string"))
    return fallback if title is None else coalesce(empty_to_null(title), fallback)


def shown_score(score: Column) -> Column:
    """Round the score to one decimal place (half away from zero), treating null as 0."""
    return F.round(coalesce(score, lit(0.0)), 1)


def stars(score: Column) -> Column:
    """Round the score to a non-negative whole number of stars. The result is not capped at five."""
    return greatest(floor(score + 0.5), lit(0))
