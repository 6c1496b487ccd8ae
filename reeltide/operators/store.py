"""Operators for the recommendation store: (row_key, packed), one string cell per user id string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    trim,
    when,
)

from reeltide.functions.display import movie_label, shown_score, stars
from reeltide.functions.numbers import null_to_zero
from reeltide.functions.packed import (
    is_readable,
    is_valid_entry,
    pack_entries,
    parse_entries,
    parse_valid_entries,
)
from reeltide.functions.text import is_full_match, empty_to_null
from reeltide.functions.times import utc_hour
from reeltide.operators.catalog import with_title
from reeltide.operators.frames import with_columns_evaluated_once
from reeltide.operators.joins import join_salted
from reeltide.operators.ranking import with_row_number
from reeltide.operators.ratings import MAX_EPOCH_SECONDS
from reeltide.operators.recommendations import (
    LIST_SIZE,
    sort_entries_by_score,
    first_k_movies,
    nest_recommendations,
)


def row_key(user_id: Column) -> Column:
    """Cast a user id to a row key. Keys compare as strings, so `01` does not match user 1."""
    return user_id.cast("string").alias("row_key")


def parse_request_key(raw_key: Column) -> Column:
    """Trim spaces from a request key. Return null unless it is ASCII digits and not all zeros."""
    return when(is_full_match(raw_key, r" *+0*+[1-9]\d*+ *+"), trim(raw_key)).alias(
        "row_key"
    )


def pack_recommendations(recs: DataFrame) -> DataFrame:
    """Serialize flat recommendations with titles into one store row per user."""
    packed = pack_entries(col("recs")).alias("packed")
    return nest_recommendations(recs).select(row_key(col("user_id")), packed)


def unpack_store(store: DataFrame) -> DataFrame:
    """Explode each cell into one row per readable entry, skipping only the malformed entries."""
    other_cols = [name for name in store.columns if name != "packed"]
    entries = posexplode(parse_valid_entries(col("packed"))).alias("index", "entry")
    return store.select(*other_cols, entries).select(
        *other_cols,
        "entry.entry_no",
        (col("index") + 1).alias("rec_rank"),
        "entry.movie_id",
        empty_to_null(col("entry.title")).alias("title"),
        "entry.score",
    )


def unreadable_entries(store: DataFrame) -> DataFrame:
    """Return the row key, position and raw text of the entries that `unpack_store` skips."""
    entries = _explode_entries(store).filter(~is_readable(col("entry")))
    return entries.select("row_key", "entry.entry_no", "entry.text")


def repair_titles(store: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every recoverable entry with its catalog title.

    `recovered` flags entries that lookups skip because the title contains a colon. `retitled`
    flags entries whose stored title is stale.
    """
    entries = _explode_entries(store).filter(is_valid_entry(col("entry")))
    stored_title = col("entry.title").alias("stored_title")
    entries = entries.select(
        "row_key", "entry.entry_no", "entry.movie_id", "entry.score", stored_title
    )
    return with_title(entries, movies).withColumns(
        {
            "recovered": col("stored_title").contains(":"),
            "retitled": col("title").isNotNull()
            & (col("title") != col("stored_title")),
        }
    )


def list_users(store: DataFrame) -> DataFrame:
    """Return all keys with their row number (`place`) in lexicographic order, e.g. 100 before 2."""
    return with_row_number(store.select("row_key"), ["row_key"])


def lookup(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up (request_id, user_key) requests and format the matching entries for display."""
    request_keys = requests.select("request_id", parse_request_key(col("user_key")))
    return _format_for_display(
        join_salted(request_keys, store, "row_key").select("request_id", "packed")
    )


def lookup_records(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up (request_id, user_key) requests in a typed store of (user_id, recs)."""
    request_keys = requests.select("request_id", parse_request_key(col("user_key")))
    matched = join_salted(
        request_keys, store.select(row_key(col("user_id")), "*"), "row_key"
    )
    entries = matched.select("request_id", "user_id", inline("recs"))
    return entries.select(
        "request_id", "rec_rank", "user_id", "movie_id", "title", "score"
    )


def with_expiry_status(store: DataFrame, ratings: DataFrame, cutoff: int) -> DataFrame:
    """Add each key's `last_rated_at` from the valid ratings and a `kept` or `expired` outcome.

    A key expires if it has no ratings or its latest in-range timestamp is before `cutoff`.
    """
    valid_rated_at = when(
        col("rated_at").between(1, MAX_EPOCH_SECONDS), col("rated_at")
    )
    last_activity = ratings.groupBy("user_id").agg(
        F.max(valid_rated_at).alias("last_rated_at")
    )
    is_expired = col("user_id").isNull() | (col("last_rated_at") < cutoff)
    joined = store.join(
        last_activity.select(row_key(col("user_id")), "*"), "row_key", "left"
    )
    outcome = when(is_expired, "expired").otherwise("kept").alias("outcome")
    return joined.select("row_key", "last_rated_at", outcome, "packed")


def lookup_user(store: DataFrame, user_key: str) -> DataFrame:
    """Look up a single raw user key. The key filter is pushed down to the file scan."""
    cell = store.filter(col("row_key") == parse_request_key(lit(user_key)))
    return _format_for_display(cell.select("row_key", "packed"))


def lookup_outcomes(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Count requests per UTC hour and outcome: `invalid`, `unknown`, `empty` or `served`."""
    request_keys = requests.select(
        utc_hour("requested_at").alias("hour_start"), parse_request_key(col("user_key"))
    )
    request_counts = request_keys.groupBy("hour_start", "row_key").agg(
        count("*").alias("requests")
    )
    # Semi-join first so that a small batch of requests can filter the store without shuffling it.
    cells = store.join(
        request_keys.select("row_key").distinct(), "row_key", "left_semi"
    )
    entry_counts = cells.select(
        "row_key", null_to_zero(array_size(parse_valid_entries(col("packed"))))
    )
    num_entries = col("entries")
    outcome = (
        when(col("row_key").isNull(), "invalid")
        .when(num_entries.isNull(), "unknown")
        .when(num_entries == 0, "empty")
        .otherwise("served")
    )
    joined = request_counts.join(
        entry_counts.toDF("row_key", "entries"), "row_key", "left"
    )
    return joined.groupBy("hour_start", outcome.alias("outcome")).agg(
        F.sum("requests").alias("request_count"),
        F.sum(col("requests") * null_to_zero(num_entries)).alias("entry_count"),
    )


def refresh_diff(
    store: DataFrame, candidate_lists: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Count the movies a new run keeps, adds and drops per user, and flag a changed top movie."""
    new, old = col("new"), col("old")
    top_k = with_columns_evaluated_once(
        candidate_lists, new=first_k_movies(sort_entries_by_score(col("recs")), k)
    )
    top_k = top_k.filter(size(new) > 0).select("user_id", row_key(col("user_id")), new)
    stored_movie_ids = parse_valid_entries(coalesce("packed", lit("")))["movie_id"]
    return (
        top_k.join(store, "row_key", "left")
        .withColumn("old", stored_movie_ids)
        .select(
            "user_id",
            size(array_intersect(new, old)).alias("kept_count"),
            size(array_except(new, old)).alias("added_count"),
            size(array_except(old, new)).alias("dropped_count"),
            (~get(new, 0).eqNullSafe(get(old, 0))).alias("top_changed"),
        )
    )


def _explode_entries(store: DataFrame) -> DataFrame:
    return store.select("row_key", explode(parse_entries(col("packed"))).alias("entry"))


def _format_for_display(cells: DataFrame) -> DataFrame:
    score = col("score")
    return unpack_store(cells).select(
        cells.columns[0],
        "rec_rank",
        "movie_id",
        movie_label(col("movie_id"), col("title")).alias("label"),
        score,
        shown_score(score).alias("shown_score"),
        stars(score).alias("stars"),
    )
