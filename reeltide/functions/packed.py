"""Serialization of store cells: `id:title:score` entries delimited by `|`, with no escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    format_string,
    get,
    lit,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from reeltide.functions.numbers import is_finite, to_double, to_long

_FLOAT_DIGITS = 9


def score_text(score: Column) -> Column:
    """Format a float as the shortest round-trip decimal with at least one fractional digit.

    Magnitudes below 0.001 or at least 1E7 use scientific notation (`9.5E-4`). In that range, JVMs
    before 19 can print a redundant digit, so each precision is tried in turn.
    """
    candidates = [
        format_string(f"%.{precision}E", score) for precision in range(1, _FLOAT_DIGITS)
    ]
    shortest = coalesce(
        *(when(text.try_cast("float") == score, text) for text in candidates)
    )
    default_text = score.cast("string")
    normalized = regexp_replace(shortest, r"E\+?(-?)0?(\d)", "E$1$2")
    return coalesce(when(default_text.contains("E"), normalized), default_text)


def pack_entries(recs: Column) -> Column:
    """Serialize (movie_id, title, score) structs into one cell. Null titles become empty fields."""

    def pack_entry(rec: Column) -> Column:
        title = coalesce(rec["title"], lit(""))
        return concat_ws(
            ":", rec["movie_id"].cast("string"), title, score_text(rec["score"])
        )

    return array_join(transform(recs, pack_entry), "|")


def parse_entries(cell: Column) -> Column:
    """Parse a cell into an array of (entry_no, text, movie_id, title, score) structs.

    Invalid fields become null and trailing colons are ignored. The title is everything between
    the first and last colon.
    """

    def split_entry(text: Column) -> Column:
        stripped = when(text.endswith(":"), rtrim(text, lit(":"))).otherwise(text)
        return struct(text.alias("text"), split(stripped, ":").alias("fields"))

    def parse_entry(entry: Column, index: Column) -> Column:
        fields = entry["fields"]
        num_title_fields = size(fields) - 2
        return struct(
            (index + 1).alias("entry_no"),
            entry["text"].alias("text"),
            to_long(trim(get(fields, 0))).alias("movie_id"),
            when(
                num_title_fields > 0,
                array_join(F.slice(fields, 2, num_title_fields), ":"),
            ).alias("title"),
            to_double(trim(get(fields, num_title_fields + 1))).alias("score"),
        )

    return transform(transform(split(cell, r"\|"), split_entry), parse_entry)


def is_valid_entry(entry: Column) -> Column:
    """Check whether a parsed entry has an id, a title field and a finite score."""
    has_id_and_title = entry["movie_id"].isNotNull() & entry["title"].isNotNull()
    return has_id_and_title & entry["score"].isNotNull() & is_finite(entry["score"])


def is_readable(entry: Column) -> Column:
    """Check whether an entry is valid and splits on colons into exactly three fields."""
    return is_valid_entry(entry) & ~entry["title"].contains(":")


def parse_valid_entries(cell: Column) -> Column:
    """Parse a cell into the readable entries that a lookup returns, preserving their order."""
    return F.filter(parse_entries(cell), is_readable)
