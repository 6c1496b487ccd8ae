"""Click messages: JSON objects such as `{"movieId":7,"timestamp":"2025-03-10 08:15:02"}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    size,
    when,
    xxhash64,
)

from reeltide.functions.numbers import null_to_zero, to_long
from reeltide.functions.text import is_full_match
from reeltide.functions.times import (
    PLAIN_TIMESTAMP_PATTERN,
    iso_to_instant,
    ntz_to_utc_timestamp,
    utc_text,
)
from reeltide.operators.frames import with_columns_evaluated_once

MESSAGE_KEY = ["partition_id", "msg_offset"]

# The plain message format: exactly what `encode_clicks` writes. Nearly all traffic matches it.
_BEFORE_ID = '{"movieId":'
_BEFORE_TIME = ',"timestamp":"'
_AFTER_TIME = '"}'
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_PLAIN_MESSAGE_PATTERN = rf"\Q{_BEFORE_ID}\E[1-9]\d*\Q{_BEFORE_TIME}\E{PLAIN_TIMESTAMP_PATTERN}\Q{_AFTER_TIME}\E"
_ENVELOPE_SCHEMA = (
    "items array<struct<movieId: string, timestamp: string>>, broken string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Replace `movie_id` and `click_time` with a JSON `message`, using whole seconds in UTC."""
    message = concat(
        lit(_BEFORE_ID),
        col("movie_id").cast("string"),
        lit(_BEFORE_TIME),
        utc_text(col("click_time")),
        lit(_AFTER_TIME),
    )
    return clicks.withColumn("message", message).drop("movie_id", "click_time")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add `movie_id` and `click_time` (null if invalid) and an `is_object` flag for the payload.

    Plain messages take a fast path that extracts fields by position. Only the others go through
    the JSON parser, which is several times slower.
    """
    payload = col("payload").cast("binary")
    is_plain = col("_plain")
    envelope = col("_envelope")
    text = payload.cast("string")
    staged = messages.withColumn(
        "_plain", is_full_match(text, _PLAIN_MESSAGE_PATTERN)
    ).withColumn(
        "_envelope", when(~is_plain & is_valid_utf8(text), _parse_enveloped(text))
    )
    staged = staged.withColumn("_fields", _unwrap_envelope(envelope, text))
    fields = col("_fields")
    movie_id, click_time = _parse_by_position(payload)
    decoded = with_columns_evaluated_once(
        staged,
        movie_id=when(is_plain, movie_id).otherwise(to_long(fields["movieId"])),
        click_time=when(is_plain, click_time).otherwise(
            iso_to_instant(fields["timestamp"])
        ),
        is_object=when(is_plain, True).otherwise(fields.isNotNull()),
    )
    return decoded.drop("_plain", "_envelope", "_fields")


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Return the valid clicks, with `movie_id` and `click_time` in place of the payload."""
    return decode_messages(messages).filter(_is_click()).drop("payload", "is_object")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return deduplicated invalid messages with payload, rejection reason and delivery count."""
    payload_size = null_to_zero(length("payload"))
    reason = (
        when(payload_size == 0, "empty")
        .when(~col("is_object"), "not_json_object")
        .when(col("movie_id").isNull(), "bad_movie_id")
        .otherwise("bad_timestamp")
    )
    return (
        decode_messages(messages)
        .filter(~_is_click())
        .groupBy(
            *MESSAGE_KEY,
            reason.alias("reason"),
            payload_size.alias("payload_bytes"),
            "payload",
        )
        .agg(count("*").alias("deliveries"))
    )


def clicks_per_movie(clicks: DataFrame) -> DataFrame:
    """Return the exact click count for each movie."""
    return clicks.groupBy("movie_id").agg(count("*").alias("click_count"))


def _is_click() -> Column:
    return col("movie_id").isNotNull() & col("click_time").isNotNull()


def _parse_by_position(payload: Column) -> tuple[Column, Column]:
    """Extract the movie id and click time from a plain message by byte offset."""
    suffix_length = _TIME_LENGTH + len(_AFTER_TIME)
    id_length = length(payload) - len(_BEFORE_ID + _BEFORE_TIME) - suffix_length
    id_text = payload.substr(lit(len(_BEFORE_ID) + 1), id_length).cast("string")
    time_text = payload.substr(-suffix_length, _TIME_LENGTH).cast("string")
    return id_text.try_cast("bigint"), ntz_to_utc_timestamp(
        time_text.try_cast("timestamp_ntz")
    )


def _parse_enveloped(text: Column) -> Column:
    """Parse the text as an array element between two sentinels.

    Without this envelope, Spark would ignore trailing garbage after a JSON object.
    """
    sentinel = concat(lit('{"movieId":'), _hash_sentinel(text), lit("}"))
    wrapped = concat(
        lit('{"items":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
    )
    return from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def _unwrap_envelope(envelope: Column, text: Column) -> Column:
    """Return the single element between the sentinels, or null if the envelope is invalid."""
    first, content, last = (get(envelope["items"], index) for index in range(3))
    sentinels_match = (first["movieId"] == _hash_sentinel(text)) & (
        last["movieId"] == first["movieId"]
    )
    is_well_formed = envelope["broken"].isNull() & (size(envelope["items"]) == 3)
    return when(is_well_formed & sentinels_match, content)


def _hash_sentinel(text: Column) -> Column:
    """Hash the text into a sentinel that it cannot forge by closing or reopening the envelope."""
    return xxhash64(text).cast("string")
