"""Timestamp parsing and UTC calendar arithmetic."""

import re
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    when,
)

from reeltide.functions.text import is_full_match

UTC = "Z"
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"Z|[+-]\d\d:\d\d"
_TIMESTAMP_NTZ_PATTERN = rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d++)?"
PLAIN_TIMESTAMP_PATTERN = f"{_DATE_PATTERN} {_TIME_PATTERN}"


def parse_plain_timestamp(text: Column, zone: str = UTC) -> Column:
    """Exactly `yyyy-MM-dd HH:mm:ss` in `zone` (`+08:00`, `Asia/Shanghai`), else null."""
    _validate_timezone(zone)
    text_with_zone = concat(text, lit(f" {zone}"))
    return when(
        is_full_match(text, PLAIN_TIMESTAMP_PATTERN),
        text_with_zone.try_cast("timestamp"),
    )


def iso_to_instant(text: Column) -> Column:
    """Parse an ISO date with optional time, fraction and offset (defaults: midnight and UTC)."""
    text_with_zone = (
        when(is_full_match(text, _TIMESTAMP_NTZ_PATTERN), concat(text, lit(UTC)))
        .when(
            is_full_match(text, f"{_TIMESTAMP_NTZ_PATTERN}(?:{_OFFSET_PATTERN})"), text
        )
        .when(is_full_match(text, _DATE_PATTERN), concat(text, lit(f" 00:00:00{UTC}")))
    )
    return text_with_zone.try_cast("timestamp")


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a whole-second TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    since_epoch = (timestamp_ntz - expr(_EPOCH)).cast("interval second")
    return timestamp_seconds(since_epoch.cast("bigint"))


def utc_text(instant: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    return (expr(_EPOCH) + time_bucket_index(instant, 1).cast("interval second")).cast(
        "string"
    )


def time_bucket_index(instant: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, using buckets of `seconds` counted from the epoch."""
    micros = unix_micros(instant)
    bucket_micros = lit(seconds * 1_000_000)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(time_bucket_index(instant, HOUR_SECONDS) * HOUR_SECONDS)


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket_index(instant, DAY_SECONDS).cast("int"))


def _validate_timezone(zone: str) -> None:
    """Raise on an unknown time zone, which would otherwise make every timestamp parse as null."""
    if re.fullmatch(r"Z|(UTC)?[+-](0\d|1[0-7]):[0-5]\d", zone):
        return
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError) as error:
        raise ValueError(f"unknown time zone: {zone!r}") from error
