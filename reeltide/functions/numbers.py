"""Strict numeric parsing that returns null for malformed input instead of raising.

Spark's casts alone are too permissive for validation: they accept `4d`, `NaN` and padded strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from reeltide.functions.text import is_full_match

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
SCIENTIFIC_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE]{INTEGER_PATTERN})?"


def to_long(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def to_double(text: Column, pattern: str = SCIENTIFIC_PATTERN) -> Column:
    """Parse a string that fully matches `pattern` as a double."""
    return when(is_full_match(text, pattern), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check that a number is not infinite or NaN (above infinity in Spark). Nulls propagate."""
    return F.abs(number) < float("inf")


def rounded_sort_key(number: Column, decimals: int | None) -> Column:
    """Build a sort key rounded to `decimals` places, if given, without decimal arithmetic."""
    return number if decimals is None else rint(number * 10.0**decimals)


def null_to_zero(number: Column | str) -> Column:
    """Replace null with zero, e.g. for missing counts after an outer join."""
    return coalesce(number, lit(0))
