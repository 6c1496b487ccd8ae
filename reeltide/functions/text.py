"""String predicates and conversions."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
