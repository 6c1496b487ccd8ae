"""Column expressions for splitting a CSV line into fields.

Spark's CSV parser repairs unclosed quotes and pads short lines without reporting which it did. The
loaders must report an error reason for each invalid line, so they use these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

from reeltide.functions.text import is_full_match

# Possessive quantifiers keep matching linear and avoid stack overflows on long titles.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return null if a quoted field is malformed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(terminated, f"(?:(?:{_FIELD_PATTERN}),)++"),
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def needs_cleaning(line: Column) -> Column:
    """Check whether `field_value` could change any field in the line."""
    return line.contains('"') | line.contains(" ")


def field_value(field: Column) -> Column:
    """Unquote a field, then trim surrounding spaces."""
    return trim(unquote_field(field))


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
