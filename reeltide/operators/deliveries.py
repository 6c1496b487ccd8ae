"""Parse and validate CSV deliveries, given as (file_name, line_no, line_text) rows.

Line 1 of each file is the header. The `validate_*_lines` operators keep all other lines and add a
`status`: `ok`, or the line's first validation error. Typed columns are null for invalid lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

from reeltide.functions.csv import field_value, needs_cleaning, split_fields
from reeltide.functions.numbers import (
    DECIMAL_PATTERN,
    SCIENTIFIC_PATTERN,
    null_to_zero,
    to_double,
    to_long,
)
from reeltide.functions.text import is_full_match, empty_to_null
from reeltide.functions.times import UTC, parse_plain_timestamp
from reeltide.operators.frames import with_columns_evaluated_once
from reeltide.operators.ratings import RATING_COLUMNS, is_valid_rating

OK = "ok"
LINE_KEY = ["file_name", "line_no"]
# Inferable column types in widening order: each holds all values of those before it.
COLUMN_TYPES = ("int", "bigint", "double", "string")


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines of user id, movie id, rating and optional epoch seconds."""
    return _validate_lines(
        lines,
        columns={
            "user_id": to_long(_field_value(0)),
            "movie_id": to_long(_field_value(1)),
            "rating": to_double(_field_value(2), DECIMAL_PATTERN),
            "rated_at": to_long(_field_value(3)),
        },
        faults={
            "bad_id": col("user_id").isNull() | col("movie_id").isNull(),
            "bad_rating": ~is_valid_rating(col("rating")),
            "bad_time": col("rated_at").isNull() & (_field_value(3) != ""),
        },
    )


def validate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines of movie id, title and category."""
    return _validate_lines(
        lines,
        columns={
            "movie_id": to_long(_field_value(0)),
            "title": empty_to_null(_field_value(1)),
            "category": empty_to_null(_field_value(2)),
        },
        faults={"bad_id": col("movie_id").isNull()},
    )


def validate_click_lines(lines: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Parse and validate lines of movie id and local time in `time_zone`. Fields are not quoted."""
    return _validate_lines(
        lines,
        columns={
            "movie_id": to_long(_field_value(0)),
            "click_time": parse_plain_timestamp(_field_value(1), time_zone),
        },
        faults={
            "bad_id": col("movie_id").isNull(),
            "bad_time": col("click_time").isNull(),
        },
        quoted=False,
    )


def valid_lines(validated: DataFrame) -> DataFrame:
    """Return the line key and typed columns of the lines that passed validation."""
    return validated.filter(col("status") == OK).drop("status", "line_text")


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the line key, raw text and error status of the lines that failed validation."""
    return validated.filter(col("status") != OK).select(
        *LINE_KEY, "line_text", "status"
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines of a ratings delivery in the ratings table schema."""
    return valid_lines(validate_rating_lines(lines)).select(RATING_COLUMNS)


def parse_click_lines(lines: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Return the valid lines of a click log as (file_name, line_no, movie_id, click_time)."""
    return valid_lines(validate_click_lines(lines, time_zone))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header column.

    Lines whose field count differs from the header's are ignored. Values are aggregated by field
    count first, so headers join against a few rows per file instead of every line.
    """
    column_names = split(regexp_replace("line_text", "^\ufeff", ""), ",")
    headers = lines.filter(col("line_no") == 1).select(
        "file_name",
        size(column_names).alias("width"),
        posexplode(column_names).alias("index", "column_name"),
    )
    data_rows = with_columns_evaluated_once(
        _drop_header(lines), fields=split_fields(col("line_text"))
    )
    cells = data_rows.withColumn("width", size("fields")).select(
        "file_name", "width", posexplode("fields").alias("index", "field")
    )
    cells = cells.withColumn("value", field_value(col("field")))
    value = empty_to_null(col("value"))
    column_stats = cells.groupBy("file_name", "width", "index").agg(
        F.max(_type_index(value)).alias("type_index"), count(value).alias("value_count")
    )
    inferred_type = get(lit(list(COLUMN_TYPES)), col("type_index"))
    return headers.join(column_stats, ["file_name", "width", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("column_no"),
        "column_name",
        coalesce(inferred_type, lit("string")).alias("inferred_type"),
        null_to_zero("value_count").alias("value_count"),
    )


def _type_index(value: Column) -> Column:
    integer = to_long(value)
    return (
        when(integer.between(-(2**31), 2**31 - 1), COLUMN_TYPES.index("int"))
        .when(integer.isNotNull(), COLUMN_TYPES.index("bigint"))
        .when(is_full_match(value, SCIENTIFIC_PATTERN), COLUMN_TYPES.index("double"))
        .when(value.isNotNull(), COLUMN_TYPES.index("string"))
    )


def _drop_header(lines: DataFrame) -> DataFrame:
    """Drop line 1. Lines with a null `line_no` are kept; headers among them fail id validation."""
    return lines.filter(~col("line_no").eqNullSafe(1))


def _field_value(index: int) -> Column:
    """Return a field's cleaned text, for use in expressions passed to `_validate_lines`."""
    return col("_values")[index]


def _validate_lines(
    lines: DataFrame,
    columns: Mapping[str, Column],
    faults: Mapping[str, Column],
    quoted: bool = True,
) -> DataFrame:
    """Split each line into one field per column, cast the fields and record the first error."""
    text = col("line_text")
    fields = col("_fields")
    clean_field = field_value if quoted else trim
    cleaned = array(*(clean_field(get(fields, index)) for index in range(len(columns))))
    values = when(needs_cleaning(text), cleaned).otherwise(fields)
    split_lines = (
        _drop_header(lines)
        .withColumn("_fields", split_fields(text) if quoted else split(text, ","))
        .withColumn("_values", when(size(fields) == len(columns), values))
    )
    status = when(col("_values").isNull(), "field_count")
    for error_code, condition in faults.items():
        status = status.when(condition, error_code)
    validated = with_columns_evaluated_once(split_lines, **columns).withColumn(
        "status", status.otherwise(OK)
    )
    typed_columns = [
        when(col("status") == OK, col(name)).alias(name) for name in columns
    ]
    return validated.select(*LINE_KEY, "line_text", "status", *typed_columns)
