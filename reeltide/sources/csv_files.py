"""Readers and writers for UTF-8 CSV files of ratings, catalog entries and clicks, with headers.

Ratings and catalog columns are resolved by name from each file's header, regardless of order or
case. Extra columns are ignored, and a missing required column raises an error.
"""

import csv
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_csv,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reeltide import schemas
from reeltide.functions.csv import split_fields, unquote_field
from reeltide.functions.numbers import to_double, to_long
from reeltide.functions.text import is_full_match, empty_to_null
from reeltide.operators.deliveries import OK
from reeltide.operators.frames import union_by_name, with_columns_evaluated_once
from reeltide.operators.ratings import is_valid_rating
from reeltide.sources.scratch import materialize
from reeltide.sources.topics import stream_folder

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Validation columns added by the `check_*` functions. `line_text` is null for valid lines.
LINE_REPORT_COLUMNS = ["file_name", "line_text", "status"]


@dataclass(frozen=True)
class _Layout:
    """A table's schema, its CSV header names and the name of its optional column."""

    schema: str
    header: tuple[str, ...]
    optional: str

    def require(self, names: Collection[str], path: str) -> None:
        missing = [
            name for name in self.header if name.lower() not in {*names, self.optional}
        ]
        if missing:
            raise ValueError(f"the header of {path} lacks {', '.join(missing)}")


_RATINGS = _Layout(
    schemas.RATINGS, ("userId", "movieId", "rating", "timestamp"), "timestamp"
)
_CATALOG = _Layout(schemas.MOVIES, ("movieId", "title", "category"), "category")


def check_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Parse and validate every line of the ratings files.

    Return (user_id, movie_id, rating, rated_at) plus LINE_REPORT_COLUMNS. Fields are trimmed. A
    missing or non-integer timestamp becomes null and does not invalidate the rating.
    """

    def parse_number(
        name: str, data_type: str, parse_strict: Callable[[Column], Column]
    ) -> Column:
        # A cast is already strict on input of only digits and dots, so one check covers the line.
        cast_value = empty_to_null(col(name)).try_cast(data_type)
        return when(col("is_plain"), cast_value).otherwise(parse_strict(trim(name)))

    user_col, movie_col, rating_col, timestamp_col = _RATINGS.header
    is_plain = is_full_match(col("line_text"), "[0123456789.,]*")
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            _read_fields_by_line(spark, path, _RATINGS), is_plain=is_plain
        ),
        user_id=parse_number(user_col, "bigint", to_long),
        movie_id=parse_number(movie_col, "bigint", to_long),
        stars=parse_number(rating_col, "double", to_double),
        rated_at=parse_number(timestamp_col, "bigint", to_long),
    )
    error_code = when(isnull("user_id") | isnull("movie_id"), "bad_id")
    report_cols = _line_report_columns(
        error_code.when(~is_valid_rating(col("stars")), "bad_rating")
    )
    return typed_df.select(
        "user_id", "movie_id", col("stars").alias("rating"), "rated_at", *report_cols
    )


def check_catalog(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Parse and validate every line of the catalog files, leaving text values unchanged.

    Return (movie_id, title, category) plus LINE_REPORT_COLUMNS. An unclosed quote invalidates only
    its own line. Set `multi_line` for well-formed exports whose quoted fields may span lines; each
    file is then read by a single task.
    """
    raw_df = (_read_fields_by_record if multi_line else _read_fields_by_line)(
        spark, path, _CATALOG
    )
    typed_df = with_columns_evaluated_once(raw_df, movie_id=to_long(trim("movieId")))
    text_cols = [empty_to_null(col(name)).alias(name) for name in ("title", "category")]
    return typed_df.select(
        "movie_id",
        *text_cols,
        *_line_report_columns(when(isnull("movie_id"), "bad_id")),
    )


def valid_rows(validated_df: DataFrame) -> DataFrame:
    """Keep the rows that passed validation and drop the validation columns."""
    return validated_df.filter(col("status") == OK).drop(*LINE_REPORT_COLUMNS)


def read_ratings(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read the rows that pass `check_ratings`, or all rows with an inferred schema if `infer`."""
    return (
        _read_with_inferred_schema(spark, path, _RATINGS)
        if infer
        else valid_rows(check_ratings(spark, path))
    )


def read_catalog(
    spark: SparkSession, path: str, infer: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read the rows that pass `check_catalog`, or all rows with an inferred schema if `infer`."""
    if infer:
        return _read_with_inferred_schema(spark, path, _CATALOG, multiLine=multi_line)
    return valid_rows(check_catalog(spark, path, multi_line))


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Export ratings as CSV for `read_ratings`. The directory must not exist yet."""
    _write(ratings, path, _RATINGS)


def write_catalog(movies: DataFrame, path: str) -> None:
    """Export movies as `multi_line` CSV for `read_catalog`. The directory must not exist yet."""
    _write(movies, path, _CATALOG)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw input as (file_name, line_no, line_text), for loaders that account for every line.

    `path` points to text files or to a `.parquet` table of their lines. Large files are read in
    parallel splits; only per-split line counts are combined to compute the line numbers.
    """
    if _is_parquet_path(path):
        return spark.read.schema(schemas.LINES).parquet(path)
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in ["file_name", *split_keys]),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy(split_keys).agg(
        count("*").alias("size"), F.max("position").alias("last")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = materialize(
        splits.select(*split_keys, (running_count - col("last")).alias("shift"))
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select("file_name", line_no, "line_text")


def stream_lines(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream a directory with the same schema as `read_lines`. `line_no` is null for text files."""
    if _is_parquet_path(path):
        return stream_folder(spark, path, schemas.LINES, options)
    return _to_unnumbered_lines(spark.readStream.options(**options).text(path))


def read_arrived_lines(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Batch-read the lines currently available to `stream_lines`."""
    reader = spark.read.options(**options)
    if _is_parquet_path(path):
        return reader.schema(schemas.LINES).parquet(path, recursiveFileLookup=True)
    return _to_unnumbered_lines(reader.text(path))


def _to_unnumbered_lines(lines: DataFrame) -> DataFrame:
    null_line_no = lit(None).cast("bigint").alias("line_no")
    return lines.select(
        "_metadata.file_name", null_line_no, col("value").alias("line_text")
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_fields_by_line(spark: SparkSession, path: str, layout: _Layout) -> DataFrame:
    """Split non-blank data lines into string fields. `fits` flags a correct field count."""
    lines = spark.read.text(path).select(
        col("value").alias("line_text"),
        *(
            f"_metadata.{name}"
            for name in ("file_name", "file_path", "file_block_start")
        ),
    )
    text = col("line_text")
    fields = col("fields")
    dfs = []
    headers = _collect_headers(lines) or [(",".join(layout.header), path, [])]
    for header, sample_path, file_hashes in headers:
        names = [name.strip().lower() for name in next(csv.reader([header]))]
        layout.require(names, sample_path)
        file_lines = (
            lines.filter(xxhash64("file_path").isin(file_hashes))
            if len(headers) > 1
            else lines
        )
        data_lines = file_lines.filter((text != header) & (trim(text) != ""))
        indices = {
            name: [*names, name.lower()].index(name.lower()) for name in layout.header
        }
        values = [
            unquote_field(get(fields, idx)).alias(name) for name, idx in indices.items()
        ]
        field_count_matches = array_size(fields).eqNullSafe(len(names)).alias("fits")
        parsed_df = with_columns_evaluated_once(data_lines, fields=split_fields(text))
        dfs.append(parsed_df.select("file_name", text, field_count_matches, *values))
    return union_by_name(*dfs)


def _collect_headers(lines: DataFrame) -> list[tuple[str, str, list[int]]]:
    """Return (header line, sample file path, file path hashes) for each distinct header."""
    first_splits = lines.filter(col("file_block_start") == 0)
    file_hash_col = xxhash64("file_path")
    numbered_lines = first_splits.withColumn("place", monotonically_increasing_id())
    # Aggregate the line's hash, since aggregating the string would make Spark sort all the lines.
    header_hashes = numbered_lines.groupBy(file_hash_col).agg(
        min_by(xxhash64("line_text"), "place")
    )
    files_by_header = defaultdict(list)
    for file_hash, header_hash in header_hashes.collect():
        files_by_header[header_hash].append(file_hash)
    return [
        (
            *first_splits.filter(file_hash_col == file_hashes[0])
            .select("line_text", "file_path")
            .first(),
            file_hashes,
        )
        for file_hashes in files_by_header.values()
    ]


def _read_fields_by_record(
    spark: SparkSession, path: str, layout: _Layout
) -> DataFrame:
    """Read fields like `_read_fields_by_line`, using Spark's CSV parser for multi-line records."""
    df, fields = _parse(spark, path, layout, multiLine=True)
    text = to_csv(struct("*"), {"escape": '"'}).alias("line_text")
    return df.select("_metadata.file_name", text, lit(True).alias("fits"), *fields)


def _read_with_inferred_schema(
    spark: SparkSession, path: str, layout: _Layout, **options: bool
) -> DataFrame:
    df, fields = _parse(spark, path, layout, inferSchema=True, **options)
    return df.select(fields).toDF(*StructType.fromDDL(layout.schema).names)


def _parse(
    spark: SparkSession, path: str, layout: _Layout, **options: bool
) -> tuple[DataFrame, list[Column]]:
    """Return the Spark-parsed CSV data and the layout's columns. All files must share a header."""
    df = spark.read.options(**DIALECT, **options).csv(path, enforceSchema=False)
    columns = {name.strip().lower(): col(f"`{name}`") for name in df.columns}
    layout.require(columns, path)
    null_col = lit(None).cast("string")
    return df, [
        columns.get(name.lower(), null_col).alias(name) for name in layout.header
    ]


def _line_report_columns(error_code: Column) -> list[Column | str]:
    status = when(~col("fits"), "field_count").otherwise(coalesce(error_code, lit(OK)))
    text = when(status != OK, col("line_text"))
    return ["file_name", text.alias("line_text"), status.alias("status")]


def _write(df: DataFrame, path: str, layout: _Layout) -> None:
    renamed_df = df.select(StructType.fromDDL(layout.schema).names).toDF(*layout.header)
    renamed_df.write.options(**DIALECT).csv(path)
