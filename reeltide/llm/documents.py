"""Column expressions for documents and helpers for preserving passthrough columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    crc32,
    isnull,
    length,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes and convert null to an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def is_held_out(num_folds: int) -> Column:
    """Return true for one in `num_folds` documents, chosen by id checksum, and for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == 0, lit(True))


def document_key() -> Column:
    """Build the `document` key: non-null, equal for duplicate rows, sortable in document order."""
    key = struct(isnull("doc_id"), col("doc_id"), xxhash64("text"))
    # Match the type of a stored key so that joins need no cast and preserve their partitioning.
    return key.cast(
        "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
    ).alias("document")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct beside its `document` key to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, text: Column | None = None) -> DataFrame:
    """Expand the `row` struct into columns, optionally replacing `text` and any `n_chars`."""
    row = col("row")
    row_schema = rows.schema["row"].dataType
    if text is not None:
        rows = rows.select("row", text.alias("text"))
        row = row.withField("text", col("text"))
        if "n_chars" in row_schema.names:
            row = row.withField(
                "n_chars", length("text").cast(row_schema["n_chars"].dataType)
            )
    return rows.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of `position`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
