"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2025, 3, 12, 10, tzinfo=timezone.utc)
WIDE_ID = 2**40 + 7
NAN, INF = float("nan"), float("inf")


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_click_payload(movie_id: int, seconds: int) -> bytes:
    return f'{{"movieId":{movie_id},"timestamp":"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}"}}'.encode()


def make_message_rows(
    payloads: Iterable[bytes | None], first_offset: int = 0
) -> list[tuple]:
    return [
        (0, offset, timestamp_at(offset), payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_line_rows(file_name: str, lines: Iterable[str]) -> list[tuple]:
    return [(file_name, line_number, line) for line_number, line in enumerate(lines, 1)]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


@contextmanager
def settings(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
