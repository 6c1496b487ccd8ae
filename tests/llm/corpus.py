"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reeltide.sources.datasets import table_path
from tests.builders import WIDE_ID, make_df

SYLLABLES = "ka lo mi ren tu sa vel do pri né zu fa bor yi ße".split()
EDGE_CASE_TEXTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "One"),
    (904, "Two\N{NO-BREAK SPACE}WORDS É"),
    (None, "A text without an id."),
    (None, "Another text that has no id at all."),
    (905, "The same row stands here twice, word for word."),
    (905, "The same row stands here twice, word for word."),
    (906, "One id with a first text."),
    (906, "And a quite different second one."),
    (WIDE_ID, "电影很好看。\N{POPCORN} e\N{COMBINING ACUTE ACCENT}\0\n\nlast"),
]


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed)).capitalize() + "."


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % num_folds == 0


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table_name)).to_view(table_name)
        return connection.sql(sql).to_arrow_table()
