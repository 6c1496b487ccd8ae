"""Joins between a large, possibly skewed DataFrame and a lookup table with few rows per key.

No broadcast is forced: Spark broadcasts the lookup automatically when it is small enough. The two
join functions differ in how they handle hot keys when the lookup is too large to broadcast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Keys with at least this fraction of the rows are salted, so there are at most 100 hot keys.
_HOT_KEY_THRESHOLD = 0.01
_SAMPLE_FRACTION = 0.05
# A streaming key may become hot after the query starts, so every key gets a few salt buckets.
_STREAM_SALTS = 8


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup, leaving skew to adaptive query execution so `df` is computed only once.

    Spark only splits a skewed join that reads directly from two shuffles, which a join to an
    aggregate on the same key does not. Rebalancing the lookup gives the plan that shape.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup, salting hot keys found by sampling `df` or the cheaper `keys_from`.

    Use this for narrow rows such as ratings. Their skewed partitions compress so well that adaptive
    query execution, which measures bytes, can miss them. The salt comes from the input partition
    id, which also distributes exact duplicates and is stable across task retries.

    A stream cannot be sampled in advance, so pass the rows received so far as `keys_from`.
    """
    if _is_broadcastable(lookup, key):
        return df.join(lookup, key, how)
    default_salts = _STREAM_SALTS if df.isStreaming else 1
    num_salts = _salts_per_key(
        df if keys_from is None else keys_from, key, default_salts
    )
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _salts_per_key(df: DataFrame, key: str, default_salts: int) -> Column:
    """Return the number of salt buckets per key; hot keys get several per shuffle partition."""
    if df.isStreaming:
        return lit(default_salts)
    # Hashing treats null like any other key; the string cast gives int and bigint the same hash.
    key_hash = xxhash64(col(key).cast("string"))
    sample = df.select(key).sample(_SAMPLE_FRACTION, seed=0)
    hot_hashes = (
        sample.select(key_hash.alias(key))
        .freqItems([key], _HOT_KEY_THRESHOLD)
        .first()[0]
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return when(key_hash.isin(hot_hashes), 4 * num_partitions).otherwise(default_salts)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan that `df.explain()` would print."""
    # Build the query's temporary view from a copy, as dropping a view also uncaches its DataFrame.
    [(plan,)] = df.sparkSession.sql(
        "EXPLAIN TABLE {rows}", rows=df.select("*")
    ).collect()
    return plan


def _is_broadcastable(lookup: DataFrame, key: str) -> bool:
    """Check whether Spark would broadcast the lookup when joining it to a very large table."""
    large_df = lookup.sparkSession.range(2**40)
    plan = physical_plan(
        large_df.join(lookup, large_df["id"] == xxhash64(lookup[key]), "left")
    )
    return re.findall(r"\w+Join", plan)[:1] in ([], ["BroadcastHashJoin"])
