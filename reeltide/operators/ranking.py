"""Ranking and row numbering that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from reeltide.operators.joins import join_lookup
from reeltide.sources.scratch import materialize

# Compare computed scores to this many decimals, so floating-point summation order cannot break ties.
TIE_DECIMALS = 9

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, order: Order, within: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Return the top `k` rows per group, or overall, numbered from 1 in the column `name`.

    Each task limits every group to `k` rows before the shuffle, so skewed groups stay cheap.
    """
    if not within:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def with_row_number(
    df: DataFrame, order: Order, within: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Add consecutive row numbers from 1, globally or per group. `order` must break all ties.

    Rows are sorted into range partitions that are numbered in parallel. Only one count per
    partition is gathered and broadcast, to offset each partition by the rows that precede it.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*within, *order).withColumns(position_cols))
    partition_stats = ordered.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_position").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_slice")) - col("last")
    with_offsets = ordered.join(
        broadcast(partition_stats.select("_slice", offset.alias("_shift"))), "_slice"
    )
    numbered = with_offsets.withColumn(name, col("_position") + col("_shift"))
    if within:
        group_offsets = numbered.groupBy(*within).agg(
            (F.min(name) - 1).alias("_before")
        )
        numbered = join_lookup(numbered, group_offsets, list(within))
        numbered = numbered.withColumn(name, col(name) - col("_before"))
    return numbered.select(*df.columns, name)


def rank_by_count(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Rank rows by descending `count_col`, with ties sharing a rank as in SQL `RANK`.

    Only distinct counts are sorted. Counts that sum to n take at most sqrt(2n) + 1 distinct values.
    """
    tie_counts = df.groupBy(count_col).agg(count("*").alias("tied"))
    preceding_count = F.sum("tied").over(Window.orderBy(desc(count_col))) - col("tied")
    ranks = tie_counts.select(count_col, (preceding_count + 1).alias(name))
    return join_lookup(df, ranks, count_col).select(*df.columns, name)
