"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from reeltide.functions.numbers import null_to_zero
from reeltide.models.tiles import task_count, tile_count

_ROWS_PER_TASK = 500_000


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Predicate pushdown inlines projected expressions into the filter, so filtering on two parsed
    fields would parse each row three times. Wrapping them in a generator prevents the pushdown.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


def repartition_by_row_count(
    rows: DataFrame, *keys: str, count: int | None = None
) -> DataFrame:
    """Repartition by key, sizing partitions by row `count` to keep aggregation hash tables small.

    Use this for high-cardinality aggregations. Spark sizes tasks by compressed bytes, so with
    narrow rows a single task would otherwise hold many millions of groups.
    """
    num_tiles = tile_count(
        rows.sparkSession, rows.count() if count is None else count, _ROWS_PER_TASK
    )
    return rows.repartition(task_count(num_tiles, 1), *keys)


def global_sum(rows: DataFrame, value: Column | str) -> Column:
    """Return the sum of `value` over all rows as a scalar subquery, or 0 for empty input."""
    return rows.agg(null_to_zero(F.sum(value))).scalar()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each one's name as the leading column `label_col`."""
    return union_by_name(
        *(df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(*summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union tables keyed by `user_id` and `movie_id` into one keyed by (side, member_id)."""
    sides = {
        "user": users.withColumnRenamed("user_id", "member_id"),
        "movie": movies.withColumnRenamed("movie_id", "member_id"),
    }
    return union_with_labels("side", sides)


def select_side(members: DataFrame, side: str) -> DataFrame:
    """Select the `user` or `movie` rows from the output of `union_users_and_movies`."""
    filtered = members.filter(col("side") == side).drop("side")
    return filtered.withColumnRenamed("member_id", f"{side}_id")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert whole rows by key, setting `outcome` to `replaced`, `inserted` or `kept`.

    Both inputs must have one row per key.
    """
    values = struct(*(name for name in updates.columns if name not in keys))
    old, new = col("old"), col("new")
    merged = target.select(*keys, values.alias("old")).join(
        updates.select(*keys, values.alias("new")), list(keys), "full"
    )
    outcome = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("replaced")
    )
    merged = merged.withColumns({"winner": coalesce(new, old), "outcome": outcome})
    return merged.select(*keys, "winner.*", "outcome")
