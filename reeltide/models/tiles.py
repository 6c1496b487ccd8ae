"""Helpers for splitting work into numbered tiles and partitioning them across tasks."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from reeltide.session import parallelism

_MAX_TASKS = 100_000


def task_count(total_cost: int, cost_per_task: int) -> int:
    """Return the number of tasks needed, capped at what a stage can reasonably schedule."""
    return min(max(math.ceil(total_cost / cost_per_task), 1), _MAX_TASKS)


def tile_count(spark: SparkSession, total_cost: int, cost_per_tile: int) -> int:
    """Return the number of tiles needed to keep each within `cost_per_tile`.

    Tiles may shrink to a quarter of that cost to use idle cores.
    """
    return max(
        math.ceil(total_cost / cost_per_tile),
        min(parallelism(spark), 4 * total_cost // cost_per_tile),
        1,
    )


def hash_block(id_col: str, num_blocks: int) -> Column:
    """Hash distinct ids evenly into blocks 0 to `num_blocks` - 1, regardless of id patterns."""
    return pmod(xxhash64(id_col), num_blocks)


def spread_tiles(df: DataFrame, num_tiles: int) -> DataFrame:
    """Repartition so that each zero-based `tile` gets its own task, up to the task limit.

    Tiles are small but expensive to compute. By default Spark would coalesce them by size, or hash
    several into one partition while leaving others empty.
    """
    tiled = df.withColumn("tile", col("tile").cast("int"))
    return tiled.repartitionById(task_count(num_tiles, 1), "tile")
