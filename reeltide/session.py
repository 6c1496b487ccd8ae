"""Spark session setup and recommended settings for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this type has column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "reeltide",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `config` has top priority; cluster settings override SQL defaults."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(config or {})).getOrCreate()
    fill_unset(spark, SQL_DEFAULTS | local_defaults(spark))
    return spark


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Use one shuffle partition per core in local mode, as streams keep a state store for each."""
    if not spark.sparkContext.master.startswith("local"):
        return {}
    return {"spark.sql.shuffle.partitions": str(parallelism(spark))}


def fill_unset(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` to config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism
