"""Scratch space in the cluster's shared checkpoint directory.

Data stored here survives executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reeltide.session import fill_unset
from reeltide.sources.files import Folder

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class ScratchDir(Folder):
    """A unique temporary directory, deleted when its `with` block or the application ends."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_shared_root(spark).rstrip('/')}/reeltide-{uuid4().hex}"
        )
        self.create()
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def new_path(self) -> str:
        """Return an unused path inside the directory."""
        return f"{self.path}/{uuid4().hex}"

    def store(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write and reload `rows` to truncate lineage and give the optimizer size statistics."""
        path = self.new_path()
        rows.write.options(**(options or {})).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_path(spark: SparkSession) -> str:
    """Return an unused path on shared storage that is cleaned up when the application ends."""
    return ScratchDir(spark).new_path()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and keep the result in scratch space until the application ends."""
    return ScratchDir(rows.sparkSession).store(rows)


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless it is already configured.

    Steps that materialize their result never read these files again, and they would otherwise
    accumulate until the JVM runs garbage collection.
    """
    applied_keys = fill_unset(spark, _SHUFFLE_CLEANUP)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltide-"))
    return sc.getCheckpointDir()
