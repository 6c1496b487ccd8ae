"""Parquet-backed result tables with atomic writes.

Every write goes to a hidden staging directory that is renamed into place on completion, so the file
system must support atomic directory renames, as HDFS and POSIX systems do. Committed data is never
modified or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod, when, xxhash64
from pyspark.sql.types import StructType

from reeltide.sources.files import Folder
from reeltide.sources.scratch import materialize

Schema = str | StructType | None


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    fields = StructType.fromDDL(schema)
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(null_cols).limit(0)


class NumberedPartitions:
    """A directory of partitions named `COLUMN=NUMBER`, each committed atomically."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.column = column

    def numbers(self) -> list[int]:
        """Return the committed partition numbers in ascending order."""
        names = self.folder.names(f"{self.column}=*")
        return sorted(int(name.partition("=")[2]) for name in names)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def part(self, number: int) -> Folder:
        return self.folder / f"{self.column}={number}"

    def tagged(self, tag: str) -> list[int]:
        """Return the numbers of the partitions committed with `tag`, in ascending order."""
        names = self.folder.names(f"{self.column}=*/_{tag}")
        return sorted(int(name.partition("=")[2].partition("/")[0]) for name in names)

    def add(
        self,
        df: DataFrame,
        number: int,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Commit a partition with an optional tag, unless it exists. Return True if written."""
        if self.part(number).exists():
            return False
        staging_dir = self.folder / f"_staged-{uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(staging_dir.path)
        if tag:
            staging_dir.mark(f"_{tag}")
        staging_dir.move_to(self.part(number))
        return True

    def read(self, numbers: Sequence[int], schema: str) -> DataFrame:
        """Read the given partitions, with the partition number as the last column."""
        schema = f"{schema}, {self.column} bigint"
        if not numbers:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(self.part(number).path for number in numbers))

    def latest(self, schema: str) -> DataFrame:
        """Read the highest-numbered partition, or return an empty DataFrame if there is none."""
        return self.read(self.numbers()[-1:], schema).drop(self.column)


class VersionedTable:
    """A table stored as full snapshots. Readers see the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = NumberedPartitions(spark, path, "version")

    def exists(self) -> bool:
        return bool(self.versions.numbers())

    def read(self, schema: str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self.versions.latest(schema)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the next version and read it back. `df` may depend on the current version."""
        if self.versions.folder.names("*.parquet"):
            raise FileExistsError(
                f"{self.versions.folder.path} holds data that is not versioned"
            )
        version = self.versions.next_number()
        if not self.versions.add(df, version, partition_by=partition_by):
            raise OSError(f"another writer took {self.versions.part(version).path}")
        stored_df = self.spark.read.schema(df.schema).parquet(
            self.versions.part(version).path
        )
        return stored_df.select(df.columns)


class BucketedTable:
    """A versioned table with one row per key, using bucket pruning for lookups and upserts.

    Rows are hash-bucketed and sorted by key. A version contains only the buckets it changes, and
    each bucket is read from the latest version that contains it. When the table outgrows its
    buckets, a full snapshot is written with at least twice as many.
    """

    _FEWEST_BUCKETS = 8

    def __init__(self, spark: SparkSession, path: str, bucket_rows: int = 1_000_000):
        self.spark = spark
        self.versions = NumberedPartitions(spark, path, "version")
        self.bucket_rows = bucket_rows

    def bucket_count(self) -> int:
        """Return the number of buckets, or 0 if there is no bucketed table at the path."""
        return self._layout()[1]

    def read(self, schema: Schema, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the buckets for `keys`, a single-column DataFrame."""
        base_version, n_buckets = self._layout()
        return self._read(
            schema,
            base_version,
            None if keys is None else _collect_bucket_ids(keys, n_buckets),
        )

    def upsert(
        self, changes: DataFrame, key: str, seed_path: str | None = None
    ) -> DataFrame:
        """Upsert `changes` (one row per key) as the next version and return the full table.

        The returned `outcome` column is `replaced`, `inserted` or `kept`. The first version is
        seeded from the table at `seed_path`, if given.
        """
        changes, (base_version, n_buckets) = materialize(changes), self._layout()
        schema = changes.schema.toDDL()
        bucket_ids = (
            _collect_bucket_ids(changes.select(key), n_buckets) if n_buckets else None
        )
        if n_buckets:
            current = self._read(schema, base_version, bucket_ids)
        else:
            current = read_or_seed(
                self.spark, self.versions.folder.path, seed_path, schema
            )
        # Buckets are roughly equal in size, so estimate the row count from the affected ones.
        estimated_rows = current.union(changes).count() * (
            n_buckets / len(bucket_ids) if bucket_ids else 1
        )
        target_buckets = max(self._buckets_for(estimated_rows), n_buckets)
        if target_buckets > n_buckets > 0:
            current = self._read(schema, base_version, None)
        version = self.versions.next_number()
        merged = _merge_by_bucket(current, changes, key, target_buckets).withColumn(
            "run", lit(version)
        )
        stored_df = self._add(
            merged, key, version, target_buckets if target_buckets > n_buckets else None
        )
        outcome = when(col("run") == version, col("outcome")).otherwise("kept")
        return stored_df.withColumn("outcome", outcome).drop("run")

    def replace(self, df: DataFrame, key: str) -> DataFrame:
        """Write `df` (one row per key) as a new full snapshot and read it back."""
        n_buckets = self._buckets_for(df.count())
        return self._add(
            _repartition_by_bucket(df, key, n_buckets),
            key,
            self.versions.next_number(),
            n_buckets,
        )

    def _buckets_for(self, row_count: float) -> int:
        return max(
            self._FEWEST_BUCKETS, 1 << int(row_count / self.bucket_rows).bit_length()
        )

    def _add(
        self, df: DataFrame, key: str, version: int, new_bucket_count: int | None
    ) -> DataFrame:
        tag = new_bucket_count and f"buckets={new_bucket_count}"
        if not self.versions.add(
            df.sortWithinPartitions("bucket", key), version, tag, ["bucket"]
        ):
            raise OSError(f"another writer took {self.versions.part(version).path}")
        return self.read(df.drop("bucket").schema)

    def _layout(self) -> tuple[int, int]:
        """Return the version and bucket count of the latest full snapshot."""
        return max(self._numbered("_buckets"), default=(0, 0))

    def _numbered(self, name: str) -> list[tuple[int, int]]:
        """Return sorted (version, number) pairs for the `NAME=NUMBER` entries in all versions."""
        paths = self.versions.folder.names(f"version=*/{name}=*")
        return sorted(tuple(map(int, re.findall(r"=(\d+)", path))) for path in paths)

    def _read(
        self, schema: Schema, base_version: int, bucket_ids: set[int] | None
    ) -> DataFrame:
        latest_versions = {
            bucket: version for version, bucket in self._numbered("bucket")
        }
        paths = [
            f"{self.versions.folder.path}/version={version}/bucket={bucket}"
            for bucket, version in latest_versions.items()
            if version >= base_version and (bucket_ids is None or bucket in bucket_ids)
        ]
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )


def _bucket_id(key: str, n_buckets: int) -> Column:
    return (
        pmod(xxhash64(col(key).cast("string")), n_buckets).cast("int").alias("bucket")
    )


def _collect_bucket_ids(keys: DataFrame, n_buckets: int) -> set[int]:
    return set(keys.agg(collect_set(_bucket_id(keys.columns[0], n_buckets))).first()[0])


def _repartition_by_bucket(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    return df.select(_bucket_id(key, n_buckets), "*").repartitionById(
        n_buckets, "bucket"
    )


def _merge_by_bucket(
    current: DataFrame, changes: DataFrame, key: str, n_buckets: int
) -> DataFrame:
    """Merge `changes` into `current` by key and partition by bucket in a single shuffle."""
    combined = current.withColumn("new", lit(False)).union(
        changes.withColumn("new", lit(True))
    )
    agg_exprs = [
        max_by(name, "new").alias(name) for name in changes.columns if name != key
    ]
    outcome = (
        when(~F.max("new"), "kept").when(F.min("new"), "inserted").otherwise("replaced")
    )
    grouped = _repartition_by_bucket(combined, key, n_buckets).groupBy("bucket", key)
    return grouped.agg(*agg_exprs, outcome.alias("outcome"))


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Read the current rows of a versioned or bucketed table, falling back to plain Parquet.

    For a bucketed table, passing `keys` prunes the read to the buckets for those keys.
    """
    table = BucketedTable(spark, path)
    versions = table.versions.numbers()
    if versions and table.bucket_count():
        return table.read(schema, keys)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table.versions.part(versions[-1]).path if versions else path)


def read_or_seed(
    spark: SparkSession, path: str, seed_path: str | None, schema: str
) -> DataFrame:
    """Read the versioned table at `path`, falling back to `seed_path` or an empty DataFrame."""
    table = VersionedTable(spark, path)
    if seed_path and not table.exists():
        return read_table(spark, seed_path, schema)
    return table.read(schema)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the versioned table at `path` and read it back."""
    return VersionedTable(df.sparkSession, path).replace(df, partition_by)


class KeyedTable:
    """A merge-on-read table for streaming upserts, whose write cost scales with the batch size.

    Each batch writes only its own rows. Reads return the latest row per key or, if the table is
    `additive`, the sum per key. Every `compact_every` batches the table is compacted into a full
    snapshot, which bounds the number of partitions a reader has to merge.
    """

    _WHOLE = "whole"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        additive: bool = False,
        compact_every: int = 32,
    ):
        self.batches = NumberedPartitions(spark, path, "batch_id")
        self.schema = schema
        self.keys = list(keys)
        self.additive = additive
        self.compact_every = compact_every

    def exists(self) -> bool:
        return bool(self.batches.numbers())

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below `before` and keys in `matching`."""
        df = self.batches.read(self._live_batches(before), self.schema)
        if matching is not None:
            lookup_keys = matching.select(self.keys).distinct()
            df = df.join(lookup_keys, self.keys, "left_semi").select(df.columns)
        return self._merge(df)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Idempotent for a given `batch_id`."""
        active_batches = self._live_batches(batch_id)
        if len(active_batches) < self.compact_every:
            self.batches.add(changes, batch_id)
            return
        changes = changes.withColumn("batch_id", lit(batch_id))
        merged = self._merge(
            self.batches.read(active_batches, self.schema).unionByName(changes)
        )
        self.batches.add(merged, batch_id, self._WHOLE)

    def _live_batches(self, before: int | None) -> list[int]:
        batch_ids = [
            batch_id
            for batch_id in self.batches.numbers()
            if before is None or batch_id < before
        ]
        snapshot_id = max(
            set(self.batches.tagged(self._WHOLE)).intersection(batch_ids), default=0
        )
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]

    def _merge(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "batch_id"]
        agg_exprs = [
            (F.sum(name) if self.additive else max_by(name, "batch_id")).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return df.groupBy(self.keys).agg(*agg_exprs).select(columns)
