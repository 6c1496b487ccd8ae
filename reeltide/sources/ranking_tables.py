"""The ranking table: an append-only history of window count snapshots, one per batch id.

The table is backed by a directory or a relational database. In both cases, writes are idempotent
per batch and readers see only committed snapshots.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, collect_set, lit

from reeltide import schemas
from reeltide.operators.snapshots import latest_snapshot
from reeltide.sources.files import Folder
from reeltide.sources.tables import NumberedPartitions, empty_table

COUNT_COLUMNS = ["window_start", "window_end", "movie_id", "click_count"]
_JDBC_DEFAULTS = {
    "dbtable": "movie_ranking",
    "numPartitions": "8",
    "batchsize": "10000",
}


class RankingTable(ABC):
    """Storage-independent interface to a ranking table."""

    @abstractmethod
    def create(self) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def batch_ids(self, tag: str | None = None) -> list[int]:
        """Return the committed batch ids, oldest first, optionally filtered by `tag`."""

    @abstractmethod
    def append(self, counts: DataFrame, batch_id: int, tag: str | None = None) -> None:
        """Write a snapshot unless the batch is already committed."""

    @abstractmethod
    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given snapshots, including the `batch_id` column."""

    def history(self) -> DataFrame:
        """Read all committed snapshots."""
        return self.read(self.batch_ids())

    def latest(self) -> DataFrame:
        """Read the latest snapshot as of this call. Later appends do not affect the result."""
        return self.read(self.batch_ids()[-1:]).select(COUNT_COLUMNS)


class FolderRankingTable(RankingTable):
    """A Parquet table partitioned by batch id, so reading a snapshot never scans the history."""

    def __init__(self, spark: SparkSession, path: str):
        self.snapshots = NumberedPartitions(spark, path, "batch_id")

    @classmethod
    def copy_of(cls, history: DataFrame, path: str) -> FolderRankingTable:
        """Open the table at `path`, initializing it from `history` if it does not exist."""
        target_dir = Folder(history.sparkSession, path)
        if not target_dir.exists():
            staging_dir = Folder(
                history.sparkSession, f"{target_dir.path}.staged-{uuid4().hex}"
            )
            history.write.partitionBy("batch_id").parquet(staging_dir.path)
            staging_dir.move_to(target_dir)
        return cls(history.sparkSession, path)

    def create(self) -> None:
        self.snapshots.folder.create()

    def batch_ids(self, tag: str | None = None) -> list[int]:
        return self.snapshots.tagged(tag) if tag else self.snapshots.numbers()

    def append(self, counts: DataFrame, batch_id: int, tag: str | None = None) -> None:
        self.snapshots.add(counts.select(COUNT_COLUMNS), batch_id, tag)

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        df = self.snapshots.read(batch_ids, schemas.WINDOW_COUNTS)
        return df.select("batch_id", *COUNT_COLUMNS)


class JdbcRankingTable(RankingTable):
    """A JDBC table with data in `dbtable` and one row per committed snapshot in `dbtable_commits`.

    Spark tasks commit their inserts independently, so a failed write leaves partial data. Each
    write therefore adds an attempt id to its rows, which are visible only once it is committed.
    """

    _COMMITS = "batch_id bigint, attempt bigint, tag string"

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.options = {**_JDBC_DEFAULTS, **(options or {})}
        self.commit_options = {
            **self.options,
            "dbtable": f"{self.options['dbtable']}_commits",
            "createTableColumnTypes": "tag VARCHAR(200)",
        }

    @cached_property
    def stored_names(self) -> dict[str, str]:
        """Mapping of lowercase column names to their exact names in the database."""
        df = self.spark.read.load(format="jdbc", url=self.url, **self.options)
        return {name.lower(): name for name in df.columns}

    def create(self) -> None:
        empty_df = empty_table(self.spark, f"{schemas.RANKING_HISTORY}, attempt bigint")
        self._insert(empty_df, self.options)
        self._insert(empty_table(self.spark, self._COMMITS), self.commit_options)

    def batch_ids(self, tag: str | None = None) -> list[int]:
        commits = self._commits().filter(col("tag") == tag) if tag else self._commits()
        return sorted(commits.agg(collect_set("batch_id")).first()[0])

    def append(self, counts: DataFrame, batch_id: int, tag: str | None = None) -> None:
        if not self._commits().filter(col("batch_id") == batch_id).isEmpty():
            return
        commit_keys = [
            lit(batch_id).cast("bigint").alias("batch_id"),
            lit(uuid4().int >> 65).cast("bigint").alias("attempt"),
        ]
        self._insert(counts.select(*commit_keys, *COUNT_COLUMNS), self.options)
        commit = self.spark.range(1, numPartitions=1).select(
            *commit_keys, lit(tag or "").alias("tag")
        )
        self._insert(commit, self.commit_options)

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        df = _read_jdbc(self.spark, self.url, self.options)
        df = df.filter(col("batch_id").isin(list(batch_ids)))
        committed_df = df.join(self._commits(), ["batch_id", "attempt"], "left_semi")
        # Deduplicate, since a task that is retried after its commit inserts its rows again.
        return committed_df.select("batch_id", *COUNT_COLUMNS).distinct()

    def latest(self) -> DataFrame:
        max_id_row = self._commits().agg(F.max("batch_id")).first()
        return self.read(
            [batch_id for batch_id in max_id_row if batch_id is not None]
        ).select(COUNT_COLUMNS)

    def _commits(self) -> DataFrame:
        return self.spark.read.load(format="jdbc", url=self.url, **self.commit_options)

    def _insert(self, df: DataFrame, options: Mapping[str, str]) -> None:
        df.write.save(format="jdbc", mode="append", url=self.url, **options)


def open_ranking_table(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> RankingTable:
    """Open the table at a `jdbc:` URL or directory path. `options` are Spark JDBC options."""
    if location.startswith("jdbc:"):
        return JdbcRankingTable(spark, location, options)
    return FolderRankingTable(spark, location)


def read_ranking_rows(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read all rows of a ranking table, which may be a plain table written by another program."""
    if not location.startswith("jdbc:"):
        return spark.read.schema(schemas.RANKING_HISTORY).parquet(location)
    table = JdbcRankingTable(spark, location, options)
    df = _read_jdbc(spark, location, table.options)
    return table.history() if "attempt" in df.columns else df


def read_leaderboard_counts(
    spark: SparkSession,
    location: str,
    full_history: bool,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read (movie_id, click_count) rows for the latest snapshot, or for all if `full_history`.

    A table without batch ids has no snapshot boundaries, so all its rows are always included.
    """
    table = open_ranking_table(spark, location, options)
    if full_history:
        return aggregate_counts(spark, location, options, "sum", ["movie_id"])
    if isinstance(table, JdbcRankingTable):
        is_native_format, has_batch_ids = (
            name in table.stored_names for name in ("attempt", "batch_id")
        )
    else:
        is_native_format = bool(table.batch_ids())
        has_batch_ids = (
            is_native_format
            or not read_ranking_rows(spark, location).dropna().isEmpty()
        )
    if is_native_format:
        return table.latest().distinct()
    if has_batch_ids:
        return latest_snapshot(read_ranking_rows(spark, location, options))
    return read_leaderboard_counts(spark, location, True, options)


def aggregate_counts(
    spark: SparkSession,
    location: str,
    options: Mapping[str, str] | None,
    agg_func: str,
    keys: Sequence[str],
) -> DataFrame:
    """Compute the `sum` or `max` of all click counts by `keys`, with JDBC pushdown if possible."""
    table = open_ranking_table(spark, location, options)
    if not isinstance(table, JdbcRankingTable) or "attempt" in table.stored_names:
        agg_expr = call_function(agg_func, "click_count").alias("click_count")
        return read_ranking_rows(spark, location, options).groupBy(*keys).agg(agg_expr)
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        location
    ).quoteIdentifier
    group_cols = ", ".join(quote(table.stored_names[key]) for key in keys)
    agg_expr = f"{agg_func}({quote(table.stored_names['click_count'])}) AS total"
    query = f"(SELECT {group_cols}, {agg_expr} FROM {table.options['dbtable']} GROUP BY {group_cols}) totals"
    df = spark.read.load(
        format="jdbc", url=location, **table.options | {"dbtable": query}
    )
    return _cast_to_bigint(df.toDF(*keys, "click_count"))


def _cast_to_bigint(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: col(name).cast("bigint") for name in COUNT_COLUMNS[2:]}
    )


def _read_jdbc(spark: SparkSession, url: str, options: Mapping[str, str]) -> DataFrame:
    """Read in parallel over `numPartitions` connections, range-partitioned on `window_start`."""
    reader = spark.read.format("jdbc").options(url=url, **options)
    bound_exprs = [
        agg_func("window_start").cast("string") for agg_func in (F.min, F.max)
    ]
    lower, upper = reader.load().agg(*bound_exprs).first()
    if lower is not None:
        reader = reader.options(
            partitionColumn="window_start", lowerBound=lower, upperBound=upper
        )
    df = reader.load()
    return _cast_to_bigint(df.toDF(*(name.lower() for name in df.columns)))
