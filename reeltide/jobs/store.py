"""Jobs that write and read the recommendation store."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltide import schemas
from reeltide.operators import store as cells
from reeltide.operators.catalog import with_title
from reeltide.operators.joins import join_salted
from reeltide.operators.ratings import valid_ratings
from reeltide.operators.recommendations import (
    LIST_SIZE,
    nest_recommendations,
    rank_lists,
)
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import BucketedTable, read_table, write_table


def publish_recommendations(
    recs: DataFrame, store: str, seed_from: str | None = None
) -> DataFrame:
    """Upsert flat recommendations with titles as a new store version. Other users are unchanged."""
    table = BucketedTable(recs.sparkSession, store)
    return table.upsert(cells.pack_recommendations(recs), "row_key", seed_from)


def publish_run(
    spark: SparkSession,
    source: str,
    catalog: str,
    store: str,
    seed_from: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Rank a table of candidate lists, join titles, then pack and upsert them into the store."""
    return publish_recommendations(
        _read_run_with_titles(spark, source, catalog, size), store, seed_from
    )


def build_typed_store(
    spark: SparkSession, source: str, catalog: str, target: str, size: int = LIST_SIZE
) -> DataFrame:
    """Upsert candidate lists as one typed record per user, so titles need no escaping."""
    records = nest_recommendations(_read_run_with_titles(spark, source, catalog, size))
    return BucketedTable(spark, target).upsert(records, "user_id").drop("outcome")


def import_store(
    spark: SparkSession, store: str, target: str, quarantine: str
) -> DataFrame:
    """Unpack the entire store into typed rows, quarantining malformed entries."""
    packed_df = _read_store(spark, store)
    write_table(cells.unreadable_entries(packed_df), quarantine)
    return write_table(cells.unpack_store(packed_df), target)


def repair_store(
    spark: SparkSession, store: str, catalog: str, target: str
) -> DataFrame:
    """Recover entries whose titles contain colons and add each entry's current catalog title."""
    movies = read_table(spark, catalog, schemas.MOVIES)
    return write_table(cells.repair_titles(_read_store(spark, store), movies), target)


def look_up(
    spark: SparkSession,
    store: str,
    user: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Look up recommendations for a single `user` or a table of `requests`."""
    if (user is None) == (requests is None):
        raise ValueError("give either a user or a table of requests")
    if requests is None:
        return cells.lookup_user(
            read_store_for_requests(
                spark, store, _create_single_row_df(spark, user_key=user)
            ),
            user,
        )
    requests_df = read_table(spark, requests, schemas.REQUESTS)
    return cells.lookup(read_store_for_requests(spark, store, requests_df), requests_df)


def read_store_for_requests(
    spark: SparkSession,
    store: str,
    requests: DataFrame,
    schema: str = schemas.PACKED_STORE,
) -> DataFrame:
    """Read the store, pruning buckets by the requested `user_key` values where possible."""
    keys = requests.select(cells.parse_request_key(col("user_key"))).dropna()
    return read_table(spark, store, schema, keys)


def get_cells(
    spark: SparkSession, store: str, key: str | None = None, requests: str | None = None
) -> DataFrame:
    """Get the raw cell for a single `key` or for each `user_key` in a table of `requests`.

    Keys are matched exactly, and a missing key returns a null cell. Only the buckets for the
    requested keys are read.
    """
    if (key is None) == (requests is None):
        raise ValueError("give either a key or a table of requests")
    requests_df = (
        read_table(spark, requests)
        if requests
        else _create_single_row_df(spark, user_key=key)
    )
    store_df = read_table(
        spark, store, schemas.PACKED_STORE, requests_df.select("user_key")
    )
    return join_salted(
        requests_df, store_df.toDF("user_key", "packed"), "user_key", "left"
    )


def put_cells(
    spark: SparkSession,
    store: str,
    key: str | None = None,
    cell: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert one `key` and `cell`, or a `source` table of them, rewriting only affected buckets."""
    if (key is None) == (source is None):
        raise ValueError("give either a key or a source table")
    updates = (
        _read_store(spark, source)
        if source
        else _create_single_row_df(spark, row_key=key, packed=cell)
    )
    return BucketedTable(spark, store).upsert(updates, "row_key")


def expire_users(
    spark: SparkSession,
    store: str,
    ratings: str,
    as_of: str,
    idle_days: int = 180,
    seed_from: str | None = None,
) -> DataFrame:
    """Delete users with no ratings since `idle_days` before `as_of` (ISO time, UTC by default).

    Returns every key with its outcome and, for retained keys, the cell read back from the store.
    """
    as_of_time = datetime.fromisoformat(as_of)
    cutoff = as_of_time.replace(tzinfo=as_of_time.tzinfo or timezone.utc) - timedelta(
        days=idle_days
    )
    table = BucketedTable(spark, store)
    store_df = _read_store(
        spark, store if table.versions.numbers() else seed_from or store
    )
    ratings_df = valid_ratings(read_table(spark, ratings, schemas.RATINGS))
    status_df = materialize(
        cells.with_expiry_status(store_df, ratings_df, int(cutoff.timestamp()))
    )
    retained_df = table.replace(
        status_df.filter("outcome = 'kept'").select(store_df.columns), "row_key"
    )
    return status_df.drop("packed").join(retained_df, "row_key", "left")


def list_users(spark: SparkSession, store: str) -> DataFrame:
    """List every key in the store with its position in lexicographic order."""
    return cells.list_users(_read_store(spark, store))


def _create_single_row_df(spark: SparkSession, **values: str | None) -> DataFrame:
    columns = [lit(value).cast("string").alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(columns)


def _read_store(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PACKED_STORE)


def _read_run_with_titles(
    spark: SparkSession, source: str, catalog: str, size: int
) -> DataFrame:
    ranked_df = rank_lists(read_table(spark, source, schemas.CANDIDATE_LISTS), size)
    return with_title(ranked_df, read_table(spark, catalog, schemas.MOVIES))
