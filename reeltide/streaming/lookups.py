"""Streaming job for lookup requests, which arrive as Parquet files in a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltide import schemas
from reeltide.jobs.store import read_store_for_requests
from reeltide.operators.store import lookup_outcomes
from reeltide.sources.tables import KeyedTable
from reeltide.sources.topics import stream_folder
from reeltide.streaming.runner import StreamConfig, start_foreach_batch

_OUTCOMES_SCHEMA = (
    "hour_start timestamp, outcome string, request_count bigint, entry_count bigint"
)


def start_lookup_outcomes(
    spark: SparkSession, setup: StreamConfig, store: str
) -> StreamingQuery:
    """Look up each batch of requests in the store's current data and count outcomes per hour."""
    table = _open_outcomes_table(spark, setup.target)

    def process_requests(requests: DataFrame, batch_id: int) -> None:
        store_df = read_store_for_requests(spark, store, requests)
        table.upsert(lookup_outcomes(store_df, requests), batch_id)

    requests = stream_folder(
        spark, setup.source, schemas.REQUESTS, setup.source_options
    )
    return start_foreach_batch(
        requests.drop("request_id"),
        process_requests,
        setup,
        target_filled=table.exists(),
    )


def read_lookup_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts of requests and returned entries per hour and outcome."""
    return _open_outcomes_table(spark, path).read()


def _open_outcomes_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, _OUTCOMES_SCHEMA, ["hour_start", "outcome"], additive=True
    )
