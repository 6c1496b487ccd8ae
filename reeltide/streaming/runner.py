"""Helpers for starting streaming queries: triggers, checkpoints and batch handlers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reeltide.session import fill_unset, local_defaults
from reeltide.sources.files import Folder
from reeltide.sources.tables import KeyedTable

DEFAULT_TRIGGER = "5 seconds"
AVAILABLE_NOW = "available-now"
# Most jobs accept arbitrarily late clicks, so use RocksDB to let state grow beyond the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per rename.
_MOUNT_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamConfig:
    """Source, target, checkpoint and trigger settings for a streaming query.

    `trigger` is a processing-time interval, or `available-now` to process available data and stop.
    `source_options` are passed to the source, e.g. `maxOffsetsPerTrigger` or `maxFilesPerTrigger`.
    """

    source: str
    target: str
    checkpoint: str
    trigger: str = DEFAULT_TRIGGER
    source_options: dict[str, str] = field(default_factory=dict)


def apply_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """Set a processing-time or `available-now` trigger on the writer."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_sink(
    spark: SparkSession, writer: DataStreamWriter, setup: StreamConfig
) -> StreamingQuery:
    """Start a streaming query with the configured trigger and checkpoint."""
    defaults = _STATE_STORE_DEFAULTS | local_defaults(spark)
    if Folder(spark, setup.checkpoint).is_mounted():
        defaults |= _MOUNT_CHECKPOINT_DEFAULTS
    with _with_default_conf(spark, defaults):
        return apply_trigger(writer, setup.trigger).start(
            checkpointLocation=setup.checkpoint
        )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    setup: StreamConfig,
    *,
    mode: str = "append",
    target_filled: bool = False,
    then: Callable[
        [DataFrame, int, int], None
    ] = lambda batch_df, batch_id, row_count: None,
) -> StreamingQuery:
    """Call `batch_handler(batch_df, batch_id)` for every non-empty micro-batch.

    Each batch is cached to avoid recomputation. `then` is called after the handler, with the row
    count as a third argument.

    `target_filled` indicates that the target already contains batches. In that case a new
    checkpoint is rejected: its batch IDs would restart at 0 and be skipped as duplicates.
    """
    spark = stream_df.sparkSession
    if target_filled and not (Folder(spark, setup.checkpoint) / "offsets").names():
        raise ValueError(
            f"the target was not written by the stream at {setup.checkpoint}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Counting evaluates every partition, which the state store needs in order to commit.
            if row_count := batch_df.count():
                batch_handler(batch_df, batch_id)
                then(batch_df, batch_id, row_count)
        finally:
            batch_df.unpersist()

    return start_sink(
        spark, stream_df.writeStream.outputMode(mode).foreachBatch(process_batch), setup
    )


def start_upserts(
    agg_df: DataFrame, table: KeyedTable, setup: StreamConfig
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a keyed table."""
    table_exists = table.exists()
    return start_foreach_batch(
        agg_df, table.upsert, setup, mode="update", target_filled=table_exists
    )


@contextmanager
def _with_default_conf(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset options. A query copies the session conf at startup."""
    applied_keys = fill_unset(spark, options)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
