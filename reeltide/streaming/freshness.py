"""Monitor the trending job's freshness SLO: write a message's clicks within five seconds."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lag, lit, timestamp_millis, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from reeltide.operators.quality import FRESHNESS_GOAL_SECONDS
from reeltide.reporting import report
from reeltide.sources.tables import NumberedPartitions
from reeltide.sources.topics import open_topic
from reeltide.streaming.runner import StreamConfig
from reeltide.streaming.trending import ARRIVALS, start_trending

_METRICS_SCHEMA = (
    "stored_at timestamp, input_rows bigint, batch_seconds double, input_rate double, "
    "processing_rate double, mean_delay double, max_delay double, backlog_rows bigint, "
    "state_rows bigint, state_bytes bigint"
)
_POLL_SECONDS = 0.25


class FreshnessMonitor:
    """Logs one row of metrics per batch of a running trending query.

    Latency is measured from a message's arrival at the topic to the end of its batch. The backlog
    counts messages that have arrived by then but are past the batch's end offset.
    """

    def __init__(
        self, spark: SparkSession, query: StreamingQuery, setup: StreamConfig, log: str
    ):
        self.query = query
        self.topic = open_topic(spark, setup.source, setup.source_options)
        self.checkpoint = setup.checkpoint
        self.log = NumberedPartitions(spark, log, "batch_id")
        self.messages_seen = 0
        self._last_batch = -1
        self._last_report: str | None = None

    def watch(self, message_limit: float = float("inf")) -> None:
        """Log completed batches until the query terminates or has read `message_limit` messages."""
        terminated = False
        while not terminated and self.messages_seen < message_limit:
            terminated = self.query.awaitTermination(_POLL_SECONDS)
            for progress in self._unlogged_batches():
                self._record(progress)

    def _unlogged_batches(self) -> list[StreamingQueryProgress]:
        last_progress = self.query.lastProgress
        if not last_progress or last_progress.timestamp == self._last_report:
            return []
        self._last_report = last_progress.timestamp
        batches = (
            progress for progress in self.query.recentProgress if progress.numInputRows
        )
        return [progress for progress in batches if progress.batchId > self._last_batch]

    def _record(self, progress: StreamingQueryProgress) -> None:
        arrivals = progress.observedMetrics[ARRIVALS]
        state = progress.stateOperators[0]
        started_at = datetime.fromisoformat(progress.timestamp.replace("Z", "+00:00"))
        stored_millis = round(started_at.timestamp() * 1000) + progress.batchDuration
        stored_at = timestamp_millis(lit(stored_millis))
        max_delay = (stored_millis - arrivals.oldest) / 1000
        metrics = {
            "stored_at": stored_at,
            "input_rows": progress.numInputRows,
            "batch_seconds": progress.batchDuration / 1000,
            "input_rate": progress.inputRowsPerSecond,
            "processing_rate": progress.processedRowsPerSecond,
            "mean_delay": (stored_millis - arrivals.mean) / 1000,
            "max_delay": max_delay,
            "backlog_rows": count_if(col("arrived_at") <= stored_at),
            "state_rows": state.numRowsTotal,
            "state_bytes": state.memoryUsedBytes,
        }
        end_offset = json.loads(progress.json)["sources"][0]["endOffset"]
        unread = self.topic.unread(end_offset, self.checkpoint)
        metrics_df = unread.agg(
            *(lit(value).alias(name) for name, value in metrics.items())
        )
        self.log.add(
            metrics_df.to(StructType.fromDDL(_METRICS_SCHEMA)), progress.batchId
        )
        report(
            f"batch {progress.batchId}: oldest message stored after {max_delay:.1f} s"
        )
        self.messages_seen += progress.numInputRows
        self._last_batch = progress.batchId


def freshness_report(
    spark: SparkSession, log: str, goal_seconds: float = FRESHNESS_GOAL_SECONDS
) -> DataFrame:
    """Return end-to-end latency, throughput, backlog and state growth for each logged batch.

    State growth is relative to the previous logged batch. It is null for the first entry if
    logging started mid-stream.
    """
    partitions = NumberedPartitions(spark, log, "batch_id")
    state_rows = col("state_rows")
    prev_state_rows = lag(state_rows).over(Window.orderBy("batch_id"))
    derived_cols = {
        "state_growth": state_rows
        - when(col("batch_id") == 0, 0).otherwise(prev_state_rows),
        "within_goal": col("max_delay") <= goal_seconds,
    }
    metrics_df = partitions.read(partitions.numbers(), _METRICS_SCHEMA)
    return metrics_df.select("batch_id", *metrics_df.columns[:-1]).withColumns(
        derived_cols
    )


def run_monitored_trending(
    spark: SparkSession, setup: StreamConfig, log: str
) -> DataFrame:
    """Run the trending job until it terminates, logging freshness metrics for every batch."""
    query = start_trending(spark, setup, debug_rows=0)
    try:
        FreshnessMonitor(spark, query, setup, log).watch()
    finally:
        query.stop()
    return freshness_report(spark, log)
