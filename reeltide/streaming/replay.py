"""Replay a stored table through a streaming job in batches, to rebuild or verify its output."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from reeltide.sources.scratch import ScratchDir, scratch_path
from reeltide.sources.tables import NumberedPartitions
from reeltide.streaming.runner import StreamConfig

REPLAY_BATCHES = 3
IMMEDIATE_TRIGGER = "0 seconds"

StreamJob = Callable[[SparkSession, StreamConfig], StreamingQuery]


def batch_by_range(
    rows: DataFrame, order_col: Column, n_batches: int = REPLAY_BATCHES
) -> Column:
    """Assign zero-based batch IDs by splitting the numeric `order_col` into equal-width ranges."""
    order_col = order_col.cast("double")
    min_value, max_value = rows.agg(F.min(order_col), F.max(order_col)).first()
    if min_value == max_value:
        return lit(0)
    return least(
        floor((order_col - min_value) * (n_batches / (max_value - min_value))),
        lit(n_batches - 1),
    )


def batch_by_arrival(messages: DataFrame, n_batches: int = REPLAY_BATCHES) -> Column:
    """Assign batch IDs by message arrival time."""
    return batch_by_range(messages, unix_micros("arrived_at"), n_batches)


class Replay:
    """Splits a table by the integer column `batch` and replays the batches in ascending order.

    The staged copy and the checkpoint are deleted when the `with` block exits; the target is kept.
    """

    def __init__(self, rows: DataFrame, batch: Column):
        self._spark = rows.sparkSession
        self._scratch = ScratchDir(self._spark)
        self._waiting = NumberedPartitions(
            self._spark, self._scratch.new_path(), "segment"
        )
        # Jobs that also accept text files detect the input format from the suffix.
        self._released = NumberedPartitions(
            self._spark, f"{self._scratch.path}/fed.parquet", "segment"
        )
        self._released.folder.create()
        self._fed = 0
        writer = rows.withColumn("segment", batch).write.partitionBy("segment")
        writer.parquet(self._waiting.folder.path)
        self.batches = self._waiting.numbers()
        self.setup = StreamConfig(
            source=self._released.folder.path,
            target=scratch_path(self._spark),
            checkpoint=self._scratch.new_path(),
            trigger=IMMEDIATE_TRIGGER,
        )

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scratch.__exit__(*exc_info)

    def run(self, job: StreamJob, up_to: int | None = None) -> None:
        """Start the job, replay pending batches (through `up_to`, if given), and stop it."""
        pending = [
            batch_id
            for batch_id in self.batches[self._fed :]
            if up_to is None or batch_id <= up_to
        ]
        query = job(self._spark, self.setup)
        try:
            for batch_id in pending:
                self._waiting.part(batch_id).move_to(self._released.part(batch_id))
                self._fed += 1
                # Retry: a trigger that listed the directory just before the move reports no new data.
                while query.isActive and _count_completed_batches(query) < self._fed:
                    query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()


def replay(job: StreamJob, rows: DataFrame, batch: Column) -> str:
    """Run the job over all batches of `rows` and return its target path."""
    with Replay(rows, batch) as replayer:
        replayer.run(job)
        return replayer.setup.target


def _count_completed_batches(query: StreamingQuery) -> int:
    """Count the file source batches the query has completed, including those before a restart."""
    progress = query.lastProgress
    end_offset = progress and json.loads(progress.json)["sources"][0]["endOffset"]
    return end_offset["logOffset"] + 1 if end_offset else 0
