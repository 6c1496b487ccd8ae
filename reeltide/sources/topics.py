"""Topics of keyless messages, backed by Kafka or by a directory that emulates a broker.

Both return records as (partition_id, msg_offset, arrived_at, payload).
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reeltide import schemas
from reeltide.sources.tables import NumberedPartitions

_KAFKA_SCHEME = "kafka://"
# The low bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_MASK = (1 << 33) - 1
_PARTITIONS_PER_SEGMENT = 1 << 32


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory and its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **(options or {})
    )
    return reader.parquet(path)


class FolderTopic:
    """A Parquet-backed topic. Each publish call commits one segment atomically."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.segments = NumberedPartitions(spark, path, "segment")
        self.options = options

    def publish(self, messages: DataFrame, tag: str | None = None) -> int:
        """Publish the `message` column and return the count. Skip and return 0 if `tag` exists."""
        if tag and self.segments.tagged(tag):
            return 0
        segment = self.segments.next_number()
        base_partition_id = lit(segment * _PARTITIONS_PER_SEGMENT).cast("bigint")
        records = messages.select(
            (base_partition_id + spark_partition_id()).alias("partition_id"),
            monotonically_increasing_id().bitwiseAND(_ROW_MASK).alias("msg_offset"),
            current_timestamp().alias("arrived_at"),
            col("message").cast("binary").alias("payload"),
        )
        if not self.segments.add(records, segment, tag):
            raise OSError(f"another writer took {self.segments.part(segment).path}")
        return self.segments.read([segment], schemas.MESSAGES).count()

    def read(self) -> DataFrame:
        """Read all available records as a batch DataFrame."""
        reader = self.spark.read.schema(schemas.MESSAGES).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.segments.folder.path)

    def unread(self, offset: dict, checkpoint: str) -> DataFrame:
        """Read the records in files that the stream had not consumed as of `offset`."""
        source_log = self.spark.read.schema("path string, batchId bigint").json(
            f"{checkpoint}/sources/0"
        )
        consumed = source_log.filter(col("batchId") <= offset["logOffset"]).agg(
            collect_set("path")
        )
        consumed_paths = {urlparse(file).path for file in consumed.first()[0]}
        unread_files = [
            file
            for file in self.read().inputFiles()
            if urlparse(file).path not in consumed_paths
        ]
        return self.spark.read.schema(schemas.MESSAGES).parquet(
            *map(unquote, unread_files)
        )

    def stream(self) -> DataFrame:
        """Stream from the earliest record. A consumer may start before anything is published."""
        self.segments.folder.create()
        return stream_folder(
            self.spark, self.segments.folder.path, schemas.MESSAGES, self.options
        )


class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    @property
    def consumer_options(self) -> dict[str, str]:
        """Kafka source options. By default, start at the earliest offset and tolerate data loss."""
        defaults = {"startingOffsets": "earliest", "failOnDataLoss": "false"}
        return {"subscribe": self.name, **defaults, **self.options}

    def publish(self, messages: DataFrame, tag: str | None = None) -> int:
        """Publish the `message` column with at-least-once delivery and return the message count.

        Kafka does not store tags, so `tag` is ignored and publishing again produces duplicates.
        """
        values = messages.select(col("message").alias("value"))
        values.write.format("kafka").options(topic=self.name, **self.options).save()
        return values.count()

    def read(self) -> DataFrame:
        """Read all available records as a batch DataFrame."""
        return from_kafka(self.spark.read.load(format="kafka", **self.consumer_options))

    def unread(self, offset: dict, checkpoint: str) -> DataFrame:
        """Read the records that the stream had not consumed as of `offset`."""
        options = self.consumer_options | {"startingOffsets": json.dumps(offset)}
        return from_kafka(self.spark.read.load(format="kafka", **options))

    def stream(self) -> DataFrame:
        """Stream from the earliest record."""
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.consumer_options)
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema used by the operators."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )


def open_topic(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> FolderTopic | KafkaTopic:
    """Open a topic from a `kafka://HOST:PORT[,HOST:PORT]/NAME` URI or a directory path."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, location, options)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://HOST:PORT/NAME, got {location!r}")
    return KafkaTopic(spark, servers, name, options)
