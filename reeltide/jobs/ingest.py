"""Ingestion jobs for CSV files and raw click messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltide import schemas
from reeltide.functions.times import UTC, utc_date
from reeltide.jobs.inputs import InputFiles
from reeltide.operators import deliveries
from reeltide.operators.catalog import merge_catalog, with_title
from reeltide.operators.clicks import encode_clicks, rejected_messages
from reeltide.operators.frames import union_by_name
from reeltide.operators.ratings import merge_ratings
from reeltide.reporting import report
from reeltide.sources.csv_files import read_lines
from reeltide.sources.scratch import ScratchDir
from reeltide.sources.tables import read_or_seed, read_table, write_table
from reeltide.sources.topics import open_topic


def load_ratings(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> DataFrame:
    """Load ratings files into a typed table, quarantining invalid lines with an error reason."""
    return _load_with_quarantine(
        deliveries.validate_rating_lines(read_lines(spark, source)), target, quarantine
    )


def load_catalog(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> DataFrame:
    """Load catalog files into a typed table, quarantining invalid lines with an error reason."""
    return _load_with_quarantine(
        deliveries.validate_catalog_lines(read_lines(spark, source)), target, quarantine
    )


def load_by_header(
    spark: SparkSession, files: InputFiles, target: str, quarantine: str
) -> DataFrame:
    """Load ratings files into a table, resolving columns by header and joining catalog titles.

    Returns the status of every rating line, plus the parsed fields of valid lines.
    """
    with ScratchDir(spark) as scratch:
        valid_df = write_table(with_title(*files.load(scratch, quarantine)), target)
    rejected_df = read_table(spark, f"{quarantine}/ratings", "status string")
    return union_by_name(rejected_df, valid_df.withColumn("status", lit(deliveries.OK)))


def load_click_log(
    spark: SparkSession, source: str, target: str, quarantine: str, zone: str = UTC
) -> DataFrame:
    """Load click logs with timestamps in `zone` into a table partitioned by UTC date."""
    validated_df = deliveries.validate_click_lines(read_lines(spark, source), zone)
    write_table(deliveries.rejected_lines(validated_df), quarantine)
    clicks = deliveries.valid_lines(validated_df).withColumn(
        "click_day", utc_date("click_time")
    )
    return write_table(
        clicks.hint("rebalance", "click_day"), target, partition_by=["click_day"]
    )


def publish_click_log(
    spark: SparkSession,
    source: str,
    target: str,
    zone: str = UTC,
    target_options: dict[str, str] | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Publish each valid click log line once, as a JSON message without a key.

    File-based topics accept only the first publish with a given `tag`, making reruns idempotent.
    """
    messages = encode_clicks(
        deliveries.parse_click_lines(read_lines(spark, source), zone)
    )
    published_count = open_topic(spark, target, target_options).publish(messages, tag)
    report(f"published {published_count} click messages")
    return messages


def quarantine_clicks(
    spark: SparkSession,
    source: str,
    target: str,
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """Quarantine a topic's invalid click messages with their raw bytes and rejection reason."""
    return write_table(
        rejected_messages(open_topic(spark, source, source_options).read()), target
    )


def merge_rating_delivery(
    spark: SparkSession, source: str, target: str, seed_from: str | None = None
) -> DataFrame:
    """Merge ratings files into the history, keeping the latest rating per user and movie."""
    history = read_or_seed(spark, target, seed_from, schemas.RATINGS)
    updates = deliveries.parse_rating_lines(read_lines(spark, source))
    return write_table(merge_ratings(history, updates), target)


def merge_catalog_delivery(
    spark: SparkSession, source: str, target: str, seed_from: str | None = None
) -> DataFrame:
    """Upsert files of new and updated movies into the catalog, keeping one row per movie."""
    movies = read_or_seed(spark, target, seed_from, schemas.MOVIES)
    updates = deliveries.valid_lines(
        deliveries.validate_catalog_lines(read_lines(spark, source))
    )
    return write_table(merge_catalog(movies, updates), target)


def _load_with_quarantine(
    validated_df: DataFrame, target: str, quarantine: str
) -> DataFrame:
    """Write valid and rejected lines separately, and return every line's status and fields."""
    rejected_df = write_table(deliveries.rejected_lines(validated_df), quarantine)
    valid_df = write_table(deliveries.valid_lines(validated_df), target)
    lines = union_by_name(
        valid_df.withColumn("status", lit(deliveries.OK)), rejected_df
    )
    return lines.select(validated_df.drop("line_text").columns)
