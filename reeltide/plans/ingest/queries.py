"""Queries that ingest input files and click messages and check their data quality."""

from pyspark.sql import DataFrame, SparkSession

from reeltide import schemas
from reeltide.jobs import ingest
from reeltide.operators import quality
from reeltide.operators.clicks import parse_clicks
from reeltide.operators.deliveries import infer_column_types
from reeltide.operators.frames import union_with_labels
from reeltide.sources.datasets import load, table_path
from reeltide.sources.scratch import scratch_path


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings CSV and return each line's status, with parsed fields for valid lines."""
    source = table_path(data_dir, "rating_lines")
    return ingest.load_ratings(spark, source, scratch_path(spark), scratch_path(spark))


def catalog_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog CSV, preserving quoted and non-Latin titles."""
    source = table_path(data_dir, "movie_lines")
    return ingest.load_catalog(spark, source, scratch_path(spark), scratch_path(spark))


def click_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load click logs with UTC+08:00 timestamps into a table partitioned by UTC day."""
    source = table_path(data_dir, "click_log_lines")
    target = scratch_path(spark)
    return ingest.load_click_log(
        spark, source, target, scratch_path(spark), zone="+08:00"
    )


def click_log_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the click logs and return the JSON message sent for each valid line."""
    source = table_path(data_dir, "click_log_lines")
    return ingest.publish_click_log(spark, source, scratch_path(spark))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types to detect mismatches with the declared schema."""
    source_tables = ("rating_lines", "movie_lines")
    inferred = {
        name: infer_column_types(load(spark, data_dir, name)) for name in source_tables
    }
    return union_with_labels("source", inferred)


def ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming ratings into the history, keeping the latest per user and movie."""
    source = table_path(data_dir, "rating_lines")
    history_path = table_path(data_dir, "ratings")
    return ingest.merge_rating_delivery(
        spark, source, scratch_path(spark), seed_from=history_path
    )


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming movies into the catalog, keeping one row per movie."""
    source = table_path(data_dir, "movie_lines")
    catalog_path = table_path(data_dir, "movies")
    return ingest.merge_catalog_delivery(
        spark, source, scratch_path(spark), seed_from=catalog_path
    )


def click_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's records and return the valid clicks."""
    return parse_clicks(load(spark, data_dir, "click_messages")).drop("arrived_at")


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic records that the click jobs reject, with the rejection reason."""
    source = table_path(data_dir, "click_messages")
    return ingest.quarantine_clicks(spark, source, scratch_path(spark)).drop("payload")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous offset ranges to detect missing and redelivered topic records."""
    return quality.offset_runs(load(spark, data_dir, "click_messages"))


def click_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile click arrival delay per hour to help choose a lateness threshold."""
    return quality.lateness_profile(
        parse_clicks(load(spark, data_dir, "click_messages"))
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid values, duplicate keys and unmatched ids in the ratings and catalog."""
    return quality.count_quality_issues(
        load(spark, data_dir, "ratings"), load(spark, data_dir, "movies")
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the service's tables."""
    return quality.row_counts(
        {name: load(spark, data_dir, name) for name in schemas.TABLES}
    )
