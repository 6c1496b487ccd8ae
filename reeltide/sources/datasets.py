"""Access to a data directory that stores each of the service's tables as `NAME.parquet`."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reeltide import schemas
from reeltide.sources.csv_files import write_catalog, write_ratings
from reeltide.sources.scratch import ScratchDir
from reeltide.sources.tables import read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a plain or versioned table from `data_dir` with its declared schema."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


@contextmanager
def exported_as_csv(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, str]]:
    """Export the ratings and catalog unchanged as temporary CSV job input and yield the paths."""
    with ScratchDir(spark) as scratch:
        ratings_path = scratch.new_path()
        catalog_path = scratch.new_path()
        write_ratings(load(spark, data_dir, "ratings"), ratings_path)
        write_catalog(load(spark, data_dir, "movies"), catalog_path)
        yield ratings_path, catalog_path
