"""Ratings and catalog input files for the batch jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, when

from reeltide.operators.deliveries import OK
from reeltide.reporting import report
from reeltide.sources.csv_files import (
    LINE_REPORT_COLUMNS,
    check_catalog,
    check_ratings,
    valid_rows,
)
from reeltide.sources.scratch import ScratchDir
from reeltide.sources.tables import write_table


@dataclass(frozen=True)
class InputFiles:
    """Input CSV paths. Set `multi_line` if quoted catalog titles may span lines."""

    ratings: str
    catalog: str
    multi_line: bool = False

    def load(self, scratch: ScratchDir, quarantine: str) -> tuple[DataFrame, DataFrame]:
        """Load valid ratings and movies, writing invalid lines to two tables under `quarantine`."""
        spark = scratch.spark

        @inheritable_thread_target(spark)
        def load_valid_rows(
            name: str, validate: Callable[..., DataFrame], *args: object
        ) -> DataFrame:
            file_name_if_invalid = when(col("status") != OK, col("file_name"))
            checked = validate(spark, *args).withColumn(
                "file_name", file_name_if_invalid
            )
            return valid_rows(sift_lines(name, checked, scratch, quarantine))

        with ThreadPoolExecutor() as pool:
            ratings_future = pool.submit(
                load_valid_rows, "ratings", check_ratings, self.ratings
            )
            movies_future = pool.submit(
                load_valid_rows, "movies", check_catalog, self.catalog, self.multi_line
            )
        return ratings_future.result(), movies_future.result()


def sift_lines(
    name: str, checked: DataFrame, scratch: ScratchDir, quarantine: str
) -> DataFrame:
    """Count and quarantine invalid lines and return the valid ones, parsing the input only once."""
    is_invalid = col("status") != OK
    observation = Observation()
    metrics = count("*").alias("lines"), count_if(is_invalid).alias("bad")
    lines = scratch.store(checked.observe(observation, *metrics))
    quarantine_columns = [
        column
        for column in lines.columns
        if column in (*LINE_REPORT_COLUMNS, "line_no")
    ]
    write_table(
        lines.filter(is_invalid).select(quarantine_columns), f"{quarantine}/{name}"
    )
    summary = "{lines} rows, {bad} of them set aside".format(**observation.get)
    report(f"{name}: {summary}", valid_rows(lines), 5)
    return lines.filter(~is_invalid)
