"""Batch job for exploratory analysis of ratings."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.jobs.inputs import InputFiles
from reeltide.operators.exploration import dimension_reports
from reeltide.operators.frames import union_with_labels
from reeltide.sources.scratch import ScratchDir
from reeltide.sources.tables import write_table


def explore_ratings(spark: SparkSession, files: InputFiles, target: str) -> DataFrame:
    """Read ratings and catalog files and overwrite one report table per dimension under `target`.

    Invalid lines are written to the `quarantine` subdirectory of `target`.
    """
    with ScratchDir(spark) as scratch:
        ratings, movies = files.load(scratch, f"{target}/quarantine")
        reports = dimension_reports(ratings, movies)
        saved_reports = {
            name: write_table(df, f"{target}/{name}") for name, df in reports.items()
        }
    return union_with_labels("dimension", saved_reports)
