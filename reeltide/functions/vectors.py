"""Arithmetic on factor vectors of a known rank."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import forall, get, size, sqrt

from reeltide.functions.numbers import is_finite


def is_valid_vector(vector: Column, rank: int) -> Column:
    """Check whether the vector has exactly `rank` elements, all finite."""
    return (size(vector) == rank) & forall(vector, is_finite)


def components(vector: Column, rank: int) -> list[Column]:
    """Return the vector's elements as a list of double columns."""
    return [get(vector, index).cast("double") for index in range(rank)]


def dot(left: Column, right: Column, rank: int) -> Column:
    """Compute the dot product, unrolled so that it stays in whole-stage codegen."""
    return reduce(
        add, (a * b for a, b in zip(components(left, rank), components(right, rank)))
    )


def euclidean_distance(left: Column, right: Column, rank: int) -> Column:
    """Compute the Euclidean distance between two vectors."""
    diffs = [a - b for a, b in zip(components(left, rank), components(right, rank))]
    return sqrt(reduce(add, (diff * diff for diff in diffs)))
