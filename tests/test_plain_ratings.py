"""Tests for rating lines that contain only digits, decimal points and commas."""

from itertools import product

from reeltide.sources.csv_files import check_ratings
from tests.builders import collect_sorted_rows


def test_plain_and_padded_lines_are_validated_identically(spark, tmp_path):
    # The malformed numbers are synthetic test data.
    numbers = [
        "4",
        "04",
        "4.",
        "4.0",
        ".5",
        ".",
        "",
        "1.2.3",
        str(2**63 - 1),
        str(2**63),
    ]
    rows = [
        (int_field, "7", rating, int_field)
        for int_field, rating in product(numbers, numbers)
    ]
    for name, delimiter in (("plain.csv", ","), ("padded.csv", " , ")):
        lines = ["userId,movieId,rating,timestamp", *map(delimiter.join, rows)]
        (tmp_path / name).write_text("\n".join(lines))
    validated_df = check_ratings(spark, str(tmp_path)).drop("line_text")
    plain_rows, padded_rows = (
        collect_sorted_rows(
            validated_df.filter(validated_df["file_name"] == name).drop("file_name")
        )
        for name in ("plain.csv", "padded.csv")
    )
    assert (
        plain_rows == padded_rows
        and sum(row[-1] == "ok" for row in plain_rows) == 3 * 5
    )
