import csv
import io
import random
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform

from reeltide.functions import display, packed, times
from reeltide.functions.csv import field_value, split_fields
from reeltide.functions.numbers import to_double, to_long
from tests.builders import make_df, collect_rows, settings


def apply_column_function(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


def assert_function_results(spark, function, data_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


def utc_datetime(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly(spark, ansi):
    integers = {
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7.0": None,
        "7\n": None,
    }
    doubles = {
        "4.": 4.0,
        "-.5E1": -5.0,
        "4d": None,
        "NaN": None,
        "0x1p2": None,
        ".": None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_results(
            spark,
            to_long,
            "string",
            {**integers, " 7": None, "７": None, "": None, None: None},
        )
        assert_function_results(spark, to_double, "string", doubles)


def test_parses_iso_timestamps(spark):
    cases = {
        "2025-03-09 02:30:00": utc_datetime(2025, 3, 9, 2, 30),
        "2025-03-10T08:00:00.1234567+08:00": utc_datetime(2025, 3, 10, 0, 0, 0, 123456),
        "2024-02-29": utc_datetime(2024, 2, 29),
    }
    invalid = [
        "2025-02-29",
        "2025-03-10 24:00:00",
        "2025-03-10 08:00",
        "2025/03/10",
        "2025",
        "now",
    ]
    assert_function_results(
        spark, times.iso_to_instant, "string", cases | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize("zone", ["+08:00", "UTC+08:00", "Asia/Shanghai"])
def test_parses_naive_timestamps_in_given_time_zone(spark, zone):
    cases = {
        "2025-03-10 07:00:00": utc_datetime(2025, 3, 9, 23),
        "2025-03-10T07:00:00": None,
    }
    assert_function_results(
        spark, lambda text: times.parse_plain_timestamp(text, zone), "string", cases
    )


def test_rejects_unknown_time_zone(spark):
    with pytest.raises(ValueError, match="unknown time zone"):
        times.parse_plain_timestamp(lit(""), "Asia/Shangai")


def test_calendar_fields_use_utc_including_before_epoch(spark):
    pre_epoch = utc_datetime(1969, 12, 31, 23, 59, 59, 500_000)
    post_epoch = utc_datetime(2025, 3, 10, 0, 10)
    assert_function_results(
        spark,
        times.utc_date,
        "timestamp",
        {pre_epoch: date(1969, 12, 31), post_epoch: date(2025, 3, 10)},
    )
    hours = {
        pre_epoch: utc_datetime(1969, 12, 31, 23),
        post_epoch: utc_datetime(2025, 3, 10),
    }
    assert_function_results(spark, times.utc_hour, "timestamp", hours)
    assert_function_results(
        spark, times.utc_text, "timestamp", {pre_epoch: "1969-12-31 23:59:59"}
    )


def test_csv_parsing_round_trips_stdlib_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a," 灯\\', k=rng.randint(0, 6))) for _ in range(3)]
        for _ in range(500)
    ]
    csv.writer(buffer := io.StringIO()).writerows(records)
    lines = buffer.getvalue().splitlines()
    parsed = apply_column_function(
        spark, lambda line: transform(split_fields(line), field_value), "string", lines
    )
    assert parsed == [[field.strip(" ") for field in record] for record in records]


def test_only_leading_quote_starts_quoted_field(spark):
    cases = {'1,"open': None, '"a"b,c': None, '1,5" reel': ["1", '5" reel']}
    assert_function_results(spark, split_fields, "string", cases)


def test_scores_are_formatted_with_shortest_representation(spark):
    rng = np.random.default_rng(1)
    scores = (rng.uniform(-10, 10, 5000) * 10.0 ** rng.integers(-12, 20, 5000)).astype(
        "f4"
    )

    def format_shortest(score):
        if 0.001 <= abs(score) < 1e7:
            return np.format_float_positional(score, trim="0")
        return (
            np.format_float_scientific(score, trim="0", exp_digits=1)
            .upper()
            .replace("+", "")
        )

    assert apply_column_function(
        spark, packed.score_text, "float", scores.tolist()
    ) == list(map(format_shortest, scores))
    assert_function_results(
        spark,
        packed.score_text,
        "float",
        {4: "4.0", 0: "0.0", 0.00095: "9.5E-4", 1e7: "1.0E7"},
    )


def test_parsing_skips_only_malformed_entries(spark):
    cases = {
        "1:A:4.5|2:With: colon:4|3:C:n/a|4::3.0::|": [1, 4],
        " +5 :null: 1e-3 |6:F:1e999|7:G": [5],
        "": [],
        None: None,
    }
    assert_function_results(
        spark,
        lambda cell: packed.parse_valid_entries(cell)["movie_id"],
        "string",
        cases,
    )


def test_display_values(spark):
    assert_function_results(
        spark, display.stars, "double", {-0.6: 0, 2.5: 3, 7.4: 7, None: 0}
    )
    assert_function_results(
        spark, display.shown_score, "double", {4.35: 4.4, -0.25: -0.3, None: 0.0}
    )
    assert_function_results(
        spark, display.medal, "int", {1: "gold", 2: "silver", 3: "bronze", 4: None}
    )
    labels = {"": "电影7", None: "电影7", "null": "null"}
    assert_function_results(
        spark, lambda title: display.movie_label(lit(7), title), "string", labels
    )
