"""Tests for click message and CSV parsing. The malformed payloads and lines are synthetic."""

from reeltide import schemas
from reeltide.operators import deliveries
from reeltide.operators.clicks import encode_clicks, parse_clicks, rejected_messages
from reeltide.sources import csv_files
from tests.builders import (
    WIDE_ID,
    make_line_rows,
    make_message_rows,
    timestamp_at,
    make_click_payload,
    make_df,
    collect_sorted_rows,
    settings,
)

TIMESTAMP_FIELD = b'"timestamp":"2025-03-12 10:00:00"'
VALID_CLICK_CASES = {
    make_click_payload(7, 0): 7,
    make_click_payload(-(2**63), 0): -(2**63),
    b'{"movieId":"+007",' + TIMESTAMP_FIELD + b"}": 7,
    b'\n{ %s, "from": {"movieId": 1}, "movieId": 0 }\t' % TIMESTAMP_FIELD: 0,
    b'{"movie\\u0049d":8,%s,"pad":"%s"}' % (TIMESTAMP_FIELD, b"x" * 100_000): 8,
}
REJECTED_CLICK_CASES = {
    None: "empty",
    b"": "empty",
    b" ": "not_json_object",
    b"null": "not_json_object",
    b'""': "not_json_object",
    b"[%s]" % make_click_payload(7, 0): "not_json_object",
    make_click_payload(7, 0)[:-1]: "not_json_object",
    make_click_payload(7, 0) + b"}": "not_json_object",
    make_click_payload(7, 0) + b"]}": "not_json_object",
    make_click_payload(7, 0) + b"," + make_click_payload(7, 0): "not_json_object",
    make_click_payload(7, 0) + b",null]}": "not_json_object",
    make_click_payload(7, 0) + b",{}]} junk": "not_json_object",
    make_click_payload(7, 0) + b',null],"x":[1': "not_json_object",
    b'null],"items":[null,' + make_click_payload(7, 0): "not_json_object",
    make_click_payload(7, 0).replace(b'"', b"'"): "not_json_object",
    b'{"movieId":07,%s}' % TIMESTAMP_FIELD: "not_json_object",
    b'{"movieId":7,%s,"note":"\xff"}' % TIMESTAMP_FIELD: "not_json_object",
    b'{"movieId":7,%s,"note":NaN}' % TIMESTAMP_FIELD: "not_json_object",
    b"{}": "bad_movie_id",
    make_click_payload(2**63, 0): "bad_movie_id",
    b'{"movieid":7,%s}' % TIMESTAMP_FIELD: "bad_movie_id",
    b'{"movieId":7.0,%s}' % TIMESTAMP_FIELD: "bad_movie_id",
    b'{"movieId":7e0,%s}' % TIMESTAMP_FIELD: "bad_movie_id",
    b'{"movieId":[7],%s}' % TIMESTAMP_FIELD: "bad_movie_id",
    b'{"movieId":7}': "bad_timestamp",
    b'{"movieId":7,"timestamp":1741577803}': "bad_timestamp",
    b'{"movieId":7,"timestamp":"2025-04-31 10:00:00"}': "bad_timestamp",
}


def test_every_message_is_parsed_or_rejected(spark):
    records = make_message_rows([*VALID_CLICK_CASES, *REJECTED_CLICK_CASES])
    messages_df = make_df(spark, schemas.MESSAGES, records * 2)
    clicks = collect_sorted_rows(parse_clicks(messages_df), "movie_id", "click_time")
    assert clicks == sorted(
        (movie_id, timestamp_at(0)) for movie_id in [*VALID_CLICK_CASES.values()] * 2
    )
    rejected_rows = collect_sorted_rows(
        rejected_messages(messages_df), "payload", "reason", "deliveries"
    )
    assert {
        payload: reason for payload, reason, _ in rejected_rows
    } == REJECTED_CLICK_CASES
    assert {delivery_count for *_, delivery_count in rejected_rows} == {2}


def test_click_encoding_round_trips(spark):
    clicks = [
        (-3, timestamp_at(-(10**9))),
        (0, timestamp_at(0)),
        (WIDE_ID, timestamp_at(59)),
    ]
    messages_df = encode_clicks(
        make_df(spark, "movie_id bigint, click_time timestamp", clicks)
    )
    assert (make_click_payload(WIDE_ID, 59).decode(),) in collect_sorted_rows(
        messages_df
    )
    assert collect_sorted_rows(parse_clicks(messages_df.toDF("payload"))) == clicks


def test_rating_line_validation_reports_first_error(spark):
    cases = {
        "1,2,4.5,9": "ok",
        '"1"," 2","5",': "ok",
        "": "field_count",
        "1,2,3,5,9": "field_count",
        '1,2,"3,9': "field_count",
        "userId,movieId,rating,timestamp": "bad_id",
        "1,2.0,9,x": "bad_id",
        "1,2,0.4,x": "bad_rating",
        "1,2,,9": "bad_rating",
        "1,2,3,9.0": "bad_time",
    }
    lines_df = make_df(
        spark, schemas.LINES, make_line_rows("r.csv", ["1,1,1,1", *cases])
    )
    assert (
        dict(
            collect_sorted_rows(
                deliveries.validate_rating_lines(lines_df), "line_text", "status"
            )
        )
        == cases
    )
    assert collect_sorted_rows(deliveries.parse_rating_lines(lines_df)) == [
        (1, 2, 4.5, 9),
        (1, 2, 5.0, None),
    ]


def test_column_types_widen_to_fit_every_value(spark):
    lines = [
        "\ufeffa,b,c,d,e",
        f"{2**31 - 1},{2**31},7.0,1,",
        f'-1, 1 ,{2**63},"x,y",',
        "x,x",
    ]
    inferred_df = deliveries.infer_column_types(
        make_df(spark, schemas.LINES, make_line_rows("f.csv", lines))
    )
    assert collect_sorted_rows(
        inferred_df, "column_name", "inferred_type", "value_count"
    ) == [
        ("a", "int", 2),
        ("b", "bigint", 2),
        ("c", "double", 2),
        ("d", "string", 2),
        ("e", "string", 0),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"{n},灯" if n % 7 else "" for n in range(1, 900)],
        "short.csv": ["head"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = collect_sorted_rows(csv_files.read_lines(spark, str(tmp_path)))
    assert actual == [
        row for name, lines in files.items() for row in make_line_rows(name, lines)
    ]


def test_catalog_round_trip_preserves_edge_case_titles(spark, tmp_path):
    titles = ['"', " padded ", "a,b", "two\nlines", "cr\rlf\r\n", "back\\", '\\"']
    titles += ["null", "灯🎞", "#"]
    movies = [
        (movie_id, title, title) for movie_id, title in enumerate([None, *titles])
    ]
    csv_files.write_catalog(
        make_df(spark, schemas.MOVIES, movies), path := str(tmp_path / "out")
    )
    assert (
        collect_sorted_rows(csv_files.read_catalog(spark, path, multi_line=True))
        == movies
    )


def test_read_ratings_supports_explicit_and_inferred_schemas(spark, tmp_path):
    path = tmp_path / "r.csv"
    path.write_text(
        f"\ufeffmovieId,userId,rating,timestamp\n{WIDE_ID},1,4.5,9\n", encoding="utf-8"
    )
    explicit_df = csv_files.read_ratings(spark, str(path))
    inferred_df = csv_files.read_ratings(spark, str(path), infer=True)
    assert (
        collect_sorted_rows(explicit_df)
        == collect_sorted_rows(inferred_df)
        == [(1, WIDE_ID, 4.5, 9)]
    )
    assert (explicit_df.dtypes[0], inferred_df.dtypes[0]) == (
        ("user_id", "bigint"),
        ("user_id", "int"),
    )


def test_read_ratings_uses_per_file_headers_and_keeps_rows_without_valid_timestamps(
    spark, tmp_path
):
    files = {
        "a.csv": "rating,userId,movieId\n" + "4,1,2\n" * 300,
        "b b.csv": "userId,movieId,rating,timestamp\n2,3,1,1970-01-02\n\n3,4,2,soon\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = collect_sorted_rows(csv_files.read_ratings(spark, str(tmp_path)))
    assert actual == [(1, 2, 4, None)] * 300 + [(2, 3, 1, None), (3, 4, 2, None)]


def test_read_ratings_accepts_padding_but_rejects_extra_fields(spark, tmp_path):
    path = tmp_path / "r.csv"
    path.write_text("userId,movieId,rating,timestamp\n 1, 2, 4.5, 9\n1,3,3,5,9\n")
    assert collect_sorted_rows(
        csv_files.read_ratings(spark, str(path)), "movie_id", "rating"
    ) == [(2, 4.5)]
