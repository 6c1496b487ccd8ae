"""Edge-case test tables. All content, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

from reeltide import schemas
from tests.builders import (
    INF,
    NAN,
    WIDE_ID,
    make_line_rows,
    timestamp_at,
    make_click_payload,
    write_parquet,
)

SECONDS_PER_DAY = 86_400
SECONDS_TO_MIDNIGHT = 14 * 3600
MOVIE_IDS = [*range(1, 15), -3, WIDE_ID]
USER_IDS = [*range(1, 25), -5, WIDE_ID]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        "ratings": _generate_ratings(rng),
        "movies": _MOVIES,
        "click_messages": _generate_click_messages(rng),
        "click_log_lines": _CLICK_LOG_LINES,
        "rating_lines": _generate_rating_lines(rng),
        "movie_lines": _MOVIE_LINES,
        "ranking_history": _generate_ranking_history(rng),
        "rec_store": _STORE_ROWS,
        "rec_requests": _REQUESTS,
        "candidate_lists": _CANDIDATE_LISTS,
        "user_vectors": _vectors(rng, [*USER_IDS[:18], WIDE_ID, 900]),
        "movie_vectors": _vectors(rng, [*MOVIE_IDS[1:], *range(900, 905)]),
    }
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", schemas.TABLES[name], rows)
    return str(output_dir)


def _generate_ratings(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        0,
        1,
        1_700_000_000,
        1_701_388_799,
        1_701_388_800,
        1_704_067_200,
        17 * 10**11,
    ]
    base_rows = [
        (user, movie, rng.randint(1, 10) / 2, rng.choice(timestamps))
        for user in USER_IDS
        for movie in rng.choices(MOVIE_IDS, k=rng.randint(1, 16))
    ]
    out_of_range = [(1, 2, rating, 5) for rating in (None, NAN, INF, -1.0, 0.0, 10.0)]
    non_half_star = [(2, 3, 3.75, 4_102_444_799), (2, 4, 0.74, 4_102_444_800)]
    incomplete = [
        (None, 1, 3.0, 5),
        (70, None, 3.0, 5),
        (None, None, None, None),
        (71, 1, NAN, 5),
    ]
    isolated_component = [(80, 81, 4.0, 5), (81, 81, 2.0, 5), (81, 80, 2.0, 5)]
    return (
        base_rows
        + base_rows[:9]
        + out_of_range
        + non_half_star
        + incomplete
        + isolated_component
    )


def _generate_click_messages(rng: random.Random) -> list[tuple]:
    base_times = [
        0,
        3600,
        SECONDS_TO_MIDNIGHT - 20,
        SECONDS_PER_DAY,
        3 * SECONDS_PER_DAY,
        -40 * SECONDS_PER_DAY,
    ]
    payloads = [
        make_click_payload(
            rng.choice([1] * 8 + MOVIE_IDS), rng.choice(base_times) + rng.randint(0, 40)
        )
        for _ in range(400)
    ]
    payloads += [
        make_click_payload(77, SECONDS_TO_MIDNIGHT + second)
        for second in (-30, -20, -10, 0, 10, 21)
    ]
    payloads += [
        None,
        b"",
        b"\xff\xfe\x00",
        b"[1]",
        b"null",
        b"{}",
        make_click_payload(1, 0)[:-1],
        make_click_payload(1, 0) + b"x",
        b'{"movieId":7.9,"timestamp":"2025-03-12 10:00:00"}',
        b'{"movieId":1,"timestamp":"2025-02-30 10:00:00"}',
        b'{"movieId":9223372036854775808,"timestamp":"2025-03-12 10:00:00"}',
        b'{"movieId":"+007","timestamp":"2025-03-12"}',
        b'{"movieId":2,"timestamp":"1969-12-31 23:59:58.5"}',
        b' {"timestamp":"2025-03-12T06:29:59.9999999-03:30","from":{"movieId":5},"movieId":0} ',
    ]
    rng.shuffle(payloads)
    records, offsets = [], [0, 2**40, 17]
    for index, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 12 + [2, 90])
        records.append(
            (partition, offsets[partition], timestamp_at(index * 300.25), payload)
        )
    day_without_clicks = [(3, 5, timestamp_at(4 * SECONDS_PER_DAY), b"{")]
    return records + records[::11] + records[:3] + day_without_clicks


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    header = "userId,movieId,rating,timestamp"
    malformed = ["", header, "1,2", "1,2,3,5,9", '1,"2,3,4']
    invalid_ids = ["1,2.0,3,4", "x,2,3,4", "１,2,3,4", f"{2**63},2,3,4"]
    invalid_values = ["1,2,,4", "1,2,5.5,4", "1,2,NaN,4", "1,2,4d,4", "1,2,4,soon"]
    non_canonical = ['"1"," 2 ","4.5",""', " +1 , 02 , .5 , -4 ", "1,2,5.,"]
    edge_cases = malformed + invalid_ids + invalid_values + non_canonical
    rows = make_line_rows("a.csv", ["\ufeff" + header, *edge_cases]) + make_line_rows(
        "empty.csv", [header]
    )
    for file_name in ("b.csv", "c.csv", "d.csv", "e.csv"):
        valid_lines = [
            f"{rng.choice(USER_IDS[:9])},{rng.choice(MOVIE_IDS)},{rng.randint(1, 10) / 2},"
            f"{rng.choice(['', 1, 1_700_000_000])}"
            for _ in range(40)
        ]
        rows += make_line_rows(file_name, [header, *valid_lines])
    return rows


def _generate_ranking_history(rng: random.Random) -> list[tuple]:
    rows = [
        (
            batch_id,
            timestamp_at(start),
            timestamp_at(start + 10),
            movie,
            rng.randint(1, 3),
        )
        for batch_id, num_movies in ((0, 3), (1, 16), (5, 12), (9, 4))
        for movie in MOVIE_IDS[-num_movies:]
        for start in rng.sample(range(-10, 30, 5), rng.randint(1, 3))
    ]
    return rows + rows[::4] + [(6, *row[1:]) for row in rows if row[0] == 5]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = [[rng.randint(-64, 128) / 128 for _ in range(10)] for _ in ids]
    vectors[1:7] = [
        vectors[0],
        [0.0] * 10,
        [NAN] * 10,
        [1.0] * 8,
        [1.0] * 9 + [None],
        [INF] * 10,
    ]
    vectors[7] = [2 * value for value in vectors[0]]
    return list(zip(ids, vectors))


_MOVIES = [
    (1, "Harbor: Dawn", "Drama"),
    (1, "Harbor: Dawn", "Drama"),
    (2, 'The "Quiet", Year', "drama"),
    (2, "", "Noir"),
    (3, "灯塔 | 🎞", " Drama "),
    (3, "𝔏ate", None),
    (4, None, ""),
    (5, "two\nlines\\", "Noir"),
    (6, "～", "～"),
    (6, "🎞", "🎞"),
    (WIDE_ID, "null", "Noir"),
    (None, "No id", "Lost"),
    (99, "Never rated", "Silent"),
    *((movie, "Same title", "Drama") for movie in range(7, 13)),
]
_CLICK_LOG_LINES = make_line_rows(
    "only-header.csv", ["movieId,timestamp"]
) + make_line_rows(
    "clicks.csv",
    [
        *(
            "\ufeffmovieId,timestamp",
            "movieId,timestamp",
            "",
            "5",
            "5,",
            ",2025-03-12 10:00:00",
        ),
        *(["14,2025-03-12 10:00:05"] * 3),
        *(" 007 , 2025-03-12 07:59:59 ", "-3,2025-03-12 08:00:00"),
        f"{WIDE_ID},2025-03-09 02:30:00",
        *('"5",2025-03-12 10:00:00', "5,2025-03-12T10:00:00", "5,2025-02-29 10:00:00"),
        *(
            "5,2025-03-12 24:00:00",
            "5,2025-03-12 10:00:00,tv",
            "5,2025-03-12 10:00:00" * 300,
        ),
    ],
)
_MOVIE_LINES = make_line_rows(
    "B.csv", ["movieId,title,category", "1,Early,Noir", "3e9,x,7"]
) + make_line_rows(
    "a.csv",
    [
        *(
            "\ufeffmovieId,title,category",
            "1,First,Drama",
            "1,,",
            '200,"Salt, ""Smoke""", Noir ',
        ),
        *(
            '201,"Unclosed,Noir',
            "202,Too,many,fields",
            "",
            "m-1,Bad id,Noir",
            '"203","灯塔",""',
        ),
        '204,"' + 'long "" ' * 3000 + '",Epic',
    ],
)
_STORE_ROWS = [
    ("1", "1:Harbor: Dawn:4.5|2:Old:4.35|2:Old:-0.25"),
    ("01", "3:Other:1"),
    ("2", None),
    ("3", ""),
    ("4", "|3:灯塔 | 🎞:3.0||4::7.45::| +5 :null: 9.5E-4 |"),
    ("5", "x:Bad:1|1:NaN:NaN|1:Huge:1e999|1:None:|1:2|:::|9223372036854775808:Wide:1"),
    ("100", f"{WIDE_ID}:null:2.5|7:Same title:.5"),
    ("qa-1", "1:Test:1.0"),
    ("0", "1:Zero:1.0"),
    ("～", None),
    ("🎞", None),
]
_VALID_KEYS = ["1", " 1 ", "01", "2", "3", "4", "5", "100", "6", "1"]
_INVALID_KEYS = ["0", "00", "-1", "１", "", None, "qa-1"]
_REQUESTS = [
    (n, key, timestamp_at(n * 700)) for n, key in enumerate(_VALID_KEYS + _INVALID_KEYS)
]
_CANDIDATE_LISTS = [
    (1, [(3, 1.0), (2, 4.0), (1, 4.0), (2, 4.5), (WIDE_ID, 4.0)]),
    (2, None),
    (3, []),
    (4, [None, (None, 5.0), (1, None), (2, NAN), (3, INF), (4, -0.5)]),
    (5, [(6, 0.00095), (500, 8.589973e9), (5, 0.001)]),
    (6, [(1, NAN)]),
    (7, [(movie, 3.25) for movie in reversed(MOVIE_IDS)]),
    (100, [(7, 0.0), (7, 0.0)]),
    (WIDE_ID, [(1, 1e7), (8, 2.0)]),
]
