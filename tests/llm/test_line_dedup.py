import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    md5,
    substring,
)

from reeltide.llm import line_dedup
from reeltide.llm.buckets import sharing_a_key
from reeltide.llm.edit_distance import (
    common_prefix_length,
    edit_distance_upper_bound,
    may_be_within_edits,
    bigram_signature,
    within_edits,
    within_variable_edits,
)
from reeltide.llm.line_dedup import LineMatchSettings, dedup_lines, drop_repeated_lines
from reeltide.llm.line_segments import build_segment_keys, thinned_out
from reeltide.sources.scratch import ScratchDir
from tests.builders import make_df, collect_rows, collect_sorted_rows, settings
from tests.llm.corpus import make_documents_df, generate_text, generate_words

ALPHABET = "abcé电\N{POPCORN}"


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randint(0, len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices(
            ALPHABET, k=rng.randint(0, 1)
        )
    return "".join(chars)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_edit_check_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices(ALPHABET[: 2 + k % 5], k=k % 90)) for k in range(1500)]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 2 * max_edits + 2), rng))
        for text in texts
    ]
    pairs += zip(texts, texts[90:])
    left, right = col("a"), col("b")
    result_df = make_df(spark, "a string, b string", pairs).select(
        (levenshtein(left, right) <= max_edits).alias("truth"),
        within_edits(left, right, max_edits).alias("found"),
        may_be_within_edits(
            bigram_signature(left), bigram_signature(right), max_edits
        ).alias("passed"),
    )
    outcomes = set(collect_rows(result_df))
    assert outcomes - {(False, False, True)} == {
        (True, True, True),
        (False, False, False),
    }


def test_common_prefix_length_matches_stdlib(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(ALPHABET, k=size))
        for size in [*range(70), 1023, 1024, 70_000]
    ]
    pairs = [
        (text, apply_random_edits(text, num_edits, rng))
        for text in texts
        for num_edits in range(3)
    ]
    result_df = make_df(spark, "a string, b string", pairs).select(
        common_prefix_length(col("a"), col("b"))
    )
    assert collect_rows(result_df) == [(len(commonprefix(pair)),) for pair in pairs]


@pytest.mark.parametrize(
    "match",
    [
        LineMatchSettings(block_size=4),
        LineMatchSettings(3, 16, 512),
        LineMatchSettings(edit_percent=0),
    ],
    ids=str,
)
def test_dedup_lines_matches_brute_force(spark, match):
    rng = random.Random(3)
    base_lines = [
        "".join(rng.choices(ALPHABET, k=size))
        for size in [*range(12, 70), 99, 100, 400]
    ]
    lines = [
        apply_random_edits(line, rng.randint(0, 5), rng)
        for line in base_lines * 4 + base_lines[-2:] * 40
    ]
    usernames = [
        "".join(rng.choices(ALPHABET, k=rng.randint(0, 9))) for _ in range(120)
    ]
    lines += [f"Posted in the forum by {username} today." for username in usernames]
    rng.shuffle(lines)
    lines_df = make_df(spark, "number int, line string", enumerate(lines))
    meets_min_length = least(length("a"), length("b")) >= match.min_chars
    scaled_limit = greatest(length("a"), length("b")) * match.edit_percent / 100
    is_similar = meets_min_length & (
        levenshtein("a", "b") <= greatest(scaled_limit, lit(match.max_edits))
    )
    is_duplicate = expr("j < i") & (expr("a = b") | is_similar)
    duplicates = dict(
        collect_rows(
            lines_df.toDF("i", "a").join(lines_df.toDF("j", "b"), is_duplicate, "semi")
        )
    )
    rows, expected = [], []
    for start in range(0, len(lines), 4):
        retained_lines = [
            lines[k] for k in range(start, start + 4) if k not in duplicates
        ]
        rows.append((start, "\n".join(lines[start : start + 4])))
        expected.append((start, 4, 4 - len(retained_lines), "\n".join(retained_lines)))
    assert len(duplicates) > len(lines) - len(set(lines)) + 50
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(dedup_lines(make_documents_df(spark, rows), match))
            == expected
        )


def test_long_lines_are_deduplicated_within_five_percent_edit_distance(spark):
    # The lines and their corrupted copies are synthetic test data.
    rng, cases = random.Random(5), []
    for num_words in (87, 2_000):
        original = generate_words(num_words, num_words)
        reworded = [
            "changed" if k % 60 == 30 else word for k, word in enumerate(original)
        ]
        cases.append((" ".join(original), " ".join(reworded), 1))
    for size in (60, 64, 99, 128, 200, 340, 385, 400, 770, 3_100):
        for extra_edits in (0, 1):
            num_edits = size // 20 + extra_edits
            for step in (1, 14, 17, 18, 19):
                for replacement, pair_order in (("#", 1), ("", 1), ("", -1)):
                    line = "".join(rng.choices(ALPHABET, k=size))
                    edit_positions = range(0, num_edits * step, step)
                    edited = "".join(
                        replacement if k in edit_positions else char
                        for k, char in enumerate(line)
                    )
                    direction = rng.choice([1, -1])
                    cases.append(
                        (
                            *(line[::direction], edited[::direction])[::pair_order],
                            1 - extra_edits,
                        )
                    )
    docs_df = make_documents_df(
        spark, [(k, f"{a}\n{b}") for k, (a, b, _) in enumerate(cases)]
    )
    removed_counts = collect_sorted_rows(
        dedup_lines(docs_df), "doc_id", "n_removed_lines"
    )
    assert removed_counts == [
        (k, num_removed) for k, (_, _, num_removed) in enumerate(cases)
    ]


def test_templated_lines_do_not_cause_key_skew(spark):
    order_number = substring(md5(col("id").cast("string")), 1, 12)
    line = format_string(
        "Thank you for your order, which has the number %s.", order_number
    )
    lines_df = spark.range(20_000).select(col("id").alias("place"), line.alias("line"))
    with ScratchDir(spark) as scratch:
        keys_df = thinned_out(build_segment_keys(lines_df, 2, 20), 2, 512, scratch)
        bucket_sizes = [
            size for _, size in collect_rows(keys_df.groupBy("key").count())
        ]
    assert (
        max(bucket_sizes) <= 512
        and sum(size**2 for size in bucket_sizes) < 20_000**2 / 100
    )


def test_shared_keys_require_two_distinct_owners(spark):
    def make_keys_df(indexed, start, end, owner_expr):
        columns = (
            "xxhash64(id) as key",
            f"{owner_expr} as owner",
            f"{indexed} as indexed",
            "id",
        )
        return spark.range(start, end).selectExpr(*columns)

    index_df = make_keys_df(True, 0, 20_000, "id").union(
        make_keys_df(True, 0, 10, "-1L")
    )
    probes_df = make_keys_df(False, 19_990, 400_000, "-1L").union(
        make_keys_df(False, 100, 5_000, "id")
    )
    with ScratchDir(spark) as scratch:
        actual = collect_sorted_rows(
            sharing_a_key(index_df, probes_df, "owner", 20_010, scratch), "id"
        )
    assert actual == [
        (key,) for key in sorted([*range(10), *range(19_990, 20_000)] * 2)
    ]


def test_lines_match_across_separately_filtered_length_buckets(spark, monkeypatch):
    # The lines and their corrupted copies are synthetic test data. A length bucket ends at 191.
    first = generate_text(80, 1).replace(" ", "_")[:190]
    second = generate_text(80, 2).replace(" ", "_")[:194]
    texts = [
        first,
        second,
        f"{first[:90]}####{first[90:]}",
        second[:90] + second[94:],
        first,
    ]
    calls = []

    def shared_keys_spy(*args):
        calls.append(args)
        return sharing_a_key(*args)

    monkeypatch.setattr(line_dedup, "FILTER_KEYS", 25)
    monkeypatch.setattr(line_dedup, "sharing_a_key", shared_keys_spy)
    actual = collect_sorted_rows(
        drop_repeated_lines(make_documents_df(spark, list(enumerate(texts))))
    )
    assert actual == [(0, first), (1, second)] and len(calls) == 2


def test_edit_distance_upper_bound_is_tight_for_long_texts(spark):
    # The texts and their corrupted copies are synthetic test data.
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(ALPHABET[: 1 + k % 6], k=100 + 3 * k)) for k in range(400)
    ]
    pairs = [
        (t, apply_random_edits(t, rng.randint(0, 40), rng), rng.randint(3, 30))
        for t in texts
    ]
    columns = col("a"), col("b"), col("limit")
    result_df = make_df(spark, "a string, b string, limit int", pairs).select(
        "limit",
        levenshtein("a", "b"),
        edit_distance_upper_bound(*columns),
        within_variable_edits(*columns),
    )
    rows = collect_rows(result_df)
    assert all(bound >= min(distance, limit + 1) for limit, distance, bound, _ in rows)
    assert all(is_match == (distance <= limit) for limit, distance, _, is_match in rows)
    confirmed_by_bound = [
        bound <= limit for limit, distance, bound, _ in rows if distance <= limit
    ]
    assert sum(confirmed_by_bound) > 0.7 * len(confirmed_by_bound)


def test_compares_candidates_once_and_skips_pairs_sharing_only_one_phrase(
    spark, monkeypatch
):
    # Synthetic lines: all share a phrase, and the last shares a prefix with the first.
    rng = random.Random(7)
    pair_counts = []
    original_match = line_dedup._matched

    def random_text(size):
        return "".join(rng.choices(ALPHABET, k=size))

    def match_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_match(pairs_df, *args)

    texts = [
        f"{random_text(990)}one common phrase.{random_text(992)}" for _ in range(30)
    ]
    texts.append(texts[0][:1500] + random_text(500))
    monkeypatch.setattr(line_dedup, "_matched", match_spy)
    rows = list(enumerate(texts))
    assert (
        collect_sorted_rows(drop_repeated_lines(make_documents_df(spark, rows))) == rows
    )
    assert sum(pair_counts) == 1


def test_handles_blank_lines_nulls_duplicates_and_emptied_documents(spark):
    long_line = generate_text(8_000, 1)
    rows = [
        (1, "Yes.\n\nYes.\n\nNo."),
        (1, "Yes.\n\nYes.\n\nNo."),
        (2, "  Yes.\r\nYet."),
        (3, "No.\n "),
        (4, None),
        (5, " "),
        (6, long_line),
        (7, f"{long_line[:500]}#{long_line[500:-1]}\nEnd."),
        (None, "End.\nUnnamed."),
    ]
    assert collect_sorted_rows(drop_repeated_lines(make_documents_df(spark, rows))) == [
        (None, "Unnamed."),
        (1, "Yes.\n\n\nNo."),
        (1, "Yes.\n\n\nNo."),
        (2, "Yet."),
        (4, None),
        (5, " "),
        (6, long_line),
        (7, "End."),
    ]
