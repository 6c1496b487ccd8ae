import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from reeltide.llm import line_dedup
from reeltide.llm.line_dedup import LineMatchSettings, drop_repeated_lines
from tests.builders import collect_sorted_rows, settings
from tests.llm.corpus import make_documents_df

ALPHABET = "abcdefghijklé电\N{POPCORN}"


def test_line_variants_are_compared_without_materializing_all_pairs(spark, monkeypatch):
    # The line and its corrupted copies are synthetic test data.
    rng = random.Random(8)
    pair_counts = []
    split_key_counts = []
    original_match = line_dedup._matched
    original_split_keys = line_dedup.thinned_out
    base_chars = rng.choices(ALPHABET, k=200)

    def make_variant():
        chars = list(base_chars)
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(chars))
            size = rng.randint(3, 6)
            chars[pos : pos + size] = rng.choices(
                ALPHABET, k=size + rng.choice([-1, 0, 0, 1])
            )
        return "".join(chars)

    def match_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_match(pairs_df, *args)

    def split_keys_spy(keys_df, *args):
        split_key_counts.append(keys_df.count())
        return original_split_keys(keys_df, *args)

    docs_df = make_documents_df(
        spark, [(doc_id, make_variant()) for doc_id in range(150)]
    )
    lines_df = docs_df.select("doc_id", "text")
    is_duplicate = expr(
        "j < i AND 20 * levenshtein(a, b) <= greatest(length(a), length(b))"
    )
    expected = collect_sorted_rows(
        lines_df.toDF("i", "a").join(lines_df.toDF("j", "b"), is_duplicate, "anti")
    )
    monkeypatch.setattr(line_dedup, "_matched", match_spy)
    monkeypatch.setattr(line_dedup, "thinned_out", split_keys_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(
                drop_repeated_lines(docs_df, LineMatchSettings(block_size=32))
            )
            == expected
        )
    assert 30 < len(expected) < 130
    assert sum(pair_counts) < 2_000 and not split_key_counts


def drop_near_duplicates(docs_df):
    is_duplicate = expr(
        "j < i AND 20 * levenshtein(a, b) <= greatest(length(a), length(b))"
    )
    return collect_sorted_rows(
        docs_df.toDF("i", "a").join(docs_df.toDF("j", "b"), is_duplicate, "anti")
    )


@pytest.mark.parametrize("lengths", [1, 50])
def test_shared_passage_keys_do_not_generate_candidate_pairs(
    spark, monkeypatch, lengths
):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(9)
    pair_counts = []
    original_open_pairs = line_dedup._open_pairs
    passage = "".join(rng.choices(ALPHABET, k=80))
    texts = [
        "".join(rng.choices(ALPHABET, k=140 + k % lengths)) + passage
        for k in range(100)
    ]
    texts += [f"#{text[1:70]}{text[73:]}" for text in texts[50:60]]

    def open_pairs_spy(*args):
        pairs_df = original_open_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "_open_pairs", open_pairs_spy)
    rows = list(enumerate(texts))
    assert (
        collect_sorted_rows(drop_repeated_lines(make_documents_df(spark, rows)))
        == rows[:100]
    )
    assert sum(pair_counts) < len(texts)


def test_matches_are_independent_of_family_assignment(spark, monkeypatch):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(10)
    texts = []
    select_best_candidates = line_dedup._likeliest
    for size in (40, 100, 190, 400):
        base_chars = rng.choices(ALPHABET, k=size)
        for _ in range(30):
            chars = list(base_chars)
            for _ in range(rng.randint(1, 2 + size // 50)):
                pos = rng.randrange(len(chars))
                num_deleted = rng.randint(0, 4)
                chars[pos : pos + num_deleted] = rng.choices(
                    ALPHABET, k=rng.randint(1, 4)
                )
            texts.append("".join(chars))
            base_chars = rng.choice([base_chars, chars])
    rng.shuffle(texts)

    def assign_arbitrary_families(candidates_df, scratch):
        assignments_df = (
            candidates_df.select("rank")
            .distinct()
            .withColumn("family", pmod(F.hash("rank"), 4))
        )
        members_df = assignments_df.filter("family < 2")
        return members_df.selectExpr(
            "*", "1 AS segments", "1 AS size", "false AS is_variant"
        )

    monkeypatch.setattr(line_dedup, "families_of", assign_arbitrary_families)
    monkeypatch.setattr(
        line_dedup,
        "_likeliest",
        lambda pairs_df: select_best_candidates(pairs_df).limit(0),
    )
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    expected = drop_near_duplicates(docs_df)
    assert (
        collect_sorted_rows(
            drop_repeated_lines(docs_df, LineMatchSettings(block_size=1))
        )
        == expected
    )
    assert 20 < len(expected) < 100
