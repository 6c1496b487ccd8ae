import random
from itertools import combinations

import pytest

from reeltide.llm.decontamination import (
    OverlapSettings,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from reeltide.llm.queries import benchmark_decontamination, read
from tests.builders import make_df, collect_rows, collect_sorted_rows, settings
from tests.llm.corpus import make_documents_df, generate_text, generate_words

ITEMS_SCHEMA = "item_id long, text string"


def test_overlaps_match_brute_force_without_broadcast_join(spark):
    rng = random.Random(1)
    items, docs = (
        [
            (row_id, rng.choices("abc", [4, 3, 1], k=rng.randint(0, max_words)))
            for row_id in range(25)
        ]
        for max_words in (25, 70)
    )
    expected = []
    for item_id, item in items:
        ngram_size, max_mismatches = (
            (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
        )
        for doc_id, doc in docs if ngram_size >= 3 else []:
            for doc_start in range(len(doc) - ngram_size + 1):
                for item_start in range(len(item) - ngram_size + 1):
                    mismatches = sum(
                        doc[doc_start + k] != item[item_start + k]
                        for k in range(ngram_size)
                    )
                    expected += [
                        (doc_id, item_id, doc_start, item_start, mismatches)
                    ] * (mismatches <= max_mismatches)
    items, docs = (
        [(row_id, " ".join(words)) for row_id, words in rows] for rows in (items, docs)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            find_benchmark_overlaps(
                make_documents_df(spark, docs), make_df(spark, ITEMS_SCHEMA, items * 2)
            )
        )
    assert len(expected) > 50 and actual == sorted(expected)


def test_flags_two_substitutions_but_not_three(spark):
    item = [f"word{k}" for k in range(13)]
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if k in positions else word for k, word in enumerate(item))
        for positions in cases
    ]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item))])
    flags_df = flag_contaminated(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert collect_sorted_rows(flags_df, "doc_id", "contaminated") == list(
        enumerate(len(c) == 2 for c in cases)
    )


def test_substitution_limit_scales_with_item_length(spark, caplog):
    # The benchmark items and their modified copies are synthetic.
    items = {size: [f"item{size}word{k}" for k in range(size)] for size in range(1, 13)}
    cases = [
        (size, positions)
        for size in items
        for n in range(3)
        for positions in combinations(range(size), n)
    ]
    texts = [
        " ".join("x" if k in positions else word for k, word in enumerate(items[size]))
        for size, positions in cases
    ]
    benchmark_df = make_df(
        spark, ITEMS_SCHEMA, [(size, " ".join(item)) for size, item in items.items()]
    )
    flags_df = flag_contaminated(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    expected = [
        size >= 3 and len(positions) <= (1 if size >= 7 else 0)
        for size, positions in cases
    ]
    assert collect_sorted_rows(flags_df, "doc_id", "contaminated") == list(
        enumerate(expected)
    )
    assert "2 benchmark items have fewer than 3 words" in caplog.text


def test_handles_case_punctuation_cjk_nulls_and_duplicates(spark):
    passage = generate_words(20, 1)
    cjk_text = "这部电影讲述了一个关于勇气和友谊的故事"
    items = [(1, " ".join(passage)), (None, cjk_text), (2, None), (3, ""), (4, "ka lo")]
    obfuscated = generate_text(30_000, 2) + ",\n".join(passage).replace("k", "K") + "!"
    rows = [
        (1, obfuscated),
        (1, obfuscated),
        (1, "ka lo"),
        (None, f"他说：{cjk_text}。"),
        (2, None),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    assert collect_sorted_rows(flag_contaminated(docs_df, benchmark_df)) == [
        (None, True, 1, 7),
        (1, False, 0, 0),
        (1, True, 1, 8),
        (1, True, 1, 8),
        (2, False, 0, 0),
    ]
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark_df)) == [
        (1, "ka lo"),
        (2, None),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)


def test_flags_all_exact_matches_and_few_other_documents(spark, medium_dir):
    items = [text for _, text in collect_rows(read(spark, medium_dir, "benchmark"))]
    docs = collect_rows(read(spark, medium_dir, "documents"), "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flags = collect_rows(
        benchmark_decontamination(spark, medium_dir), "doc_id", "contaminated"
    )
    flagged_ids = {doc_id for doc_id, contaminated in flags if contaminated}
    assert len(flags) == len(docs) and exact_match_ids
    assert exact_match_ids <= flagged_ids and len(flagged_ids) <= 1.3 * len(
        exact_match_ids
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError):
        OverlapSettings(masks=("111111",))
