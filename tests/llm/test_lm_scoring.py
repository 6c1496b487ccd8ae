import math
from collections import Counter, defaultdict

import pytest

from reeltide.llm.partial_matching import fit_context_trie
from reeltide.llm.queries import lm_scoring
from reeltide.llm.unit_scoring import score_documents
from tests.builders import (
    make_df,
    collect_rows,
    collect_sorted_rows,
    settings,
    write_parquet,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    is_held_out,
    split_lowercase_words,
    generate_text,
)

END_SYMBOL = 256


def extract_ngrams(text, order):
    """Return a (context, symbol) pair per symbol, using the preceding `order` symbols as context."""
    symbols = (
        (END_SYMBOL,) * order
        + tuple("".join(w + " " for w in split_lowercase_words(text)).encode())
        + (END_SYMBOL,)
    )
    return [(symbols[k - order : k], symbols[k]) for k in range(order, len(symbols))]


def build_reference_scorer(texts, order):
    counts = defaultdict(Counter)
    for context, symbol in (
        ngram for text in texts for ngram in extract_ngrams(text, order)
    ):
        for start in range(order + 1):
            counts[context[start:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for other, n in symbol_counts.items() if other not in excluded
            ) + len(symbol_counts)
            if symbol in symbol_counts:
                return escape_prob * symbol_counts[symbol] / total
            escape_prob, excluded = escape_prob * len(
                symbol_counts
            ) / total, excluded | set(symbol_counts)
        return escape_prob / (257 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*ngram)) for ngram in extract_ngrams(text, order)
    )


def test_unigram_and_ppm_scores_match_brute_force(spark, tmp_path):
    rows = [
        *EDGE_CASE_TEXTS,
        *((k, generate_text(40, k)) for k in range(60)),
        (60, generate_text(20_000, 0)),
    ]
    write_parquet(tmp_path / "documents.parquet", "doc_id long, text string", rows)
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id, 10)]
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_lowercase_words(text), END_SYMBOL]
    )
    total = counts.total()
    scorer = build_reference_scorer(train_texts, 5)
    expected = []
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*split_lowercase_words(text), END_SYMBOL]
        ]
        unigram_score = sum(
            math.log10((n + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for n in token_counts
        )
        token_stats = len(token_counts), sum(map(bool, token_counts)), total
        expected.append(
            (doc_id, is_held_out(doc_id, 10), *token_stats, unigram_score, scorer(text))
        )
    actual = sorted(
        collect_rows(lm_scoring(spark, str(tmp_path)).drop("bits_per_byte")), key=repr
    )
    for row, expected_row in zip(actual, sorted(expected, key=repr), strict=True):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_shuffle_and_broadcast_joins_give_same_log_probabilities(spark):
    train_texts = [generate_text(200, k) for k in range(5)]
    texts = [generate_text(200, 0), generate_text(50, 9), "Quïx 7"]
    trie = fit_context_trie(make_documents_df(spark, enumerate(train_texts)), 2)
    scorer = build_reference_scorer(train_texts, 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = score_documents(
            make_documents_df(spark, enumerate(texts)), max_frequent=100, own=trie
        )
        actual = [
            value
            for _, value in collect_sorted_rows(
                scored_df, "doc_id", "own.log_probability"
            )
        ]
    assert actual == pytest.approx(list(map(scorer, texts)), rel=1e-9)

    for context in (b"re", b"qe", b"qq"):
        ngrams = [
            ((context[0] << 9 | context[1]) << 9 | symbol,) for symbol in range(257)
        ]
        log_probs = collect_rows(trie.price_unseen(make_df(spark, "unit long", ngrams)))
        assert sum(10**log_prob for _, log_prob in log_probs) == pytest.approx(1)


def test_untrained_model_assigns_uniform_probabilities(spark):
    docs_df = make_documents_df(spark, [(1, "ab")])
    [(result,)] = collect_rows(
        score_documents(docs_df, own=fit_context_trie(docs_df.limit(0))), "own"
    )
    assert list(result.values()) == pytest.approx([4, 0, math.log10(257**-4)])
