"""Rule-based quality filtering: remove failing lines, then reject documents that lose too much text.

All rules are per-row column expressions, so there is no shuffle and no Python runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reeltide.llm.documents import (
    WHITE_SPACE,
    array_sum,
    wrap_rows,
    let,
    unwrap_rows,
    sanitize_text,
)
from reeltide.operators.frames import with_columns_evaluated_once

_WORD_PATTERN = f"[^{WHITE_SPACE}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 5

# A sentence ends at terminal punctuation before whitespace, CJK punctuation or a trailing colon.
_SENTENCE_END_PATTERN = r"""[.!?…؟।][)\]"'”’»]*(?:\s|$)|[。！？]|:\s*$"""
_MENU_SEPARATOR_PATTERN = "[|›·•>]"
# Web page navigation labels, matched against the whole line.
_NAVIGATION_PATTERN = (
    "home|menu|search|next|previous|next page|previous page|back to top|read more|share|print|"
    "log in|login|log out|sign in|sign up|register|skip to content|skip to main content"
)
# Phrases that identify a short line as site boilerplate.
_BOILERPLATE_PATTERN = (
    "all rights reserved|privacy policy|cookie policy|uses cookies|use cookies|terms of use|"
    "terms of service|enable javascript|subscribe to our newsletter|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level thresholds, followed by line-level thresholds."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_lost_percent: int = 50
    max_symbol_percent: int = 10
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that a line violates, or null if it passes. Blank lines always pass.

    - `navigation`: a navigation label, or short items with two or more separators.
    - `boilerplate`: a short line containing a boilerplate phrase.
    - `punctuation`: no sentence-ending punctuation, or too high a ratio of symbols.
    """
    length = F.length(line)
    is_short = length <= rules.max_notice_chars
    is_nav_label = is_short & line.rlike(
        rf"(?i)^[\s\p{{P}}]*(?:{_NAVIGATION_PATTERN})[\s\p{{P}}]*$"
    )
    min_separators = greatest(lit(2), length / rules.max_menu_item_chars - 1)
    is_menu = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) >= min_separators
    is_symbol_heavy = regexp_count(line, lit(_SYMBOL_PATTERN)) > length * (
        rules.max_symbol_percent / 100
    )
    return (
        when(~line.rlike(_WORD_PATTERN), lit(None))
        .when(is_nav_label | is_menu, "navigation")
        .when(is_short & line.rlike(f"(?i){_BOILERPLATE_PATTERN}"), "boilerplate")
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_symbol_heavy, "punctuation")
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, pass/fail flags and `clean_text`.

    These metrics are computed before cleaning: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
    (non-blank duplicates of an earlier line) and `n_repeat_words` (words in repeated 5-grams).
    `base_failed` flags too few words or too much repetition, which covers null and blank text.
    `kept` also requires the `removed_chars` in the `n_removed_lines` to be within the limit. A value
    exactly at its threshold passes. Each row is evaluated independently on its full text, even if
    its ID is null or duplicated. Extra columns are ignored, and empty input returns no rows.
    """
    evaluated = _apply_quality_rules(wrap_rows(docs), rules)
    return evaluated.select("row.doc_id", *evaluated.drop("row").columns)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return all columns of the rows that pass `evaluate_documents`, with failing lines removed."""
    evaluated = _apply_quality_rules(wrap_rows(docs), rules)
    return unwrap_rows(evaluated.filter("kept"), col("clean_text"))


def _apply_quality_rules(df: DataFrame, rules: QualityRules) -> DataFrame:
    text = sanitize_text("row.text")
    words = col("words")
    lines = col("lines")
    df = with_columns_evaluated_once(
        df,
        words=regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        lines=split(text, "\n"),
    )
    df = with_columns_evaluated_once(
        df,
        good_lines=F.filter(
            lines, lambda line: first_line_violation(line, rules).isNull()
        ),
        worded_lines=F.filter(lines, lambda line: line.rlike(_WORD_PATTERN)),
        n_repeat_words=_count_repeated_words(words),
    )
    n_words = size(words).cast("long")
    n_dup_lines = size("worded_lines") - size(array_distinct("worded_lines"))
    removed_chars = _count_chars(lines) - _count_chars(col("good_lines"))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_removal_limit = 100 * removed_chars > rules.max_lost_percent * _count_chars(
        lines
    )
    return df.select(
        "row",
        n_words.alias("n_words"),
        _count_chars(words).alias("word_chars"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        (size(lines) - size("good_lines")).cast("long").alias("n_removed_lines"),
        removed_chars.alias("removed_chars"),
        array_join("good_lines", "\n").alias("clean_text"),
    )


def _count_chars(texts: Column) -> Column:
    return F.length(array_join(texts, "")).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are compared by their 64-bit hash."""
    start_words = F.slice(
        words, 1, greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    )
    ngram_hashes = transform(
        start_words,
        lambda _, start: xxhash64(*(words[start + k] for k in range(_REPEAT_WINDOW))),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(_REPEAT_WINDOW))

        return array_sum(transform(starts, count_non_overlapping_words))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        all_unique = size(array_distinct(hashes)) == size(hashes)
        starts = let(sort_array(ngrams), find_duplicate_starts)
        return when(all_unique, 0).otherwise(let(starts, count_covered_words))

    return let(ngram_hashes, count_from_hashes)
