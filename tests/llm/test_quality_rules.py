from importlib import resources

from pyspark.sql.functions import col, length

from reeltide.llm.quality_rules import (
    clean_documents,
    evaluate_documents,
    first_line_violation,
)
from reeltide.llm.queries import quality_rules, read
from tests.builders import make_df, collect_rows, collect_sorted_rows
from tests.comparison import assert_same_table
from tests.llm.corpus import make_documents_df, generate_text, run_sql

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
RULE_VIOLATION_CASES = {
    "A plain sentence stays.": None,
    "“Does a quoted one?”": None,
    "A paragraph. It is cut off in the middle of": None,
    "电影很好看。": None,
    "Bring these things:": None,
    "We went home.": None,
    "It costs $5 & saves 20% of the time.": None,
    " \t": None,
    "": None,
    "no sentence ends here": "punctuation",
    "buy### now$$$ cheap***.": "punctuation",
    "Home | News | About us.": "navigation",
    "Films > Drama > New": "navigation",
    "» Back to top!": "navigation",
    "© 2025 Lo Mi. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    f"{generate_text(60, 1)} They discussed the privacy policy.": None,
}


def test_detects_each_line_rule_violation(spark):
    lines_df = make_df(spark, "line string", [(line,) for line in RULE_VIOLATION_CASES])
    assert (
        dict(
            collect_rows(
                lines_df.withColumn("fault", first_line_violation(col("line")))
            )
        )
        == RULE_VIOLATION_CASES
    )


def test_metrics_match_hand_computed_values(spark):
    filler = " ".join(f"w{k}" for k in range(40))
    cases = [
        (None, (0, 0, 0, 0, 0, True)),
        (" \n \n", (0, 0, 0, 0, 0, True)),
        ("a\N{NO-BREAK SPACE}b \N{POPCORN}#\v<>", (3, 7, 3, 0, 0, True)),
        ("a\n\na\n\na \na", (4, 4, 0, 2, 0, True)),
        ("a a a a a", (5, 5, 0, 0, 0, True)),
        ("a a a a a a b", (7, 7, 0, 0, 6, True)),
        (f"a b c d e {filler} a b c d e", (50, 120, 0, 0, 10, False)),
        (f"a b c d e f {filler} a b\nc d e f", (52, 122, 0, 0, 12, True)),
        ("ab " * 200_000, (200_000, 400_000, 0, 0, 200_000, True)),
    ]
    evaluated_df = evaluate_documents(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert [
        row[1:] for row in collect_sorted_rows(evaluated_df, "doc_id", *METRIC_COLUMNS)
    ] == [row for _, row in cases]


def test_drops_failing_lines_and_documents_over_removal_threshold(spark):
    valid_text = generate_text(30, 1)
    rows = [
        (1, f"Home | News | Help\n{valid_text}\n\nAll rights reserved."),
        (2, f"{valid_text}\n{'x' * len(valid_text)}"),
        (3, f"{valid_text}\n{'x' * (len(valid_text) + 1)}"),
        (4, "Too short."),
        (5, None),
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    assert collect_sorted_rows(clean_documents(docs_df)) == [
        (1, f"{valid_text}\n", len(valid_text) + 1),
        (2, valid_text, len(valid_text)),
    ]
    actual = collect_sorted_rows(
        evaluate_documents(docs_df), "doc_id", "kept", "n_removed_lines"
    )
    assert actual == [
        (1, True, 2),
        (2, True, 1),
        (3, False, 1),
        (4, False, 0),
        (5, False, 0),
    ]


def test_metrics_match_reference_sql_and_verdicts_agree_with_labels(spark, medium_dir):
    evaluated_df = quality_rules(spark, medium_dir)
    sql = (resources.files("reeltide.llm") / "word_measures.sql").read_text()
    expected = run_sql(sql, medium_dir, "documents")
    assert_same_table(
        evaluated_df.select("doc_id", *METRIC_COLUMNS).toArrow(), expected
    )
    labelled_rows = collect_rows(
        evaluated_df.join(read(spark, medium_dir, "labels"), "doc_id"),
        "kept",
        "quality",
    )
    assert sum(is_kept == quality for is_kept, quality in labelled_rows) > 0.95 * len(
        labelled_rows
    )
