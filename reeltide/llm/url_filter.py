"""URL allow/block filtering that joins on hashes to scale to rule lists of any size."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline_outer,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from reeltide.operators.frames import with_columns_evaluated_once
from reeltide.operators.joins import join_lookup
from reeltide.sources.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and its `verdict` per (page_id, url) row.

    A (host, path, verdict) rule matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest rule takes precedence; ties prefer `block`, then the longer host.
    If no rule matches, `rule` is null and the verdict is `default`.

    The host is parsed after the first `://` and lowercased (ASCII only). A null URL, or one without
    `://`, has an empty host and path. A null rule path is treated as empty, and rules with a null
    host or verdict are ignored. Duplicate pages are preserved and rules are deduplicated. URLs may
    be of any length, extra columns are ignored, and an empty `pages` returns no rows.
    """
    url = coalesce("url", lit(""))
    parsed_urls = with_columns_evaluated_once(
        pages.select("page_id", "url"),
        host=_ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    ).drop("url")
    rules = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(col("host")).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
        "verdict",
    )
    best_matches = (
        _match_rules(parsed_urls, rules)
        .groupBy("host", "path")
        .agg(_highest_priority_rule())
    )
    return join_lookup(parsed_urls, best_matches, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _match_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to their matching rules. A semi join on hash prefixes, only a few bytes per rule,
    filters out nearly all lookup expressions before the join on the full digest."""
    # Materialize the rules so Spark knows their size and can broadcast them if they are small.
    hashed_rules = materialize(_with_hashes(rules.distinct()))
    expressions = _with_hashes(
        _build_lookup_expressions(parsed_urls, hashed_rules)
    ).drop("rule_host", "rule_path")
    candidates = expressions.join(hashed_rules.select("prefix"), "prefix", "left_semi")
    return candidates.drop("prefix").join(hashed_rules.drop("prefix"), "digest")


def _build_lookup_expressions(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into one (host suffix, path prefix) pair per applicable rule shape.

    A shape is a rule's host label count and path length. The number of distinct shapes is bounded
    by the longest rule, not by the number of rules.
    """
    shape = struct(
        _count_host_labels("rule_host").alias("labels"),
        length("rule_path").alias("chars"),
    )
    shapes = rules.agg(collect_set(shape)).scalar()
    label_count = col("labels")
    path_length = col("chars")
    return (
        parsed_urls.withColumn("shapes", shapes)
        .select("host", "path", inline_outer("shapes"))
        .filter(
            (label_count <= _count_host_labels("host"))
            & (path_length <= length("path"))
        )
        .select(
            "host",
            "path",
            call_function("substring_index", "host", lit("."), -label_count).alias(
                "rule_host"
            ),
            left("path", path_length).alias("rule_path"),
        )
    )


def _with_hashes(df: DataFrame) -> DataFrame:
    # Hosts never contain a slash, so it is an unambiguous delimiter between host and path.
    digest = unhex(sha2(concat_ws("/", "rule_host", "rule_path"), 256))
    prefix = substring("digest", 1, _PREFIX_BYTES)
    return with_columns_evaluated_once(df, digest=digest).withColumn("prefix", prefix)


def _highest_priority_rule() -> Column:
    rule = concat("rule_host", "rule_path")
    precedence = [length(rule), col("verdict") == "block", length("rule_host")]
    return F.max(struct(*precedence, rule.alias("rule"), "verdict")).alias("winner")


def _count_host_labels(host_col: str) -> Column:
    return length(host_col) - length(replace(host_col, lit("."))) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
