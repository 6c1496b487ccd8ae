import hashlib
from itertools import count

from reeltide.llm.queries import URL_RULES, url_filter
from reeltide.llm.url_filter import RULE_SCHEMA, evaluate_urls
from reeltide.plans.statements import get_query_sql
from tests.builders import make_df, collect_sorted_rows, settings
from tests.comparison import assert_same_table
from tests.llm.corpus import run_sql

# The URLs are synthetic test data.
URL_VERDICT_CASES = {
    "http://WWW.Example.COM/en/a?/": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "x://a.b.c.d.e.example.com/en/": (
        "a.b.c.d.e.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "ftp://net/es/x#://com/": ("net", "/es/x", "net/es/", "block"),
    "http://É.net/fr/é": ("É.net", "/fr/é", "net/fr/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = make_df(spark, "page_id long, url string", enumerate(urls))
    verdicts_df = evaluate_urls(pages_df, make_df(spark, RULE_SCHEMA, rules), **options)
    return [row[1:] for row in collect_sorted_rows(verdicts_df)]


def test_url_parsing_and_rule_precedence(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_url_verdicts(spark, URL_VERDICT_CASES, URL_RULES * 2) == list(
            URL_VERDICT_CASES.values()
        )


def test_tie_breaking_and_edge_case_rules(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/ab", "block"),
        ("B.TEST", None, "allow"),
    ]
    rules += [(None, "/", "block"), ("c.test", "/", None)]
    urls = [
        "x://a.test/abc",
        "x://b.test",
        "x://c.test/",
        f"x://a.test/{'z/' * 100_000}",
    ]
    verdicts = [
        row[2:] for row in get_url_verdicts(spark, urls, rules, default="review")
    ]
    assert verdicts[:2] == [("test/ab", "block"), ("b.test", "allow")]
    assert verdicts[2:] == [(None, "review"), ("a.test/", "allow")]
    assert get_url_verdicts(spark, urls[1:2], []) == [("b.test", "", None, "allow")]


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_hash_prefix = {}
    for host in (f"h{index}.test" for index in count()):
        colliding_host = host_by_hash_prefix.setdefault(
            hashlib.sha256(f"{host}//".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    verdicts = get_url_verdicts(
        spark,
        [f"x://{host}/", f"x://{colliding_host}/"],
        [(colliding_host, "/", "block")],
    )
    assert [verdict for *_, verdict in verdicts] == ["allow", "block"]


def test_url_filter_matches_reference_sql(spark, medium_dir):
    expected = run_sql(get_query_sql(url_filter), medium_dir, "pages")
    assert_same_table(url_filter(spark, medium_dir).toArrow(), expected)
