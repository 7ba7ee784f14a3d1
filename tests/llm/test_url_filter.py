import re

import pytest
from pyspark.sql import functions as F

from churnlens.llm import queries
from churnlens.llm.bloom_cascade import build_cascade
from churnlens.llm.sql import URL_RULES_SQL
from churnlens.llm.url_filter import build_domain_blocklist, evaluate_urls
from tests.llm.texts import assert_matches_sql, to_multiset

# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("bad.test/de/", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.ORG/es/1?q#f",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?next=/es/", "example.org", "", None, "allow"),
    ("http://com/de/\n://x", "com", "/de/\n://x", "com/de/", "block"),
    ("http://bad.example.com/fr/", "bad.example.com", "/fr/", "com/fr/", "allow"),
    ("http://a.b.bad.example.com/", "a.b.bad.example.com", "/", None, "block"),
    ("http://me@bad.test.:8080#x", "me@bad.test.:8080", "", None, "block"),
    ("http://notbad.test/", "notbad.test", "/", None, "allow"),
    ("http://É.test/" + "x" * 100_000, "É.test", "/" + "x" * 100_000, None, "allow"),
    ("://" + "a." * 20_000 + "bad.test", "a." * 20_000 + "bad.test", "", None, "block"),
]


@pytest.fixture(scope="module")
def blocklist(spark):
    domains = ["bad.test", "BAD.example.com", "bad.test", "unseen.test", "", None]
    return spark.createDataFrame([(domain,) for domain in domains], "domain string")


@pytest.mark.parametrize("listed", ["id % 50 = 0", "id % 10 > 0", "true", "false"])
def test_bloom_cascade_is_exact_over_key_universe(spark, listed):
    universe = spark.range(5_000).withColumn("key", F.concat(F.lit("key-"), "id"))
    cascade = build_cascade(universe.filter(listed), universe)
    assert (
        universe.filter(cascade.contains(F.col("key")) != F.expr(listed)).count() == 0
    )
    assert sum(len(level.bits) for level in cascade.levels) < 2_000


@pytest.mark.parametrize("max_cascade_domains", [100, 0])
def test_rules_take_precedence_over_blocklist(spark, blocklist, max_cascade_domains):
    cases = [*enumerate(CASES), (3, CASES[3]), (None, CASES[10])]
    rows = [(page_id, case[0], "x", "x", "x") for page_id, case in cases]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, host string, rule string, key string"
    )
    verdicts = evaluate_urls(
        pages, blocklist, queries.URL_RULES, max_cascade_domains
    ).drop("listed")
    assert to_multiset(verdicts) == to_multiset(
        (page_id, *case[1:]) for page_id, case in cases
    )


def test_empty_inputs_block_nothing(spark, blocklist):
    pages = spark.createDataFrame([(1, "http://bad.test/")], "page_id long, url string")
    assert evaluate_urls(pages, blocklist.limit(0)).first().verdict == "allow"
    assert evaluate_urls(pages.limit(0), blocklist).count() == 0


def test_build_domain_blocklist_matches_whole_words_only(spark):
    urls = [
        "http://www.big-bets.test/",
        "http://alphabets.test/",
        "http://fine.test/bets",
        None,
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert to_multiset(build_domain_blocklist(pages, ["bets"])) == to_multiset(
        [("big-bets.test",)]
    )


def test_query_matches_sql_without_udfs_joins_or_shuffles(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Join|Exchange",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    assert_matches_sql(result, sample_dir, URL_RULES_SQL)
    rows = result.filter("rule IS NULL").collect()
    has_blocked_word = [
        not set(re.split("[.-]", row.host)).isdisjoint(queries.BLOCKED_DOMAIN_WORDS)
        for row in rows
    ]
    assert any(has_blocked_word) and has_blocked_word == [
        row.verdict == "block" for row in rows
    ]
