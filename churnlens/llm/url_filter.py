"""URL filtering in pure Spark SQL: a few explicit rules, then a domain blocklist stored in a Bloom filter cascade."""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.bloom_cascade import build_cascade
from churnlens.sources.scratch import materialize

# A cascade for this many domains takes about 20 MB when the key universe is a thousand times as large.
MAX_CASCADE_DOMAINS = 8_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_cascade_domains: int = MAX_CASCADE_DOMAINS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` per row of ``pages(page_id, url)``.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is blocked when it is
    ``listed``: its host, without user info, port and trailing dot, is a blocklist ``domain`` or a subdomain of one. A
    null URL, or one without ``://``, has an empty host and path and is allowed. Null and empty domains are ignored.

    The cascade is built over every domain in ``pages``, so lookups are exact and the pages need no join or shuffle.
    A blocklist too large to send to every task falls back to a join, with the same result.
    """
    blocked_domains = materialize(
        blocklist.select(_normalize_host(_ascii_lower(F.col("domain"))).alias("key"))
        .filter("key != ''")
        .distinct()
    )
    n_domains, max_depth = blocked_domains.agg(
        F.count("*"), F.max(F.size(F.split("key", r"\.")))
    ).first()
    urls = _parse_urls(pages)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.lit(max_depth or 1)),
        lambda n_labels: _domain_suffix(F.col("site"), n_labels),
    )
    if n_domains <= max_cascade_domains:
        cascade = build_cascade(
            blocked_domains, urls.select(F.explode(suffixes).alias("key"))
        )
        urls = urls.withColumn(
            "listed", F.exists(suffixes, lambda suffix: cascade.contains(suffix))
        )
    else:
        site_suffixes = (
            urls.select("site").distinct().withColumn("key", F.explode(suffixes))
        )
        listed_sites = (
            site_suffixes.join(blocked_domains, "key", "left_semi")
            .select("site", F.lit(True).alias("listed"))
            .distinct()
        )
        urls = urls.join(materialize(listed_sites), "site", "left").fillna(
            {"listed": False}
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_matches = (
        F.when(_matches_rule(rule), F.lit([rule.host + rule.path, rule.verdict]))
        for rule in sorted_rules
    )
    decision = F.coalesce(
        *rule_matches,
        F.array(F.lit(None), F.when(F.col("listed"), "block").otherwise("allow")),
    )
    return urls.select(
        "page_id",
        "host",
        "path",
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "listed",
    )


def build_domain_blocklist(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return each ``domain`` in ``pages`` whose first label contains a keyword as a hyphen-delimited word."""
    keyword_pattern = F.lit(rf"(^|-)({'|'.join(map(re.escape, keywords))})(-|$)")
    labels = F.reverse(F.split("site", r"\."))
    depth = F.array_position(
        F.transform(labels, lambda label: F.regexp_like(label, keyword_pattern)), True
    ).cast("int")
    sites = _parse_urls(pages).select("site").distinct()
    return sites.filter(depth > 0).select(
        _domain_suffix(F.col("site"), depth).alias("domain")
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    return pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "site", _normalize_host(F.col("host"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _domain_suffix(host: Column, n_labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -n_labels)


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith("." + rule.host)) & F.col(
        "path"
    ).startswith(rule.path)
