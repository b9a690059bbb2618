"""Tests for URL filtering and canonicalization. All URLs are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ledgermill.llm.url_filter import UrlFilter, canonical_url
from tests.llm.texts import row_counts, make_df, with_clashing_columns

PAGES = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.net", "/en/", "allow"),
    ("a.example.net", "/en/priv", "block"),
    ("b.example.org", "/", "allow"),
    ("example.org", "/de", "block"),
]
UNUSABLE_RULES = [
    (None, "/", "block"),
    ("", "", "block"),
    ("com", "/", None),
    ("com", "/", "maybe"),
]
URLS = [
    *(
        f"{scheme}{host}{path}"
        for scheme in ("https://", "", "view:http://")
        for host in "net,Example.NET,a.example.net,myexample.net,example.net:80,b.example.org,É.cnet,".split(
            ","
        )
        for path in (
            "",
            "/",
            "/en",
            "/en/",
            "/EN/",
            "/en/private?x=/de#y",
            "?/en/",
            "#/",
            "/de/a://net/",
        )
    ),
    None,
    "http://example.net/en/\n" + "long/" * 50_000,
]


def expected_url_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(h + p), v, h + p)
        for h, p, v in RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_filter_bytes": 64, "max_broadcast_bytes": 0}],
    ids=["roomy", "saturated filter, shuffled join"],
)
def test_verdicts_match_brute_force(spark, limits):
    pages = [*enumerate(URLS), (3, URLS[3]), (None, URLS[4])]
    blocklist_df = make_df(
        spark, [(f"http://other.example/{n}",) for n in range(3000)], "url string"
    )
    url_filter = UrlFilter(
        make_df(spark, RULES + UNUSABLE_RULES, RULE_SCHEMA), blocklist_df, **limits
    )
    verdicts_df = url_filter.judge(with_clashing_columns(make_df(spark, pages, PAGES)))
    assert row_counts(verdicts_df) == Counter(
        (page_id, *expected_url_verdict(url), False) for page_id, url in pages
    )


def test_blocklist_matches_canonical_urls_and_allow_rules_take_precedence(spark):
    blocklist = [
        ("http://spam.example/a/b?x=1&y=2",),
        ("http://example.net/en/1",),
        (None,),
        ("no host",),
    ]
    expected_by_url = {
        "HTTPS://user@WWW.Spam.Example:443/a//./b/?y=2&utm_source=feed&x=1#top": (
            "block",
            True,
        ),
        "http://spam.example/a/b?x=1": ("allow", False),
        "http://spam.example/A/b?x=1&y=2": ("allow", False),
        "http://sub.spam.example/a/b?x=1&y=2": ("allow", False),
        "http://example.net/en/1": ("allow", True),
        "no host": ("allow", False),
    }
    url_filter = UrlFilter(
        make_df(spark, RULES, RULE_SCHEMA), make_df(spark, blocklist, "url string")
    )
    rows = (
        url_filter.judge(make_df(spark, list(enumerate(expected_by_url)), PAGES))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.verdict, row.listed) for row in rows] == list(expected_by_url.values())


def test_canonical_form(spark):
    url = lit("https://www.Example.org.:80/x/./y//?b=2&ref=z&refer=1&&a#part")
    assert (
        spark.range(1).select(canonical_url(url)).first()[0]
        == "example.org/x/y?a&b=2&refer=1"
    )


def test_empty_tables(spark):
    url_filter = UrlFilter(make_df(spark, [], RULE_SCHEMA))
    assert url_filter.judge(make_df(spark, [], PAGES)).count() == 0
    verdicts_df = url_filter.judge(make_df(spark, [(1, "http://net/")], PAGES))
    assert row_counts(verdicts_df) == {(1, "net", "/", None, "allow", False): 1}
