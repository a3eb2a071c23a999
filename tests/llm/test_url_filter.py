"""Tests for URL rule matching and propagation of block verdicts to aliases. All URLs are synthetic."""

import pytest

from tests.comparison import collect_rows
from tests.llm.corpus import PAGE_SCHEMA, table, with_clashing_columns
from wickwork.llm import queries
from wickwork.llm.url_filter import RULE_SCHEMA, apply_url_rules, create_rules_table
from wickwork.sources.dataset import Dataset

BLOCKED_URL = "https://spam.net/es/offer"


def make_canonical_link(url: str) -> str:
    return f'<head><LINK href="{url}" rel=canonical></head>'


# Case name -> (URL, HTML, expected rule, expected verdict).
CASES = {
    "a subdomain": (
        "HTTP://Blog.EXAMPLE.com/en/a?x=/es/",
        "",
        "example.com/en/",
        "block",
    ),
    "the longest rule": (
        "http://www.example.com/en/a",
        "",
        "www.example.com/en/",
        "allow",
    ),
    "another path": ("http://example.com/EN/a", "", "com/", "allow"),
    "a host that only ends alike": ("http://notexample.com/en/", "", "com/", "allow"),
    "no path": ("http://example.com?a=/en/", "", None, "allow"),
    "no scheme": ("example.com/en/a", make_canonical_link(BLOCKED_URL), None, "allow"),
    "no url": (None, make_canonical_link(BLOCKED_URL), None, "allow"),
    "a canonical link to an uncrawled page": (
        "http://a.org/1",
        make_canonical_link(BLOCKED_URL),
        None,
        "block",
    ),
    "another spelling of that": (
        "https://www.A.org/1/?utm_source=feed#top",
        None,
        None,
        "block",
    ),
    "another query": ("http://a.org/1?page=2", None, None, "allow"),
    "a relative refresh": (
        "http://a.org/x/y",
        "<meta content='0; URL=../1' http-equiv='Refresh'>",
        None,
        "block",
    ),
    "the end of a chain of redirects": ("http://hop.org/0", "", None, "block"),
    "the target of a blocked page": ("http://b.org/landing", "", None, "block"),
    "that blocked page": (
        "http://b.net/fr/",
        make_canonical_link("//b.org/landing"),
        "net/fr/",
        "block",
    ),
    "an explicit allow": (
        "http://shop.com/1",
        make_canonical_link(BLOCKED_URL),
        "com/",
        "allow",
    ),
    "a link in a comment": (
        "http://c.org/",
        f"<!-- {make_canonical_link(BLOCKED_URL)} -->" + "x" * 500_000,
        None,
        "allow",
    ),
    "a cycle": ("http://d.org/1", make_canonical_link("2"), None, "allow"),
    "its other half": ("http://d.org/2", make_canonical_link("/1"), None, "allow"),
}


@pytest.fixture(scope="module")
def rules(spark):
    return create_rules_table(spark, queries.URL_RULES)


@pytest.fixture(scope="module")
def judged(spark, rules) -> dict:
    pages = table(
        spark,
        [
            (page_id, url, html)
            for page_id, (url, html, *_) in enumerate(CASES.values())
        ],
        PAGE_SCHEMA,
    )
    redirect_chain = [*(f"http://hop.org/{i}" for i in range(9)), BLOCKED_URL, None]
    redirects = table(
        spark,
        zip(redirect_chain, redirect_chain[1:]),
        "source string, destination string",
    )
    result = apply_url_rules(with_clashing_columns(pages), rules, redirects)
    return dict(
        zip(CASES, collect_rows(result, "page_id", "rule", "verdict"), strict=True)
    )


@pytest.mark.parametrize("case", CASES)
def test_assigns_expected_rule_and_verdict(judged, case):
    assert judged[case][1:] == CASES[case][2:]


def test_allow_rule_wins_ties_for_all_duplicate_rows(spark):
    tied_rules = table(
        spark,
        [("A.org", None, "block"), ("a.org", "", "allow"), (None, None, None)],
        RULE_SCHEMA,
    )
    pages = table(
        spark, [(None, "http://a.org", None)] * 300 + [(None, None, None)], PAGE_SCHEMA
    )
    result = collect_rows(
        apply_url_rules(pages, tied_rules), "host", "path", "rule", "verdict"
    )
    assert result == [("", "", None, "allow")] + [("a.org", "", "a.org", "allow")] * 300


def test_url_verdicts_query_matches_brute_force(spark, sample_dir):
    expected = []
    for page_id, url in collect_rows(
        Dataset(spark, sample_dir).table("pages"), "page_id", "url"
    ):
        host, slash, path = (
            url.partition("://")[2].partition("#")[0].partition("?")[0].partition("/")
        )
        matching_rules = [
            (domain + prefix, action)
            for domain, prefix, action in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{domain}")
            and (slash + path).startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page_id, host.lower(), slash + path, *longest_match))
    assert (
        collect_rows(
            queries.url_verdicts(spark, sample_dir),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_empty_pages_or_rules_block_nothing(spark, rules):
    assert apply_url_rules(table(spark, [], PAGE_SCHEMA), rules).collect() == []
    pages = table(spark, [(1, BLOCKED_URL, "")], PAGE_SCHEMA)
    assert (
        apply_url_rules(pages, create_rules_table(spark, [])).first().verdict == "allow"
    )
