"""Tests for URL rules and block propagation via redirects and canonical links. URLs are synthetic."""

from unittest.mock import patch
from urllib.parse import urlsplit

from tests.llm.corpora import assert_extra_columns_preserved, make_documents_df
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.tables import read_rows
from tieout.llm import url_filter
from tieout.llm.queries import URL_RULES, classify_page_urls
from tieout.llm.url_filter import filter_urls, build_rule_table


def make_canonical_html(target: str) -> str:
    return f"<html><LINK href='{target}' rel=canonical></html>"


def make_meta_refresh_html(target: str) -> str:
    return f'<meta http-equiv="Refresh" content="0; URL={target}">'


def make_pages_df(spark, urls_and_html: list[tuple]):
    df = make_documents_df(
        spark, [(None, *page) for page in urls_and_html], "rule", "verdict", "host"
    )
    return df.withColumnsRenamed({"doc_id": "page_id", "text": "url", "lang": "html"})


# Each case is (url, html, expected rule, expected verdict).
CASES = [
    ("HTTP://A.Example.NET/en/1?q=/de/#x", None, "example.net/en/", "allow"),
    ("http://a.example.net/EN/", "", "net/", "block"),
    ("http://badexample.com/de/", "", None, "allow"),
    ("http://planet/", "", None, "allow"),
    ("example.net/de/", "", None, "allow"),
    (None, make_canonical_html("http://x.net/"), None, "allow"),
    ("http://user@shop.net:443/", "", None, "block"),
    ("http://one.io/a/b", make_meta_refresh_html("../c?x=1&amp;y=2"), None, "block"),
    ("https://one.io/c?x=1&y=2#top", make_canonical_html("//two.io"), None, "block"),
    (
        "http://two.io/",
        make_canonical_html("https://example.com/de/uncrawled"),
        None,
        "block",
    ),
    ("http://two.io/", "", None, "block"),
    (
        "http://mirror.org/fr/",
        make_canonical_html("http://two.io/"),
        "org/fr/",
        "allow",
    ),
    ("http://behind.io/", make_canonical_html("http://mirror.org/fr/"), None, "block"),
    ("http://short.io/x", None, None, "block"),
    ("http://loop.io/1", make_canonical_html("/2"), None, "allow"),
    ("http://loop.io/2", make_meta_refresh_html("1"), None, "allow"),
    (
        "http://quoted.io/",
        f"<!-- {make_canonical_html('//x.net/')} -->" + "<p>" * 200_000,
        None,
        "allow",
    ),
]


def test_applies_rules_and_propagates_blocks_through_aliases(spark, shuffled_joins):
    redirect_rows = [
        ("http://short.io/x", "/y"),
        ("http://short.io/y", "http://end.net/"),
        (None, None),
    ]
    redirects_df = spark.createDataFrame(redirect_rows, "url string, location string")
    rules_df = build_rule_table(
        spark, [*URL_RULES, ("block", "org", "/fr/"), ("block", None, "/")]
    )
    rows = collect_rows(
        filter_urls(
            make_pages_df(spark, [case[:2] for case in CASES]), rules_df, redirects_df
        )
    )
    assert_extra_columns_preserved(rows)
    actual = [(row["url"], row["html"], row["rule"], row["verdict"]) for row in rows]
    assert sorted(actual, key=str) == sorted(CASES, key=str)
    url_parts = {row["url"]: (row["host"], row["path"]) for row in rows}
    assert url_parts[CASES[0][0]] == ("a.example.net", "/en/1")
    assert url_parts[None] == url_parts["example.net/de/"] == ("", "")


def test_sample_pages_use_longest_matching_rule(spark, medium_dir):
    def classify_page(page: dict) -> tuple:
        _, host, path, *_ = urlsplit(page["url"])
        matching_rules = [
            (suffix + prefix, verdict)
            for verdict, suffix, prefix in URL_RULES
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        return page["page_id"], host, path, *longest_match

    expected = sorted(map(classify_page, read_rows(medium_dir, "pages")))
    assert (
        collect_sorted_tuples(classify_page_urls(spark, medium_dir).drop("alias_rule"))
        == expected
    )


def test_matches_raw_and_normalized_urls_in_a_single_pass(spark):
    # Each case is (url, html) followed by the expected rule, alias rule and verdict. Page ids are null.
    cases = [
        (None, None, None, None, "allow"),
        ("", "", None, None, "allow"),
        ("http://a.net/x", "", "net/", "net/", "block"),
        ("http://a.net/x", "", "net/", "net/", "block"),
        ("https://A.net/x#top", "", "net/", "net/", "block"),
        ("http://a.net", "", None, "net/", "block"),
        ("http://example.net/en/../x", "", "example.net/en/", "net/", "allow"),
        (
            "http://example.com/de/../x",
            make_canonical_html("//b.io/"),
            "example.com/de/",
            None,
            "block",
        ),
        ("http://example.com/x", "", None, None, "allow"),
        ("http://b.io/", "", None, None, "allow"),
    ]
    pages_df = make_pages_df(spark, [case[:2] for case in cases])
    with patch.object(
        url_filter, "_best_rules", wraps=url_filter._best_rules
    ) as best_rules_spy:
        rows = collect_rows(filter_urls(pages_df, build_rule_table(spark, URL_RULES)))
    columns = ("url", "html", "rule", "alias_rule", "verdict")
    actual = [tuple(row[name] for name in columns) for row in rows]
    assert sorted(actual, key=str) == sorted(cases, key=str)
    assert best_rules_spy.call_count == 1


def test_empty_pages_and_rules_return_no_rows(spark):
    assert filter_urls(make_pages_df(spark, []), build_rule_table(spark, [])).isEmpty()
