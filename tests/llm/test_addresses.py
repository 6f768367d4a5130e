"""Tests for URL normalization and alias link extraction. All URLs and pages are synthetic."""

from pyspark.sql.functions import raise_error

from tieout.llm import addresses


def evaluate_expression(spark, expression, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for [value] in df.select(expression(df.text)).collect()]


def test_extracts_only_candidate_alias_tags(spark):
    page = (
        '<meta charset="utf-8"><link rel=stylesheet href=a.css><script>refresh()</script>'
        "<!-- canonical --><link rel=canonical href=/a><p>refresh</p><meta http-equiv=REFRESH>"
    )
    tags = ["link rel=canonical href=/a", "meta http-equiv=REFRESH"]
    assert evaluate_expression(spark, addresses.extract_alias_tags, [page]) == [tags]


def test_extract_alias_links_handles_null_empty_and_malformed_html(spark):
    link = "<link rel=canonical href=/a>"
    cases = {
        None: None,
        "": [],
        link * 2: ["/a", "/a"],
        "<LINK\nREL='x Canonical' HREF='/é?a&amp;b'/>": ["/é?a&b"],
        "<link rel=canonical>": [""],
        f"</head><body>{'<p>😀 < ' * 50_000}{link}": ["/a"],
        f"<!--{link}--><SCRIPT>{link}</Script><scripts>{link}": ["/a"],
        f"<!-- never closed {link}": [],
        f"<script>never closed {link}": [],
        f"<link rel=canonical href=/unclosed {link}": ["/a"],
        "<link rel=next href=/canonical><meta name=refresh content='0;/a'>": [],
        "<meta content='5, url=/b' http-equiv=Refresh>": ["/b"],
    }
    assert evaluate_expression(spark, addresses.extract_alias_links, cases) == list(
        cases.values()
    )


def test_normalize_url_skips_parsing_for_simple_urls(spark, monkeypatch):
    monkeypatch.setattr(
        addresses, "url_host", lambda url: raise_error(url).cast("string")
    )
    urls = ["https://www.my-shop2.io/A/b.html?x=1#top", "http://a.io/"]
    expected = ["://www.my-shop2.io/A/b.html?x=1", "://a.io/"]
    assert evaluate_expression(spark, addresses.normalize_url, urls) == expected


def test_normalize_url_handles_null_empty_and_edge_case_urls(spark):
    cases = {
        None: None,
        "": None,
        "a.io/x": None,
        "http:///x": None,
        "http://a.io": "://a.io/",
        "http://a.io?to=http://b.io/": "://a.io/?to=http://b.io/",
        "http://a.io./": "://a.io/",
        "http://me@A.io:443/x": "://a.io/x",
        "http://a.io:8080/": "://a.io:8080/",
        "http://É.IO/É": "://É.io/É",
        "http://a.io/x/../y/./.z?q=/../#/.": "://a.io/y/.z?q=/../",
        "view:http://a.io/x": "://a.io/x",
        "#?://a.io//x\n😀?#": "://a.io//x\n😀?",
    }
    assert evaluate_expression(spark, addresses.normalize_url, cases) == list(
        cases.values()
    )
