"""URL filter against rules applied one by one, and an exact list check behind a filter that is far too full."""

from __future__ import annotations

import re

import pytest

from panelcast.llm.url_filter import PATH_RULES, judge_urls

# Made up for the test.
URLS = [
    "https://Shop.Example.COM/fr/offers?id=1#top",
    "http://example.com/de/a",
    "http://sub.example.com/de",
    "https://www.example.org/es/x",
    "https://example.org/en/12",
    "https://notexample.org/es/x",
    "https://example.org",
    "HTTP://ÄEXAMPLE.ORG/Ä?q=://b/c",
    "//no.scheme/x",
    "mailto:someone",
    "http://",
    "http:///path/only",
    "http://bad.example.net/page/?utm_source=x&b=2",
    "http://bad.example.net/other",
    "http://line.example.net/a\nb#c",
    "",
    None,
]
UNWANTED = ["https://www.bad.example.net/page?b=2#frag", "http://example.com/de/a", "https://shop.example.com/fr/offers?id=1", None, "junk"]


def expected(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in PATH_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


@pytest.mark.parametrize("max_blocks", [1, 1 << 20])
def test_rules_and_list(spark, max_blocks):
    pages = spark.createDataFrame([(i, u, "x", True) for i, u in enumerate(URLS * 2)], "page_id long, url string, host string, listed boolean")
    many = UNWANTED + [f"http://filler.example.net/{i}" for i in range(3000)]  # fills one block's bits
    found = judge_urls(pages, spark.createDataFrame([(u,) for u in many], "url string"), max_blocks=max_blocks)
    rows = {r.page_id: r for r in found.collect()}
    assert len(rows) == found.count() == 2 * len(URLS)
    listed = {0, 1, 12}
    for i, url in enumerate(URLS * 2):
        host, path, rule, verdict = expected(url)
        assert rows[i].listed == (i % len(URLS) in listed), url
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == (verdict or ("block" if rows[i].listed else "allow"))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    some = spark.createDataFrame([(1, "http://a.example.net/")], "page_id long, url string")
    assert judge_urls(none, some).count() == 0
    assert [r.verdict for r in judge_urls(some, none).collect()] == ["allow"]
