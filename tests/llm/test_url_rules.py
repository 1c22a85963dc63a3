"""URL verdicts against a plain comparison of every URL with every rule. All hosts are made up."""

import random

import pytest

from storelens.llm import tables
from storelens.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("NET", "/es/", "allow"), ("a.net", "", "block"), ("b.net", None, "block"),
    ("net", "/ess", "allow"), ("org", "en/", "block"), (None, "/", "block"), ("", "/", "block"),
]
URLS = [
    None, "", "no scheme/en/", "http://", "http://com", "http://com/", "HTTP://WWW.Shop.COM/en/x?q=/es/",
    "x://shop.com/en", "https://m.shop.com/EN/", "http://m.shop.com/en/#a", "a://b://c.net/es/", "http://xnet/es/",
    "http://a.net?x", "http://b.net.", "http://b.net:80/es/", "http://.net/es/", "http://é.net/es/\n/x", "http://orgen/",
    "http://" + "a." * 5000 + "net/es/" + "y/" * 50_000,
]


def split_plainly(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def judge_plainly(url, rules):
    host, path = split_plainly(url)
    fits = []
    for h, p, verdict in rules:
        h, p = (h or "").lower(), p or ""
        if h and (host == h or host.endswith("." + h)) and path.startswith(p) and (not p or p[0] == "/"):
            fits.append((len(h + p), len(h), verdict == "block", h + p))
    if not fits:
        return host, path, None, "allow"
    return host, path, max(fits)[3], "block" if max(fits)[2] else "allow"


@pytest.mark.parametrize("bound", [500_000, 0])
def test_matches_plain_comparison(spark, monkeypatch, bound):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", bound)
    pick = random.Random(5)
    made = [
        f"http://{'.'.join(pick.choices(['www', 'shop', 'a', 'com', 'net'], k=pick.randint(1, 4)))}"
        f"{''.join(pick.choices(['/', 'en', 'es', 's', '?', '#'], k=pick.randint(0, 6)))}"
        for _ in range(400)
    ]
    urls = URLS + made + made[:50]
    pages = spark.createDataFrame([(i // 2, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    want = [(i // 2, *judge_plainly(u, RULES)) for i, u in enumerate(urls)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    got = judge_urls(pages, rules.limit(0), "block").collect()
    assert {(r.page_id, r.host, r.rule, r.verdict) for r in got} == {(1, "a.com", None, "block"), (None, "", None, "block")}
