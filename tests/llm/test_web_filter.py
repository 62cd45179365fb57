"""Verdicts on web addresses against plain versions of the rules and of the link scores."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from lethe.llm import web_filter

RULES = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/")]
URLS = ["https://shop.com/en/1", "http://WWW.Shop.com/en/1?x=/fr/", "https://blog.shop.com/en/", "https://shop.com/de/", "https://shop.com",
        "https://notshop.com/en/", "https://a.net/es/4#t", "https://a.net/en/4", "a.net/es/", None, "", "ftp://x?u=http://b.com/", "https://É.com:80/p\nq"]


def plain(url: str | None) -> tuple:
    name, _, rest = (url or "").partition("://")
    host = re.split(r"[/?#]", rest)[0] if "://" in (url or "") else ""
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [(len(r), r, v) for v, r in RULES
            if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_rules(spark):
    df = spark.createDataFrame([(i, u, "<p>x</p>", "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, html string, host string")
    rows = web_filter.judge(df, RULES).collect()
    assert len(rows) == len(URLS) * 2
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == {u: plain(u) for u in URLS}
    assert web_filter.judge(df.limit(0), RULES).collect() == []


def test_links(spark):
    html = """<a href="https://B.org/x">b</a> <A class=x HREF='//c.org?u'>c</A> <a href=http://b.org/y>b</a>
              <a href="/home">home</a> <a href="https://a.org/">own</a> <link href="https://style.org/">"""
    pages = spark.createDataFrame([("a.org", html), ("a.org", html), ("", html), ("d.org", None)], "host string, html string")
    assert sorted(map(tuple, web_filter.host_links(pages).collect())) == [("a.org", "b.org", 2), ("a.org", "c.org", 2)]


def plain_spread(seeds: dict, links: dict) -> dict:
    total, wave = Counter(seeds), dict(seeds)
    out = defaultdict(int)
    for (a, _), n in links.items():
        out[a] += n
    for _ in range(web_filter.ROUNDS):
        after = Counter()
        for (a, b), n in links.items():
            after[b] += web_filter.PASSED_ON * wave.get(a, 0) * n / out[a]
        total.update(after)
        wave = after
    return total


def test_trust_follows_links_and_distrust_goes_back(spark, monkeypatch):
    monkeypatch.setattr(web_filter, "STILL_MOVING", 0)
    links = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("c", "a"): 1, ("d", "c"): 5}
    seeds = [("trust", "a", 4.0), ("trust", "d", 1.0), ("distrust", "c", 2.0)]
    found = web_filter.spread(spark.createDataFrame(seeds, "kind string, host string, weight double"),
                              spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, pages long"))
    got = {(r["kind"], r["host"]): r["weight"] for r in found.collect()}
    back = {(b, a): n for (a, b), n in links.items()}
    for kind, edges in (("trust", links), ("distrust", back)):
        expected = plain_spread({h: w for k, h, w in seeds if k == kind}, edges)
        assert {h: w for (k, h), w in got.items() if k == kind} == pytest.approx({h: w for h, w in expected.items() if w})


def test_hosts_that_link_to_blocked_ones_go(spark):
    """Two link farms point at a blocked shop; a newspaper points at a trusted site."""
    farm, paper = '<a href="https://bad.net/es/">buy</a>', '<a href="https://good.com/">read</a>'
    rows = [("https://bad.net/es/%d" % i, "") for i in range(20)] + [("https://good.com/%d" % i, paper) for i in range(5)]
    rows += [(f"https://farm{i}.org/", farm) for i in range(2)] + [("https://paper.org/", paper), ("https://alone.org/", "")]
    df = spark.createDataFrame(rows, "url string, html string")
    verdicts = {r["host"]: r["verdict"] for r in web_filter.judge(df, RULES).collect()}
    assert verdicts == {"bad.net": "block", "good.com": "allow", "farm0.org": "block", "farm1.org": "block",
                        "paper.org": "allow", "alone.org": "allow"}
