"""Page texts, web archives and vector search on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lethe.llm import html_text, vector_search, warc

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Top</header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article class="post"><header><h1>Head &amp; line</h1></header><p>One <b>bo</b>ld,<br>two&nbsp;words.<p title="a>b">Next &lt;p&gt;
 text<ul><li>First<li>Second</ul><aside>Side</aside><form><p>Send</p></form><div class="comments"><p>Nice!</p></div></article>
<!-- <p>hidden</p> --><div class="ad">Buy now.</div><footer>&copy; me</footer></body></html>"""


def test_article_without_the_rest():
    assert html_text.main_text(PAGE) == "Head & line\n\nOne bold, two words.\n\nNext <p> text\n\nFirst\n\nSecond"


def test_page_without_landmarks_keeps_the_text_paths():
    text = "A long sentence, with commas, that says something about the matter at hand. " * 3
    page = "<body><div><span>Home</span></div><div id=x><h2>Title</h2>" + f"<p>{text}</p>" * 4 + "</div><div><div><i>tiny</i></div></div>"
    assert html_text.main_text(page) == "\n\n".join(["Title", *[text.strip()] * 4])


SENTENCE = "A long sentence, with commas, that says something about the matter at hand. "


def test_story_beside_teaser_articles():
    teasers = "<article><h3>Other news</h3><p>Read this next.</p></article>" * 6
    page = f"<body><div>{teasers}</div><div><h1>Title</h1>" + f"<p>{SENTENCE * 4}</p>" * 8 + "</div>"
    assert html_text.main_text(page) == "\n\n".join(["Title", *[(SENTENCE * 4).strip()] * 8])


def test_short_parts_of_long_articles_stay():
    story = f"<p>{SENTENCE * 4}</p>" * 20
    parts = ("<blockquote><p>Quoted words</p></blockquote><ul><li>One item</li><li>Two</li></ul><pre>x = 1</pre>"
             "<table><tr><td>Cell</td><td>7</td></tr></table>")
    text = html_text.main_text(f"<body><div><ul><li>Menu</li></ul></div><div>{story}{parts}{story}</div>").split("\n\n")
    assert len(text) == 46 and text[20:26] == ["Quoted words", "One item", "Two", "x = 1", "Cell", "7"]


@pytest.mark.parametrize("page", ["<div class='content has-sidebar'>{}<div class=sidebar><p>Side.</p></div></div>",
                                  "<article class='post comments-open'>{}<div class=comments><p>Nice!</p></div></article>",
                                  "<main><div id=no-sidebar><div class=share>Share</div>{}</div></main>"])
def test_layout_classes_do_not_hide_the_article(page):
    story = f"<h1>Title</h1><p>{SENTENCE * 3}</p><p>Short end.</p>"
    assert html_text.main_text(f"<body>{page.format(story)}") == f"Title\n\n{(SENTENCE * 3).strip()}\n\nShort end."


@pytest.mark.parametrize("page", [None, "", "   ", "<p>", "<", "<a href='", "<!--", "<script>x", "</p></p>"])
def test_pages_without_text(page):
    assert html_text.main_text(page) in ("", "<")


def test_long_and_deep_pages():
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"
    assert html_text.main_text("<p>a b</p>" * 20_000).count("a b") == 20_000


@pytest.mark.parametrize("least", [0, 6])
def test_archives_come_back(spark, scratch, least):
    bodies = [None, "", "same", "same", "same\r\n\r\nWARC/1.1\r\n\r\n", "é" * 5, "é" * 5, "same", "x" * 100_000]
    rows = [(i, f"http://a.test/{i}\r\nX: 1" if i % 2 else None, b, "z") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.write_archives(pages, f"{scratch}/out {least}", min_bytes=least)
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/out {least}").collect()}
    first: dict[bytes, int] = {}
    for i, body in enumerate(bodies):
        raw, r = (body or "").encode(), found[i]
        kept = first.setdefault(raw, i) if len(raw) >= least else i
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to, r.payload) == (
            ("response", None, body or "") if kept == i else ("revisit", kept, None))
        assert r.url == (f"http://a.test/{i}X: 1" if i % 2 else None)


@pytest.mark.parametrize("scale", [3, 50, 10 ** 9])
def test_nearest_vectors_match_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    rng = np.random.default_rng(scale)
    vectors = rng.integers(-scale, scale + 1, (400, 6))
    vectors[100:180] = vectors[3]
    odd = [(1000, None), (1002, [1.0, None]), (1004, [float("nan")] * 6), (1006, [float("inf")] * 6), (1008, [])]
    rows = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, v array<double>")
    rows = rows.where(vector_search.usable("v")).withColumn("v", F.transform("v", lambda x: x.cast("long")))
    found: dict[int, list] = {}
    for r in vector_search.top_k(rows, F.col("vec_id") % 20 == 0, vector="v").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    exact = vectors.astype(object)
    for q in range(0, 400, 20):
        scores = sorted((-int(s), i) for i, s in enumerate(exact @ exact[q]) if i != q)[:5]
        assert found[q] == [(-s, i) for s, i in scores]


def test_few_vectors(spark):
    rows = spark.createDataFrame([(0, [1]), (1, [2]), (50, [3])], "vec_id long, vector array<long>")
    found = {(r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_k(rows, F.col("vec_id") % 50 == 0).collect()}
    assert found == {(0, 1, 50, 3), (0, 2, 1, 2), (50, 1, 1, 6), (50, 2, 0, 3)}
    assert vector_search.top_k(rows.limit(0), F.lit(True)).count() == 0


# Made-up text without telltale classes, as long as the article's own paragraphs.
LONG = "This sentence is made up, and it goes on for a while. " * 6


@pytest.mark.parametrize("extra", [
    f"<div><p>Buy the best shoes now. {LONG}</p></div>",
    "<div>" + "".join(f"<div><p>Reader {i} writes: {LONG}</p></div>" for i in range(3)) + "</div>"])
@pytest.mark.parametrize("first", [True, False])
def test_unmarked_adverts_and_comments_outside_the_article_go(extra, first):
    story = [f"Paragraph {i}. {LONG}".strip() for i in range(4)]
    article = "<article><h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in story) + "</article>"
    page = f"<html><body>{extra if first else ''}{article}{'' if first else extra}</body></html>"
    assert html_text.main_text(page) == "\n\n".join(["Title", *story])
