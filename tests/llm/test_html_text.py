"""Main text of pages that are made up for these tests."""

import numpy as np
import pytest

from listing_analytics.llm.html_text import RUN, blocks_of, main_text, suffix_order


def article(html: str) -> str:
    return "\n".join(blocks_of(html).article)


def test_article_without_what_surrounds_it():
    html = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t="</p><article>x</article>";</script></head>
      <body><nav><ul><li><a href="/a">A</a></ul></nav><div class="ad">Buy</div><article><h1>Title &amp; more</h1>
      <p>One\n  <b>two<br>three&nbsp;&#252;<p>Four<!-- no --> five &lt;b&gt;</p><aside>Also read</aside>
      <form><input>Vote</form><section id="comments"><article>First!</article></section></article><footer>&copy; me</footer>"""
    assert article(html) == "Title & more\nOne two three ü\nFour five <b>"


def test_broken_markup():
    assert article("<article>a</div></p>b<p>c < d <3 <p") .startswith("a\nb\nc < d <3")
    assert article("<article><b><b><i>x</article>y") == "x"
    assert blocks_of("").article == []


def test_suffix_order_equals_sorting():
    line = np.random.default_rng(3).integers(0, 3, 400)
    order, new = suffix_order(line, RUN)
    begins = [tuple(line[i:i + RUN]) for i in order]
    assert begins == sorted(begins)
    assert new.tolist() == [i == 0 or begins[i] != begins[i - 1] for i in range(len(begins))]


def plain_page(k: int) -> str:
    """A page that marks nothing: the same links and imprint on all pages, and a text of its own."""
    return ("<div><div><a>Home</a></div><div><a>About us</a></div><div><a>Contact and help</a></div></div>"
            f"<div>Story {k} tells of {k * 7} birds that flew over the {k} hills</div><div>Yes {k}</div>"
            "<div>All rights reserved by the owner of this site since long ago</div>")


def test_repeated_blocks_of_a_host_go(spark, monkeypatch):
    rows = [(k, f"http://A.example/{k}", plain_page(k), "x") for k in range(30)]
    rows += [(99, "http://b.example/", plain_page(99), "x"), (100, None, None, None), (100, None, None, None),
             (101, "http://a.example/e", "", "x"), (102, "http://a.example/", "<article>Home</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(main_text(pages).select("page_id", "text").collect())
    want = [(k, f"Story {k} tells of {k * 7} birds that flew over the {k} hills\nYes {k}") for k in range(30)]
    # The only page of its host shows no repeats.
    want += [(99, "Home\nAbout us\nContact and help\nStory 99 tells of 693 birds that flew over the 99 hills\nYes 99\n"
                  "All rights reserved by the owner of this site since long ago"),
             (100, ""), (100, ""), (101, ""), (102, "Home")]
    assert got == want
    # The shards don't change the result.
    monkeypatch.setattr("listing_analytics.llm.html_text.SHARD_BYTES", 300)
    assert sorted(main_text(pages).select("page_id", "text").collect()) == want


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("text", ["word " * 200_000, "<b>" * 50_000 + "x", "<p>" * 50_000 + "x", "</x>" * 50_000 + "<" * 50_000])
def test_very_long_pages(text):
    assert blocks_of(f"<article>{text}</article>").article


def test_notices_within_marked_articles_go(spark, monkeypatch):
    notice = "<p>Like this story? Tell a friend about our site today</p>"
    rows = [(k, f"http://a.example/{k}", f"<article><h1>Story {k}</h1><p>It tells of {k * 7} birds that flew over the {k} hills</p>"
                f"<p>A line that three of the stories quote word for {'word' if k < 3 else k}</p>{notice}</article>") for k in range(12)]
    # Too few pages to tell, and versions of one article.
    rows += [(20 + k, f"http://b.example/{k}", f"<article><p>Bird {k}</p>{notice}</article>") for k in range(3)]
    rows += [(30 + k, f"http://c.example/{k}", f"<article><p>Version {k}</p>{notice * 2}</article>") for k in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    told = "Like this story? Tell a friend about our site today"
    want = [(k, f"Story {k}\nIt tells of {k * 7} birds that flew over the {k} hills\n"
                f"A line that three of the stories quote word for {'word' if k < 3 else k}") for k in range(12)]
    want += [(20 + k, f"Bird {k}\n{told}") for k in range(3)] + [(30 + k, f"Version {k}\n{told}\n{told}") for k in range(12)]
    assert sorted(main_text(pages).select("page_id", "text").collect()) == want
    monkeypatch.setattr("listing_analytics.llm.html_text.SHARD_BYTES", 600)
    assert sorted(main_text(pages).select("page_id", "text").collect()) == want
