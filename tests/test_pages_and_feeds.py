"""Markup and feed items, made up for the tests, against plain readings of them."""

import datetime as dt
import html
import random
import re
from collections import Counter

import pytest

from strata.functions.html import decode_references, strip_markup
from strata.plans.pages import page_terms, page_search_terms
from strata.plans.posts import STOP_WORDS
from strata.sources.feeds import load_feed


def scan(page):
    """Markup taken out one character at a time."""
    out, at, low = [], 0, page.lower()
    while at < len(page):
        if low.startswith("<!--", at):
            end = low.find("-->", at + 4)
            at = end + 3 if end >= 0 else len(page)
        elif page[at] == "<" and at + 1 < len(page) and re.match("[a-zA-Z/!?]", page[at + 1]) and page.find(">", at) >= 0:
            name = re.match(r"<(script|style)(?=[\s/>])", low[at:], re.ASCII)
            at = page.find(">", at) + 1
            while name:
                close = low.find("</" + name[1], at)
                end = page.find(">", close)
                if close < 0 or end < 0:
                    at = len(page)
                    break
                at = end + 1 if re.match(r"[\s/>]", low[close + 2 + len(name[1])], re.ASCII) else close + 1
                if page[at - 1] == ">" and at == end + 1:
                    break
        else:
            out.append(page[at])
            at += 1
            continue
        out.append(" ")
    return "".join(out)


@pytest.mark.parametrize(
    "page, words",
    [
        ("a<b>b</b>c", "a b c"), ("1 < 2 <3 a<", "1 < 2 <3 a<"), ("x<!-- <p> -- > -->y<!-- open <p>z", "x y"), ("<SCRIPT src='x'>a<b></Script >t", "t"),
        ("<style>p{}</styles></style>t<script>rest </p>", "t"), ("<scripts>kept</scripts>", "kept"), ("a <b href=", "a <b href="), ("<p\nid=1>a<?x?>b<!doctype c>d", "a b d"),
        ("<p>a<!--b", "a"), ("a <script", "a <script"), ("", ""),
    ],
)
def test_markup_is_taken_out(page, words):
    assert " ".join(strip_markup(page).split()) == words == " ".join(scan(page).split())


def test_markup_of_random_pages():
    pick = random.Random(5)
    parts = ["<", ">", "<!--", "-->", "<script>", "</script>", "<style ", "</STYLE>", "<p>", "</", "a", "b ", "<br/>", "&lt;", "\n", "<scripty>"]
    for _ in range(3000):
        page = "".join(pick.choices(parts, k=pick.randrange(14)))
        assert strip_markup(page).split() == scan(page).split(), page


def test_a_page_of_open_tags_takes_no_time():
    assert len(strip_markup("<a " * 300_000)) == 900_000


def test_references_are_decoded_once():
    assert decode_references("&amp;lt; &eacute;&#233;&#xE9; &copy &nosuch; &#128; a&#1;b") == "&lt; ééé © &nosuch; € a b"


def test_terms_of_pages(spark):
    pages = [(1, "<title>The Caf&eacute;</title><p>caf&#233; of A&amp;B <i>sci-fi</i>"), (2, None), (3, "<p>the</p>"), (4, "Σ Σ σ")]
    found = page_terms(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert {(r.page_id, r.term): r.n_occurrences for r in found} == {(1, "café"): 2, (1, "b"): 1, (1, "sci"): 1, (1, "fi"): 1, (4, "σ"): 3}


def test_terms_of_the_page_table(spark, sf001):
    want = Counter()
    for r in spark.read.parquet(f"{sf001}/pages.parquet").collect():
        text = html.unescape(scan(r.html or "")).lower()
        want.update((r.page_id, t) for t in re.findall(r"[^\W_]+", text) if t not in STOP_WORDS)
    assert {(r.page_id, r.term): r.n_occurrences for r in page_search_terms(spark, sf001).collect()} == want


def test_feed_items_become_rows(spark, scratch):
    item = "<item><title> T &amp; U </title><description>{}</description><published>{}</published></item>"
    rows = [
        (1, item.format("<![CDATA[a<b\nc>b\n\t1 < 2 &amp;]]>", "2024-03-01T23:30:00.250Z")), (2, item.format("&lt;p&gt;x&amp;lt;", "2024-03-02T01:00:00+02:00")),
        (3, item.format(" \n", "2024-03-02T01:00:00+0200")), (4, item.format("cut", "")[:60]), (5, None), (6, "<item/>"), (7, item.format("a", "yesterday") + "<x/>"), (8, "<item>&nbsp;</item>"),
        (1, item.format("again", "2024-02-30T00:00:00Z")),
    ]
    feed = load_feed(spark.createDataFrame([(i, "f", x) for i, x in rows], "item_id long, feed string, item string"), scratch + "/feed")
    utc = lambda *x: dt.datetime(*x)
    got = {(r.item_id, r.blog_html): (r.title, r.link, r.blog_text, r.event_ts) for r in feed.items.collect()}
    assert got == {
        (1, "a<b\nc>b\n\t1 < 2 &amp;"): ("T & U", None, "ab  1 < 2 &amp;", utc(2024, 3, 1, 23, 30, 0, 250_000)), (2, "<p>x&lt;"): ("T & U", None, "x&lt;", utc(2024, 3, 1, 23)),
        (3, None): ("T & U", None, None, None), (6, None): (None, None, None, None), (1, "again"): ("T & U", None, "again", None),
    }
    assert sorted(r.item_id for r in feed.rejected.collect()) == [4, 5, 7, 8]
    days = spark.read.parquet(scratch + "/feed").where("readable = 'true'").groupBy("day").count().collect()
    assert {str(r.day): r["count"] for r in days} == {"2024-03-01": 2, "None": 3}
