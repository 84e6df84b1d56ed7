"""Operators on web pages; all pages and URLs are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import pytest

from polarity.llm.page_text import extract_main_text, main_text
from polarity.llm.url_filter import PAGE_PATTERNS, UrlRule, judge_urls
from polarity.llm.warc import read_archives, write_archives

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><li>Home<li>More</nav>
<div class="sidebar">A side note, with a comma.</div><article><h1>A  heading</h1>
<p>First &amp; <b>bold</b>
text, of the article.<p>Second.</p><script>x("</p>")</script><form>Name, please.</form></article>
<div id="comments"><p>I disagree, strongly, with all of this.</p></div><footer>End.</footer>"""


def test_main_text_leaves_the_rest_of_the_page_out():
    assert main_text(PAGE) == "A heading First & bold text, of the article. Second."
    assert main_text(None) == main_text("") == main_text("<nav>Home</nav>") == ""
    assert main_text("plain text <") == "plain text <"


@pytest.mark.parametrize("page", [
    "<body><div class='legal'><p>Rights.</p></div><article>{}</article>",
    "<body><div class='legal'><p>Rights.</p></div><main><div class='text'>{}</div></main>",
    "<body><div class='page'><div class='legal'><p>Rights.</p></div><div class='text'>{}</div></div>",
])
def test_short_parts_of_a_long_article_stay(page):
    long = "<p>" + "A sentence of the article, with a comma. " * 12 + "</p>"
    short = ("<ul><li>One item</li><li>Another</li></ul><blockquote><p>A quote.</p></blockquote>"
             "<table><tr><th>Year<td>1999</table><div class='part'><h2>More</h2><p>Brief.</p></div>")
    text = main_text(page.format(
        f"<h1>Title</h1><div class='body'>{long * 20}</div>{short}<div class='share'>Share</div>"))
    assert text.startswith("Title A sentence")
    assert text.endswith("comma. One item Another A quote. Year 1999 More Brief.")


BODY = "<h1>Title</h1>" + "<p>A sentence of the article, with a comma.</p>" * 3
TEXT = "Title" + " A sentence of the article, with a comma." * 3


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{}</article></div>",
    "<div class='no-sidebar'>{}</div>",
    "<div class='widget'><main>{}</main></div>",
    "<form action='/'><div>{}</div><div class='sidebar'>Side, text.</div></form>",
    "<form><article>{}</article></form>",
    "<h1>The site</h1><article>{}</article><article><p>A teaser, short.</p></article>",
    "<article>{}<p hidden>Not seen.</p><p aria-hidden='true'>Nor this.</p></article>",
    "<article>{}<span class='share'><span>Share</span> this now</span></article>",
    "<article>{}<div id='comments'><article><p>" + "I disagree, strongly. " * 50 + "</p></article></div></article>",
    "<div class='site-header'>A name.</div><article>{}</article><div class='page-footer'>End.</div>",
])
def test_wrappers_and_side_parts(page):
    assert main_text(f"<html><body>{page.format(BODY)}</body></html>") == TEXT


def test_named_headings_stay():
    page = ("<article><h1 class='entry-header'>One</h1><h2 class='section-header'>Two</h2>"
            "<div class='section-header'>Three</div><p>Text, of it.</p></article>")
    assert main_text(page) == "One Two Three Text, of it."


def test_endless_nesting():
    assert main_text("<div>Text, here. " * 20_000).startswith("Text, here. Text, here.")


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, None), (1, "u", PAGE), (None, "u", "")],
                                  "page_id long, url string, html string")
    assert extract_main_text(pages).count() == 3
    assert extract_main_text(pages.limit(0)).count() == 0


def test_archives_return_every_page(spark):
    htmls = {1: None, 2: "", 3: "y" * 99, 4: "y" * 99, 5: "é" * 50, 6: "é" * 50, 7: PAGE * 200}
    pages = spark.createDataFrame([(i, "http://a b/\n", h) for i, h in htmls.items()],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r for r in read_archives(write_archives(pages), with_payload=True).collect()}
    assert set(rows) == set(htmls)
    for i, row in rows.items():
        raw = (htmls[i] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if i == 6 else ("response", None))
        assert row.payload == (b"" if i == 6 else raw)


def test_longest_url_rule_wins(spark):
    rules = (UrlRule("org/", "allow"), UrlRule("a.org/x/", "block"), UrlRule("a.org/x/1", "allow"))
    urls = {None: None, "x": None, "http://A.org": None, "http://A.org/": "org/",
            "http://b.a.org/x/": "a.org/x/", "http://a.org/x/12?q": "a.org/x/1",
            "http://ba.org/x/": "org/", "http://a.org/X/": "org/", "http://org.com/?/x/": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(len(urls))] == list(urls.values())
    spam = spark.createDataFrame([(1, "http://m.casino-x.com/a"), (2, "http://casinos.com/casino")],
                                 "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(spam, rules).collect()} == {1: "block", 2: "allow"}


def test_url_index_misses_no_rule(spark):
    hosts = ["org", "a.org", "b.a.org", "ba.org", "com", "x-ads.com", "ads.a.org", "slots.example.com"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/en/login/", "/EN/1", "/cart/en/", "/en/12/search/"]
    rules = tuple(UrlRule(host + path, verdict) for host, path, verdict in product(
        hosts[:5], paths[1:5], ["allow", "block"]) if (len(host + path) % 2 == 0) == (verdict == "block"))
    urls = [f"https://{host}{path}?q=/en/#x" for host, path in product(hosts, paths)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    for i, (host, path) in enumerate(product(hosts, paths)):
        fitting = []
        for rule in rules:
            site, _, start = rule.text.partition("/")
            if f".{host}".endswith(f".{site}") and path.startswith(f"/{start}"):
                fitting.append((-len(rule.text), rule.text, rule.verdict))
        patterns = [p for p in PAGE_PATTERNS
                    if (p.text[1:] in host + path if p.text.startswith("*")
                        else p.text.strip("^") in re.split("[^0-9A-Za-z]", host))]
        text, verdict = min(fitting)[1:] if fitting else (None, "block" if patterns else "allow")
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, text, verdict)
        assert (found[i].pattern is None) == (bool(fitting) or not patterns)


def test_pages_that_share_an_id_keep_their_payloads(spark):
    rows = [(1, "u", "x" * 200), (2, "u", "x" * 200), (2, "u", "own " * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_archives(write_archives(pages), with_payload=True).collect()
    assert sorted((r.page_id, r.record_type, r.payload) for r in found) == [
        (1, "response", b"x" * 200), (2, "response", b"own " * 50), (2, "revisit", b"")]
