"""Main text of pages: the tables' own pages, other layouts, and broken markup."""

from __future__ import annotations

import os
import re
import time
from html import unescape

import pytest

from roadsight.llm.html_blocks import blocks
from roadsight.llm.main_text import extract_main_text, page_texts, train


@pytest.fixture(scope="module")
def model(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return train([r.html for r in spark.read.parquet(f"{folder}/pages.parquet").where("html is not null").collect()])


def test_articles_of_all_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = page_texts(spark, folder).collect()
    assert len(found) == len(html)
    for r in found:
        article = re.search(r"<article>(.*?)</article>", html[r.page_id], re.S)[1]
        expected = " ".join(unescape(re.sub(r"</?b>", "", re.sub(r"<(?!/?b>)[^>]*>", " ", article))).split())
        assert r.text == expected and r.n_chars == len(expected)


def test_other_layouts(spark, model):
    # Pages made up for the test.
    story = "<p>The river rose in the night and the bridge was closed until the water fell again.</p>" * 3
    page = (f"<html><head><title>No</title></head><body><div class='menu'><a href=/>Home</a></div><div class=content><h1>Flood</h1>{story}"
            "<aside class=sidebar>Most read</aside><form><label>Mail</label></form></div>"
            "<div class=comments><p>First!</p></div><footer>Imprint</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "", ""), (None, "u", "<nav>Menu</nav>"), (1, "u", page)]
    table = spark.createDataFrame([(*r, "x", 3) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    found = extract_main_text(table, model).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 5 and texts[2] == texts[3] == texts[None] == ""
    assert texts[1] == " ".join(["Flood", *["The river rose in the night and the bridge was closed until the water fell again."] * 3])
    assert extract_main_text(table.where("false"), model).count() == 0


def test_blocks():
    page = 'a &amp; b<p class="x y">c<b>d</b>\n e<br>f<p>g<script>"</p>"</script><!-- n --><ul><li>h<li>i</ul>j<div'
    assert [(b.text, b.path) for b in blocks(page)] == [
        ("a & b", ()), ("cd e f", ("p", ".x", ".y")), ("g", ("p",)), ("h", ("ul", "li")), ("i", ("ul", "li")), ("j", ())]
    assert blocks(None) == [] and blocks("< " * 20)[0].text == " ".join("<" * 20) and blocks("&#xe9;&nbsp;x")[0].text == "é x"


def test_text_after_the_last_tag():
    # Pages made up for the test, cut off or without end tags.
    for page, text in [("<p>if a < b then c", "if a < b then c"), ("1 < 2 <3 > 2", "1 < 2 <3 > 2"), ("<p>a < b <div class='x", "a < b"),
                       ("<p>a < b</", "a < b"), ("<p>a < b <", "a < b <"), ("<p>price 3 <", "price 3 <"),
                       ("a<p>b<!-- c <b> d", "a b"), ("a<p>b<script> c > d", "a b"), ("a<p>b<!doctype x> c", "a b c")]:
        assert " ".join(b.text for b in blocks(page)) == text


def test_long_broken_pages_take_little_time():
    # Pages made up for the test, 1 MB each; the time of a page once grew with the square of its length.
    begun = time.process_time()
    for part, end in [("<a ", ""), ("<a ", ">"), ("<a '", ">"), ("<a \"", ">x"), ("<", ">"), ("x < ", "")]:
        blocks("<p>" + part * (1_000_000 // len(part)) + end)
    assert time.process_time() - begun < 20
