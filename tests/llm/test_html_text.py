"""Main texts of pages made up for the tests, on hosts with and without telling tags."""

from __future__ import annotations

import time
import tracemalloc

import pytest

from galeforce.llm.html_text import Page, extract_main_text, main_text

PAGES = "page_id long, url string, html string, template string, key long"


def texts(spark, pages):
    rows = [(i, f"http://host/{i}", page, "clash", 0) for i, page in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


@pytest.mark.parametrize("page, text", [
    ("<article><p>One</p><figure><img src=x><figcaption>A caption</figcaption></figure></article>", "One A caption"),
    ("<body><p class='market share'>Half of it</p><p>More</p></body>", "Half of it More"),
    ("<body><form action=x><div><h1>Title</h1><p>All of it</p></div></form></body>", "Title All of it"),
    ("<body><form><p>The whole long text of the page</p></form></body>", "The whole long text of the page"),
    ("<body><p>Text enough to be the page</p><form><p>Name</p></form></body>", "Text enough to be the page"),
    ("<article><p>One</p></article><ol class=commentlist><li><article class=comment><p>me too</p></article></ol>", "One"),
    ("<body><div class='cookiebar'>We store</div><p>One</p><div id=commentary>Two</div></body>", "One Two"),
    ("<body class='has-sidebar'><div class='sidebar-left'><h1>T</h1><p>One</p><div class=sidebar>x</div></div></body>", "T One"),
    ("<p>a<b>b</b>c<br>d &amp;amp; &#233;<p> e\n\t f", "abc d &amp; é e f"),
    ("text only", "text only"), ("</p></div>x</a>", "x"), ("", ""), ("<", "<"), ("<p", ""),
])
def test_texts_of_single_pages(page, text):
    assert main_text(page, frozenset()) == text


def test_an_article_that_several_pages_share_stays(spark):
    pages = [f"<body><div><h1>Shared</h1><p>The article that all have</p></div><div>Foot {i}</div></body>" for i in range(5)]
    assert texts(spark, pages) == [f"Shared The article that all have Foot {i}" for i in range(5)]


def test_the_wrapper_finds_furniture_that_nothing_marks(spark):
    def page(i):
        return (f"<body><div>Join our club</div><div><h1>Title {i}</h1><p>Text number {i} of the author</p><h2>Summary</h2>"
                f"<p>In short, {i}</p></div><div>All rights lie with us</div></body>")

    want = [f"Title {i} Text number {i} of the author Summary In short, {i}" for i in range(8)]
    assert texts(spark, [page(i) for i in range(8)]) == want
    assert main_text(page(1), frozenset()) == f"Join our club {want[1]} All rights lie with us"


def test_tables_without_pages(spark):
    assert texts(spark, []) == []


def test_many_open_tags_need_little_memory_and_time():
    tracemalloc.start()
    began = time.monotonic()
    page = Page("<div class=x>a" * 50_000 + "</span></p></b>" * 1000)
    assert len(page.keys()) == 50_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000 and time.monotonic() - began < 20
