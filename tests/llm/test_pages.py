"""Main text of pages whose site says nothing about its parts, and names of classes."""

import pytest

from readykit.llm.pages import extract_main_text, names_boilerplate

MENU = "<div class='x1'><div><a href='/'>Home</a></div><div><a href='/n'>News of the day</a></div></div>"
FOOT = "<div class='x9'><p>All rights reserved by the people who wrote the texts on this site, now and later.</p></div>"


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}


def test_plain_site_loses_its_menu_and_keeps_its_stories(spark):
    stories = [[f"Story {i}", *(f"Line {k} of {i}" for k in range(i % 4))] for i in range(20)]
    rows = [(i, f"http://plain.example/{i}", f"<body>{MENU}<div>{''.join(f'<p>{b}</p>' for b in s)}</div>{FOOT}</body>") for i, s in enumerate(stories)]
    # Another host's page with the same menu is the only one of its site, so nothing shows that it is a template.
    rows.append((99, "http://other.example/", f"<body>{MENU}<p>Alone</p></body>"))
    got = texts(spark, rows)
    assert [got[i] for i in range(20)] == ["\n\n".join(s) for s in stories]
    assert got[99] == "Home\n\nNews of the day\n\nAlone"


def test_poem_beside_a_teaser_is_kept(spark):
    lines = ["The sea", "is grey", "and so", "am I"]
    poem = "".join(f"<p>{line}</p>" for line in lines)
    got = texts(spark, [(1, "http://a.example/", f"<div>{poem}</div><article><p>Next poem</p></article>"), (2, "http://b.example/", f"<article>{poem}</article><p>Next poem</p>")])
    assert got[1] == "\n\n".join([*lines, "Next poem"]) and got[2] == "\n\n".join(lines)


@pytest.mark.parametrize("names, dropped", [
    ("article-header", False), ("site-header", True), ("share-price", False), ("share-buttons", True), ("comment-list", True), ("nav_links main", True),
    ("post-comments", True), ("ad-300x250", True), ("adage", False), ("story", False), ("content", False), ("", False), ("sidebar-left", True)])
def test_names_of_boilerplate(names, dropped):
    assert names_boilerplate(names) == dropped
