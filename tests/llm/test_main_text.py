"""Main texts of made-up pages with all kinds of furniture around and within the article."""

import time

import pytest

from shardlearn.llm.main_text import extract_main_text, learn_tag_scores, main_text, tag_scores

PRIOR = tag_scores({})
STORY = ["Rain in the hills", "It has rained for three days, and the river is rising & falling.", "The end."]
BODY = ("<h1>Rain in\n the <i>hill</i>s</h1><p>It has rained for three&nbsp;days,<br>and the <a href='/r'>river</a> is rising "
        "&amp; falling.<p>The end.</p>")
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Part {i}</a></li>" for i in range(30)) + "</ul>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>Rain</title><style>p {{}}</style></head><body><nav>{MENU}</nav><article>{BODY}</article>"
    f"<footer>All rights reserved by the makers of this page</footer></body></html>",
    f"<header><h1>The Daily Page</h1><p>News from all the hills</p></header><div id=content>{BODY}</div>"
    f"<div class='site-sidebar'>{MENU}<p>Most read this week in all our papers</p></div>",
    f"<main><article><header>{BODY[:BODY.index('<p>')]}</header>{BODY[BODY.index('<p>'):]}</article>"
    f"<section class=comments><p>{'I had more rain than you. ' * 50}</p></section></main>",
    f"<div class='cookie-consent'>{'We value your privacy. ' * 40}</div><div>{BODY}</div><form><p>Your name<input name=q></form>",
    BODY.replace("<p>The", f"<div class='ad-slot'>{'Buy an umbrella now! ' * 60}</div><p>The"),
    BODY.replace("<p>The", "<form action=/join><p>Get our letter</p></form><aside>More rain</aside><p>The"),
    f"<DIV><ARTICLE>{BODY}</ARTICLE></DIV><script>var t = '</p><p>not a text</p>';</script><!-- <p>nor this</p> -->",
    f"{MENU}<div data-x='a > b' title=\"<p>no</p>\">{BODY}",
    f"<article>{BODY}</article></div></div><footer>Unfinished <a hre",
])
def test_articles_come_out_whole(page):
    assert main_text(page, PRIOR).split("\n\n") == STORY


def test_pages_without_main_text():
    for page in (None, "", " \n", "<p></p>", "<nav>Home</nav>", "<!-- never closed", "<script>x", "<a href='"):
        assert main_text(page, PRIOR) == ""
    assert main_text("only words, 1 < 2", PRIOR) == "only words, 1 < 2"


def test_long_and_broken_pages_take_linear_time():
    start = time.time()
    for part in ("<a ", "<a b=\"", "<a b='", "<!--", "</", "<script>", "<p>x", "<div class=", "&amp", "</p>"):
        main_text(part * 100_000, PRIOR)
    assert time.time() - start < 30
    words = "word " * 400_000
    assert main_text(f"<p>{words}</p>", PRIOR) == words.strip()


SCHEMA = "page_id long, url string, html string, text string, n_chars string, cue string"


def test_scores_are_learned_from_labelled_pages(spark):
    page = (f"<div class=zebra>{'Stripes of the day. ' * 9}</div><article class=yak><div class=xerus>{BODY}</div></article>")
    rows = [(i, "u", f"{page}<!-- {i} -->", "t", "9", "c") for i in range(20)]
    table = spark.createDataFrame(rows, SCHEMA)
    scores = learn_tag_scores(table)
    assert scores["zebra"] < -1.5 < scores["xerus"] < 0
    unmarked = page.replace("article", "div")
    assert main_text(unmarked, PRIOR) != "\n\n".join(STORY) == main_text(unmarked, scores)
    assert learn_tag_scores(table.union(table)) == scores  # copies of a page count once


def test_every_page_has_a_row(spark):
    rows = [(1, "a", BODY, "t", "9", "c"), (1, "a", BODY, "t", "9", "c"), (None, None, None, None, None, None), (3, "b", "", "", "", "")]
    found = extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    story = "\n\n".join(STORY)
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, "a", story, len(story)), (1, "a", story, len(story)), (None, None, "", 0), (3, "b", "", 0)], key=str)
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
