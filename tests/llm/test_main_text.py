import random
from collections import Counter

import pytest

from thermocline.llm.main_text import best_run, extract_main_text, main_text, token_counts, token_weights

BODY = "<h1>A title</h1><p>First words of it &amp; more\n of&nbsp;it.</p><p>Second <b>bold<br>words</b> and &lt;tags&gt; follow here.<p>Third one, not closed"
TEXT = "A title\nFirst words of it & more of it.\nSecond bold words and <tags> follow here.\nThird one, not closed"
MENU = "<nav><ul><li><a href='/a'>Menu</a></li><li><a href='/b'>entry</a></li></ul></nav>"
FRAME = ("<!DOCTYPE html><head><title>Title</title><style>p{{}}</style><script>var t='</p><p>code';</script></head><body>" + MENU
         + "<div class='ad banner'>Buy many things here now</div>{}<footer>&copy; all the rights of somebody</footer>")
LABELLED = FRAME.format(f"<article>{BODY}</article>")
INSIDE = "<aside>Read this too, please do</aside><div id='comments'><article>I think otherwise</article></div><form>Your mail</form><!-- <p>x -->"


def weights():
    return token_weights(token_counts(LABELLED))


def test_article_without_its_surroundings():
    assert main_text(LABELLED, weights()) == TEXT
    assert main_text(FRAME.format(f"<article>{BODY}{INSIDE}</article>"), weights()) == TEXT
    assert main_text(FRAME.format(f"<main>{INSIDE}<p>{'early ' * 3}</p>{INSIDE}{BODY}</main>"), weights()) == "early early early\n" + TEXT


def test_pages_without_a_label_use_learnt_scores():
    assert main_text(FRAME.format(f"<div><div>{BODY}</div></div>"), weights()) == TEXT


def test_names_around_an_article_do_not_hide_it():
    for opening, closing in [
        ("<article class='post has-sidebar'>", "</article>"), ("<article class='post tag-social'>", "</article>"),
        ("<div class='content-sidebar-wrap'><main>", "</main></div>"), ("<div class='sidebar'><main>", "</main></div>"),
        ("<form id='page'><article class='widget'>", "</article></form>"), ("<div class='post has-sidebar'>", "</div>"),
    ]:
        assert main_text(FRAME.format(opening + BODY + closing), weights()) == TEXT, opening


def test_learnt_scores_choose_the_text_and_not_the_article_element():
    learnt = token_weights(Counter({key: 50 * n for key, n in token_counts(LABELLED).items()}))
    cards = "<article><a href='/c'>Another story</a></article>" * 3
    assert main_text(FRAME.format(f"<div>{BODY}</div><div>{cards}</div>"), learnt) == TEXT
    assert main_text(FRAME.format(f"<div>{cards}</div><div>{BODY}</div>"), learnt) == TEXT
    assert token_counts(FRAME.format(f"<div>{BODY}</div><div>{cards}</div>")) == Counter()


@pytest.mark.parametrize("piece,text", [
    ("<video-js></video-js>", ""), ("<svg-icon name='x'></svg-icon>", ""), ("<svg viewBox='0'/>", ""), ("<video src='x'><p>no</p></video>", ""),
    ("<section id='discussion'><p>We talk about it</p></section>", "We talk about it\n"),
    ("<section id='related'><p>Others did so before</p></section>", "Others did so before\n"),
    ("<section id='related'><a href='/x'>Another story to read</a></section>", ""),
    ("<div class='byline'>By Somebody</div>", "By Somebody\n"),
    ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds</p>", "So a=2 holds\n"),
])
def test_nothing_inside_an_article_is_lost(piece, text):
    assert main_text(FRAME.format(f"<article><h1>A title</h1>{piece}{BODY[16:]}</article>"), weights()) == "A title\n" + text + TEXT[8:]


def test_best_run_equals_trying_all():
    rng = random.Random(6)
    for _ in range(500):
        amounts = [rng.choice([-3, -1, -0.5, 0, 1, 2]) for _ in range(rng.randint(0, 14))]
        start, stop = best_run(amounts)
        assert sum(amounts[start:stop]) == max((sum(amounts[a:b]) for a in range(len(amounts)) for b in range(a, len(amounts) + 1)), default=0)


def test_odd_pages():
    w = weights()
    assert [main_text(p, w) for p in ("", "<", "<p>", "plain text", "<script>never closed", "<p>a < b</p>")] == ["", "<", "", "plain text", "", "a < b"]
    assert main_text("<article><p>cut off he", w) == "cut off he"
    long = "<article>" + "<p>word and word</p>" * 20_000
    assert main_text(long, {}).count("\n") == 19_999


def test_table_with_nulls_and_repeated_rows(spark):
    rows = [(1, "u", LABELLED), (1, "u", LABELLED), (2, None, None), (3, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted((r.page_id, r.text) for r in extract_main_text(pages).collect()) == [(1, TEXT), (1, TEXT), (2, ""), (3, "")]
    assert extract_main_text(pages.where("false")).collect() == []
