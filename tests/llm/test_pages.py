from __future__ import annotations

import html as markup
import re
import time

import pytest

from rareline.llm.pages import blocks, extract_text, main_text, page_texts, standing, style_tree

PAGE = """<!DOCTYPE html><html><head><title>no</title><script>var t="</p><p>no";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href=x>one</a><li><a href=y>two</a></ul></nav>
<div class="ad">buy</div><article><header><h1>A &amp; B</h1></header><p>First <b>bold<br>line</b>
 here.<p>Second&nbsp;one.<!-- <p>no</p> --><ul><li>x<li>y</ul><section id="comments"><p>me too</p></section></article>
<footer>&copy; us</footer></body></html>"""


def _text(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in extract_text(pages).collect()}


def test_an_article_is_left_of_a_page(spark):
    rows = [(1, "http://a.b/c", PAGE, "clash"), (2, None, None, None), (3, "", "", None), (4, "x", "plain <b text", None)]
    found = _text(spark, rows)
    assert found == {1: "A & B\n\nFirst bold line here.\n\nSecond one.\n\nx\n\ny", 2: "", 3: "", 4: "plain <b text"}


def test_repeated_branches_of_a_host_are_cut(spark):
    page = "<body><div class=top>Welcome to our site</div><div class=story><p>Story {} is new.</p></div></body>"
    rows = [(i, "http://h.org/x", page.format(i), None) for i in range(20)] + [(99, "http://other.org", page.format(0), None)]
    found = _text(spark, rows)
    assert found[7] == "Story 7 is new."
    assert found[99] == "Welcome to our site\n\nStory 0 is new."
    tree = style_tree(spark.createDataFrame([("h", r[2]) for r in rows], "host string, html string"))
    importance = {r.path: r.importance for r in tree.collect()}
    assert importance["body/div.top"] == 0 and importance["body/div.story/p"] > 0.9


def test_paths_and_their_standing():
    found = [(path, text) for path, text, _ in blocks("<div id='a b'><p>x<p>y</div>z<table><tr><td>1<td>2<tr><td>3</table>")]
    assert found[:3] == [("div.a.b/p", "x"), ("div.a.b/p", "y"), ("", "z")]
    assert [p for p, _ in found[3:]] == ["table/tr/td"] * 3
    assert standing("body/article/header/h1") == "main"
    assert standing("body/header/h1") == standing("body/article/div.comment-list/p") == "aside"


def test_a_head_without_an_end_tag_hides_nothing():
    page = "<html><head><meta charset=utf-8><title>x</title><link rel=a><style>p{}</style><body><p>Text"
    assert list(blocks(page)) == [("html/body/p", "Text", 0)]
    assert list(blocks(page.replace("<body>", "</head><body>"))) == [("html/body/p", "Text", 0)]


@pytest.mark.parametrize(
    "part",
    ['<a b="x ', "<div>x", "<div>x</p>", "<a ", '<div "', "<script ", "</x ", "<!-- ", "<a'b\" >", '<div class="a>x', "<a<a", "<p class="],
)
def test_a_page_of_unclosed_markup_is_read_in_one_pass(part):
    began = time.monotonic()
    for end in ("", "\">'>"):
        main_text(part * (1_000_000 // len(part)) + end, set())
    assert time.monotonic() - began < 20


def test_what_starts_nothing_complete_is_text():
    assert list(blocks("1 < 2 <b and <!-- no")) == [("", "1 < 2 <b and", 0)]
    # A closing tag ends at the next >, an opening one needs its quotes closed.
    assert list(blocks("<p title='a>b'>x</p \"y>z<p q='>w")) == [("p", "xz<p q='>w", 0)]


def test_an_empty_table_gives_no_rows(spark):
    assert _text(spark, []) == {}


def test_marked_wrappers_do_not_hide_a_page(spark):
    story = "<p>A story that fills the page.</p><p>And goes on for a while.</p>"
    pages = [
        f"<body class='single has-sidebar'><div>{story}</div><div class=sidebar>more</div></body>",
        f"<div class='elementor-widget'><article>{story}</article></div><p>x</p><footer>us</footer>",
        f"<form id=f><nav>one two</nav><div>{story}</div><div class=footer>us</div></form>",
        f"<article><div class='entry-header'><h1>Title</h1></div>{story}</article>",
        f"<article><p>Short.</p></article><div class=sidebar><p>{'Other stories. ' * 9}</p></div>",
    ]
    found = _text(spark, [(i, f"http://h{i}.org", page, None) for i, page in enumerate(pages)])
    text = "A story that fills the page.\n\nAnd goes on for a while."
    assert found == {0: text, 1: text, 2: text, 3: f"Title\n\n{text}", 4: "Short."}


def test_blocks_that_a_host_repeats_are_cut_inside_articles_too(spark):
    page = "<main><div class=box>Get our letter</div><p>Story {} is new.</p><p>Read on tomorrow.</p></main>"
    rows = [(i, "http://h.org/x", page.format(i), None) for i in range(20)]
    rows += [(100 + i, "http://copies.org", page.format(0), None) for i in range(20)]
    rows += [(200 + i, "http://plain.org", page.format(i).replace("main>", "div>"), None) for i in range(20)]
    found = _text(spark, rows)
    assert found[7] == found[207] == "Story 7 is new."
    assert found[107] == "Get our letter\n\nStory 0 is new.\n\nRead on tomorrow."


def test_the_larger_branch_of_a_page_is_its_text(spark):
    story = "A story that fills the page and goes on for a while. " * 5
    pages = [
        f"<div><h1>Title</h1><p>{story}</p></div><article class=card><p>Teaser</p></article><article class=card>Two</article>",
        f"<h1>Title</h1><div>By us</div><article><p>{story}</p></article><div>Bye</div>",
        f"<div><p>{story}</p></div><article><p>{story}</p></article>",
    ]
    found = _text(spark, [(i, f"http://h{i}.org", page, None) for i, page in enumerate(pages)])
    story = story.strip()
    assert found == {0: f"Title\n\n{story}", 1: f"Title\n\n{story}", 2: f"{story}\n\n{story}"}


def test_whole_table_keeps_exactly_the_articles(spark, sf01):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    for r in page_texts(spark, sf01).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.DOTALL)[1]
        article = re.sub(r"</?b>", "", article.replace("<br>", " "))
        parts = [" ".join(markup.unescape(x).split()) for x in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(x for x in parts if x)
        assert r.n_chars == len(r.text)
