import time

import pytest

from tradeloom.llm import page_text as P

LONG = "This is a longer paragraph, with commas, that tells the story of the page in full sentences. "


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain words", "plain words"), ("<p>a &amp; b&nbsp;c</p>", "a & b c"),
    ("<title>t</title><body><nav><a href=x>Menu</a></nav><article><h1>Head</h1><p>one<p>t<b>w</b>o<br>three</article><footer>f</footer>", "Head one two three"),
    (f"<div class='sidebar'>{LONG * 9}</div><div id=main><p>{LONG}</p><p>{LONG}</p></div><div class='comments'><p>{LONG * 5}</p></div>", (LONG * 2).strip()),
    (f"<header>Site</header><div><p>{LONG}</p><script>if (a<b) x('</p>')</script><style>p{{}}</style><form><p>{LONG}</p></form></div>", LONG.strip()),
    ("<article><div class=ad>buy</div><ul><li>a<li>b</ul><table><tr><td>1<td>2</table></article>", "a b 1 2"),
    (f"<div><section><h2>1</h2><p>{LONG}</p><p>{LONG}</p></section><section><h2>2</h2><p>Short.</p></section></div>", f"1 {LONG}{LONG}2 Short."),
    ("<article><p>unclosed <b>tags <i>everywhere", "unclosed tags everywhere"), ("a < b and c > d", "a < b and c > d"),
    ("<article>x<!-- never closed", "x"), ("<p>one</p><script>never closed", "one"),
])
def test_main_text(page, text):
    assert P.main_text(page) == text


@pytest.mark.parametrize("attributes, text", [
    ("style='overflow:hidden'", "in out"), ("data-x=\"a hidden class='ad'\"", "in out"), ("href=/hidden/ad", "in out"), ("data-hidden", "in out"),
    ("hidden", "out"), ("HIDDEN", "out"), ("style=x hidden=''", "out"), ("title='>' aria-hidden = true", "out"), ("hidden=until-found", "in out"),
])
def test_only_attribute_names_hide(attributes, text):
    assert P.main_text(f"<article><div {attributes}>in</div> out</article>") == text


@pytest.mark.parametrize("page, text", [
    (f"<div class='layout has-sidebar'><article><p>{LONG}</p></article></div>", LONG),
    (f"<div><div class='elementor-widget-text-editor'><p>{LONG}</p></div><div class='elementor-widget-text-editor'><p>{LONG}</p></div></div>", LONG * 2),
    (f"<div class=widget><article><p>{LONG}</p></article></div><div><p>Outside.</p></div>", LONG),
    (f"<p>{LONG * 3}</p><div class=sidebar><main><p>{LONG}</p></main></div>", LONG),
    (f"<h1>Head</h1><div id=sidebar><p>{LONG * 4}</p><div class=comments><p>{LONG * 9}</p></div></div>", "Head " + LONG * 4),
    (f"<div class=widget><p>{LONG * 2}</p></div><div class=widget><p>{LONG * 2}</p></div>", LONG * 4),
    # Comments stay out, also as articles and if longer than the text.
    (f"<article><p>{LONG}</p></article><ol class='comment-list'><li class=comment><article><p>{LONG * 4}</p></article></ol>", LONG),
    (f"<div><p>{LONG * 2}</p></div><div id='site-comments'><article><p>{LONG}</p></article></div>", LONG * 2),
])
def test_marked_elements_keep_the_content(page, text):
    assert P.main_text(page) == text.strip()


def test_links_lose_to_text():
    links = "".join(f"<li><a href=/{i}>A linked headline, number {i}</a></li>" for i in range(50))
    assert P.main_text(f"<div><ul>{links}</ul></div><div><p>{LONG}</p><p>{LONG}</p></div>") == (LONG * 2).strip()


def test_deep_and_long_pages():
    assert P.main_text("<div>" * 5000 + "deep") == "deep"
    assert len(P.main_text("<p>" + "word " * 200_000)) == 999_999
    assert P.main_text("<" * 20_000 + "a") == "<" * 20_000 + "a"


@pytest.mark.parametrize("name", [
    "user-comments", "post-comments", "article-comments", "blog-comments", "fb-comments", "comment-body", "comment-respond", "google-ads", "related-articles"])
def test_comments_and_adverts_inside_an_article(name):
    assert P.main_text(f"<article><p>{LONG}</p><div class='x {name}'><p>{LONG}</p></div></article>") == LONG.strip()


@pytest.mark.parametrize("page", [
    "<a " * 350_000, "<a " * 350_000 + ">", "<a \"" * 250_000, "<a '\"" * 200_000 + ">", "<!x" * 350_000, "<script></script" * 65_000, "<b>" * 90_000 + "<p>short</p>" * 60_000,
    "<b>" * 90_000 + "</i>" * 180_000, "<li>" * 250_000, "<div class=ad>" * 70_000, "<ul><li>" * 120_000, "<p>a, b" * 150_000, "&amp" * 250_000])
def test_a_megabyte_of_anything_takes_seconds(page):
    start = time.process_time()
    P.main_text(page)
    assert time.process_time() - start < 8  # on a slow machine; most take less than one


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é 🙂</p>", 5), (2, None, None, 5), (1, "u", "<p>é 🙂</p>", 5), (None, "v", "", 5)],
                                  "page_id long, url string, html string, n_chars int")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in P.extract(pages).collect()) == [(0, "", 0), (1, "é 🙂", 3), (1, "é 🙂", 3), (2, "", 0)]
    assert P.extract(pages.where("false")).count() == 0
