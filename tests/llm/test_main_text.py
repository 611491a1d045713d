"""Article extraction on small invented pages with known articles."""

import time

import pytest

from ordertrail.llm.main_text import article_text, extract_main_text

PARAGRAPHS = ["First, a paragraph with some words, commas, and enough length to count as text.", "A &amp; B\n  in <b>bold</b> and <a href='/x'>a link</a>."]
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var a="</p>";</script></head>
<body><header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, many of them, for all kinds of reasons, and so on, and so on.</p></div>
<div id="wrap"><div class="post"><h1>Title</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</p><ul><li>one<li>two</ul>
<form><p>Your mail</p><input></form></div><aside><p>Side, bar, with, very, many, commas, here, to, score.</p></aside></div>
<div class="comments"><p>I, as a reader, think, that, this, is, a, comment, with, commas.</p></div>
<footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert article_text(PAGE) == "\n\n".join(["Title", PARAGRAPHS[0], "A & B in bold and a link.", "one", "two"])


def test_nested_and_split_articles_stay_whole():
    long = "".join(f"<p>{'word ' * 75}a, b, c, {i}.</p>" for i in range(5))
    kept = lambda page: [t if len(t) < 99 else "long" for t in article_text(page).split("\n\n")]
    assert kept(f"<article><h1>Title</h1><p>Lead.</p><div><div>{long}</div></div></article>") == ["Title", "Lead.", *["long"] * 5]
    assert kept(f"<main><h1>Title</h1><p>Lead.</p><article>{long}</article></main>") == ["Title", "Lead.", *["long"] * 5]
    assert kept(f"<div><h1>Site</h1></div><article><h2>Title</h2>{long}</article>") == ["Title", *["long"] * 5]
    # Without an article element: short sections stay, links and marked surroundings do not.
    page = (f"<body><div><a href='/'>Home</a> <a href='/b'>More</a></div><div><h1>Title</h1><section>{long}</section>"
            "<section><p>Short end.</p></section><div class='related'><p>Other pages</p></div></div><div>Imprint</div></body>")
    assert kept(page) == ["Title", *["long"] * 5, "Short end."]
    assert kept(page.replace("<h1>Title</h1>", "").replace("<section>", "<section><h2>Part</h2>")) == [
        "Part", *["long"] * 5, "Part", "Short end."]


@pytest.mark.parametrize("wrapper", [
    '<div class="content-sidebar-wrap">', '<div class="widget Blog">', '<form id="aspnetForm">', '<div class="has-sidebar">',
    '<div class="article-share-wrap">', '<form id="aspnetForm"><div class="has-sidebar widget">'])
@pytest.mark.parametrize("article", ["article", "div"])
def test_wrappers_named_like_surroundings_keep_the_article(wrapper, article):
    paragraphs = [f"Paragraph {i} of the article, with some words, and more of them, to read." for i in range(5)]
    inner = f"<{article}><h1>Title</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}</{article}>"
    around = ("<div class='sidebar'><p>Side, bar, with, many, commas, here, to, score, and some more words.</p></div>"
              "<div id='comments'><article class='comment-body'><p>I, as a reader, think, that, this, is, fine.</p></article></div>")
    page = f"<html><body><header><h1>Site</h1></header>{wrapper}{inner}{around}</div></form><footer>Imprint</footer></body></html>"
    assert article_text(page) == "\n\n".join(["Title", *paragraphs])


def test_time_grows_with_the_page_only():
    text = "<p>Some text, with commas, to read.</p>"
    for piece in ("<div>", "<div></p>", '<div class="x>', "<a href='", "<", "<div><p>x", "</div>", "<!-", '<a "'):
        start = time.process_time()
        article_text(text + piece * 100_000)
        assert time.process_time() - start < 30, piece


def test_broken_and_odd_pages():
    assert article_text(None) == article_text("") == article_text("<nav><a href='/'>x</a></nav>") == ""
    assert article_text("plain text, no markup") == "plain text, no markup"
    assert article_text("<article><p><b>open<br><p>next</article><footer>f &am") == "open\n\nnext"
    assert article_text("<p>a<!-- <p>hidden</p> -->b</p>") == "ab"
    assert article_text("<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert article_text("<p>cut off <scr") == "cut off <scr"


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, None)], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got[1].startswith("Title") and got[2] == ""
    assert extract_main_text(pages.limit(0)).count() == 0
