"""Main texts of pages made up for the test, with and without telling markup."""

from __future__ import annotations

import pytest

from coldvault.llm.main_text import extract, main_text

LONG = "The river rose all night and by morning the lower fields lay under water, so the market was held on the hill. "
BODY = [LONG * 2 + "End one.", "Short.", LONG * 3 + "End two."]


def paragraphs(texts=BODY):
    return "".join(f"<p>{t}</p>" for t in texts)


def text(texts=BODY):
    return "\n".join(" ".join(t.split()) for t in texts)


MENU = "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8)) + "</ul>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title></head><body><nav>{MENU}</nav><article>{paragraphs()}</article><footer>Owner</footer></body></html>",
    f'<body class="with-sidebar">{MENU}<div id="page">{paragraphs()}</div><div class="sidebar"><p>{LONG}</p></div></body>',
    f'<div class="cookie-notice">{LONG}</div><main>{paragraphs()}<section id="comments"><article>{LONG * 9}</article></section></main>',
    f'<div>{MENU}</div><div>{paragraphs()}</div><div>{MENU}</div><div>© 2026 Owner. All rights reserved.</div>',
    f'<form><p>{LONG}</p></form><div class="ad">{LONG}</div><article>{paragraphs(BODY[:1])}<aside>{LONG}</aside>{paragraphs(BODY[1:])}</article>',
    f'<script>var t = "</p><p>{LONG}";</script><style>p {{}}</style><article>{paragraphs()}</article><p hidden>{LONG}</p>',
])
def test_only_the_article_is_kept(page):
    assert main_text(page) == text()


def test_blocks_references_and_white_space():
    page = (
        "<article><h1>Caf&eacute; &amp;amp; bar</h1><p>one\n\t two<br>three&nbsp;four <b>fi</b>ve<p>six &lt;b&gt; a < b"
        "<!-- > gone --><ul><li>a</li><li title='x > y'>b</ul></article>")
    assert main_text(page) == "Café &amp; bar\none two three four five\nsix <b> a < b\na\nb"


def test_a_short_marked_article_outweighs_a_longer_advert():
    assert main_text(f'<div class="ad">{LONG}</div><article><h1>Be.</h1><p>Be.<p><b></article>') == "Be.\nBe."


@pytest.mark.parametrize("page", [None, "", "   ", "<p></p>", "<script>x", "<!-- open", "<nav>only a menu</nav>", "<div class='a"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_every_row_is_read_whole_and_kept(spark):
    large = 2**53 + 1
    tall = "<article>" + "<p>é 🎁 word</p>" * 60_000 + "</article>"
    rows = [(large, "u", tall, "clash"), (None, None, None, "clash"), (7, "u", "<p>x", "a"), (7, "u", "<p>x", "a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract(pages).collect()), key=lambda r: r[0] or 0)
    assert got[0] == (None, None, "", 0) and got[1] == got[2] == (7, "u", "x", 1)
    assert got[3][0] == large and got[3][2] == "\n".join(["é 🎁 word"] * 60_000) and got[3][3] == 60_000 * 9 - 1
    assert extract(pages.limit(0)).collect() == []
