"""Main texts of small made-up pages against the text that a reader would mark."""

from __future__ import annotations

import pytest

from critgrid.llm.page_text import extract_pages, main_text

LONG = "The harvest came late this year, and the mill by the river stood still until the first frost of November."
MORE = "Nobody in the village could remember an autumn like it, though the oldest of them had seen eighty."

PAGES = {
    "article element with short lines": (f"<nav><a>Home</a></nav><article><h1>Mill</h1><p>{LONG}<p>Yes.<p>No.<p>So.<p>{MORE}</p><p>End.</article><footer>&copy; us, {LONG}</footer>", f"Mill\n{LONG}\nYes.\nNo.\nSo.\n{MORE}\nEnd."),
    "no article element": (f"<div class='site-header'>{LONG}</div><div id=wrap><h1>Mill</h1><div class=text><p>{LONG}</p><p>{MORE}</p></div></div><div class='sidebar left'>{MORE}</div>", f"Mill\n{LONG}\n{MORE}"),
    "no sections": (f"<body><p>Home<p>News<p>About<p>Shop<p>{LONG}<p>{MORE}<p>Help<p>Terms<p>Jobs<p>Map</body>", f"About\nShop\n{LONG}\n{MORE}\nHelp\nTerms"),
    "asides inside the article": (f"<article><p>{LONG}</p><div class='ad'>{MORE}</div><form>Mail <input></form><ul class=menu><li>x</ul><p>{MORE}</p><section id='comments'><p>{LONG} Great!</p></section></article>", f"{LONG}\n{MORE}"),
    "class names that only mention a sidebar": (f"<div class='page has-sidebar'><p>{LONG}</p></div>", LONG),
    "references, blanks and inline markup": ("<main>a&amp;b &lt;i&gt;\n\t <b>c</b>d&nbsp; e<br>f</main>", "a&b <i> cd e f"),
    "scripts, comments and brackets in quotes": ("<script>var a='<p>x</p>';</script><style>p{}</style><!-- <p>y</p> --><p title='a>b'>z</p>", "z"),
    "missing end tags": (f"<nav><ul><li>Home<article><p>{LONG}", LONG),
    "odd quote": (f"<article><p class=\"x>{LONG}</p></article>", LONG),
    "plain text": ("just words", "just words"),
    "menu only": ("<nav>Home</nav>", ""),
    "no text": ("<p></p>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, want = PAGES[name]
    assert main_text(html) == want


def test_rows_of_any_kind(spark):
    long = "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>"
    nested = "<div>" * 5000 + LONG + "</div></nav>" * 5000
    rows = [(1, "u", f"<p>{LONG}", 5), (1, "u", f"<p>{LONG}", 5), (2, None, None, 5), (3, "u", "", 5), (None, "u", "x", 5), (4, "u", long, 5), (5, "u", nested, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = extract_pages(pages).collect()
    texts = [LONG, LONG, "", "", "x", "\n".join([LONG] * 20_000), LONG]
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in got] == [(row[0], row[1], text, len(text)) for row, text in zip(rows, texts)]
    assert extract_pages(pages.limit(0)).collect() == []
