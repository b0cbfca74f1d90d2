"""The main text of web pages, found by the distribution of text over lines.

Markup is stripped and every block element's text becomes a line. Text lengths
are summed over sliding windows of lines. Where the sums surge the article
begins, where they dive it ends. The dense lines found so point out the smallest
page section that holds nearly all of them; the article is that section's text with
its short lines. In a page without sections it is the text between the first surge and
the last dive.

Parts that are never an article, such as menus, adverts, forms and reader
comments, are known by their element names or by the words of their class, id
and role, and are left out before anything is summed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import PAGES, read_columns

#: Lines in a window.
WINDOW = 3

#: Characters in a window from which text counts as dense; in pages with less, half of the fullest window.
DENSE = 80

#: Share of the dense text that the article's section holds.
HELD = 0.8

#: Elements whose content is raw text and no part of the page's text.
_RAW = "script|style|noscript|template|textarea|title|svg|iframe|select"

#: What stands between a tag's name and its end. A tag with an odd quote ends at the next bracket.
_REST = r"""(?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*)"""

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b{_REST}>.*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>{_REST})>|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)

#: Elements that begin and end a line.
_LINES = frozenset("address blockquote caption center dd details dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li option p pre summary tbody tfoot th thead tr".split())

#: Elements that can hold an article.
_HOLDERS = frozenset("article body div html main section td".split())

#: Elements that hold parts of a page.
_SECTIONS = _HOLDERS | frozenset("aside button dialog dl fieldset footer form header menu nav ol table ul".split())

#: Sections that are never part of an article.
_ASIDES = frozenset("aside button dialog footer form menu nav".split())

#: Words of class, id and role that mark such sections.
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies dialog discussion disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that turn the meaning of the others: "has-sidebar" is no sidebar, "post-header" is no page header.
_WITH = frozenset("has no show with without".split())
_OF_ARTICLES = frozenset("article content entry post story".split())

_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


def _is_aside(name: str, rest: str, in_article: bool) -> bool:
    """Whether a section is no part of an article."""
    if name in _ASIDES or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main") or not rest:
        return False
    for mark in (mark for found in _MARKS.findall(rest) for mark in "".join(found).lower().split()):
        words = set(_WORD.findall(mark))
        header = "header" in words and not in_article and not words & _OF_ARTICLES
        if (header or words & _ASIDE_WORDS) and not words & _WITH:
            return True
    return bool(_HIDDEN.search(rest))


@dataclass
class Section:
    """A part of a page: where it lies and what it is."""

    parent: int
    name: str
    left_out: bool = False
    in_article: bool = False
    titled: bool = False


def page_lines(html: str) -> tuple[list[tuple[str, int]], list[Section]]:
    """The lines of a page, each with the number of its section, and the sections in page order.

    Lines of sections that are no part of an article are left out. A section
    without an end tag ends with the section around it.
    """
    lines: list[tuple[str, int]] = []
    sections = [Section(-1, "html")]
    opened, names = [0], Counter()
    pieces: list[str] = []

    def end_line() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text and not sections[opened[-1]].left_out:
            lines.append((text, opened[-1]))

    def close() -> str:
        name = sections[opened.pop()].name
        names[name] -= 1
        return name

    place = 0
    for token in _TOKEN.finditer(html):
        pieces.append(html[place : token.start()])
        place = token.end()
        name = (token["name"] or "").lower()
        if name in _SECTIONS:
            end_line()
            if not token["end"]:
                while name in ("article", "main") and sections[opened[-1]].name in ("footer", "header", "menu", "nav", "ol", "ul"):
                    close()  # these lack their end tags
                around = sections[opened[-1]]
                aside = around.left_out or _is_aside(name, token["rest"], around.in_article)
                sections.append(Section(opened[-1], name, aside, around.in_article or name == "article"))
                opened.append(len(sections) - 1)
                names[name] += 1
            elif names[name]:
                while close() != name:
                    pass
        elif name in _LINES:
            end_line()
            sections[opened[-1]].titled |= name == "h1"
        elif name == "br":
            pieces.append(" ")
    pieces.append(html[place:])
    end_line()
    return lines, sections


def _article_section(sections: list[Section], held: list[int]) -> int:
    """The number of the section that is the article, given the dense text directly in each section.

    The smallest section with nearly all dense text may be only a part of the
    article. The article or main element around it counts, else the nearest section
    with a headline.
    """
    held, titled, total = list(held), [section.titled for section in sections], sum(held)
    for number in range(len(sections) - 1, 0, -1):  # inner sections come after outer ones
        held[sections[number].parent] += held[number]
        titled[sections[number].parent] |= titled[number]
    found = max(number for number, text in enumerate(held) if text >= HELD * total and sections[number].name in _HOLDERS)
    around = [found]
    while sections[around[-1]].parent > 0:
        around.append(sections[around[-1]].parent)
    for wanted in ("article", "main"):
        for number in around:
            if sections[number].name == wanted:
                return number
    return next((number for number in around if titled[number] and sections[number].name not in ("html", "body")), found)


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block of text; empty for NULL and for pages without text."""
    lines, sections = page_lines(html or "")
    if not lines:
        return ""
    lengths = [len(text) for text, _ in lines]
    sums = [sum(lengths[i : i + WINDOW]) for i in range(max(1, len(lines) - WINDOW + 1))]
    least = min(DENSE, max(sums) / 2)
    surges = [i for i, total in enumerate(sums) if total >= least]

    held = [0] * len(sections)
    for line in {line for i in surges for line in range(i, min(i + WINDOW, len(lines)))}:
        held[lines[line][1]] += lengths[line]
    article = _article_section(sections, held)
    if sections[article].name in ("html", "body"):
        return "\n".join(text for text, _ in lines[surges[0] : surges[-1] + WINDOW])
    inside = [number == article for number in range(len(sections))]
    for number in range(article + 1, len(sections)):
        inside[number] = inside[sections[number].parent]
    return "\n".join(text for text, number in lines if inside[number])


def extract_text(html: Column) -> Column:
    """:func:`main_text` of each page."""

    @F.arrow_udf("string")
    def main_texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    # Nondeterministic functions are evaluated once, not again for each column made from them.
    return main_texts.asNondeterministic()(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    ``text`` is the page's main text, empty for NULL and empty pages;
    ``n_chars`` counts its code points. Repeated rows each give a result.
    """
    found = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`extract_pages` of the ``pages`` table."""
    return extract_pages(read_columns(spark, source_dir, PAGES, "page_id", "url", "html"))
