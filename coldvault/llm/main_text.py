"""The main text of web pages, by the distribution of text over line blocks.

A page is stripped of its markup and cut into lines, one per block element.  Each
line weighs as much as it has characters outside links; lines in menus, headers,
footers, side bars, notices, adverts, forms and comments weigh nothing.  The weights
are summed over sliding windows of lines.  Where the sum surges a text begins, where
it dives to nothing the text ends, and the lines between are kept.

Element names and class names are hints only: a page marked up without them is
judged by its weights alone.
"""

from __future__ import annotations

import html as entities
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.llm.tables import read_table, small_batches

# Lines in a window, the sum at which a text begins, and the share of the longest
# text that another one on an unmarked page needs.
WINDOW = 3
SURGE = 80
SHARE = 0.2
# Characters that a page may have beside a short article that it marks as such.
UNMARKED = 250

TAG = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z))""",
    re.DOTALL,
)
HINT = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no markup; their text is never shown as text.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
# Elements that never belong to the main text.
ASIDE = {"nav", "aside", "footer", "form", "select", "button", "noscript", "template", "svg", "dialog", "menu", "head", "object", "canvas", "audio", "video"}
# Elements that can hold blocks, so that their end tags matter.
HOLDS = ASIDE | {"header", "main", "article", "section", "div", "ul", "ol", "dl", "table", "details", "fieldset"}
BLOCKS = HOLDS | {
    "html", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "thead", "tbody",
    "tfoot", "pre", "blockquote", "figure", "figcaption", "address", "hr", "summary", "hgroup", "legend", "option",
}
# Words in class names, ids and roles of what surrounds a main text.
SURROUNDING = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "sidebar", "aside",
    "complementary", "footer", "contentinfo", "cookie", "cookies", "consent", "gdpr", "notice", "notices",
    "notification", "alert", "popup", "modal", "dialog", "newsletter", "subscribe", "subscription", "signup", "login", "share",
    "sharing", "social", "related", "recommended", "recommendations", "trending", "search", "copyright", "disclaimer",
}
HEADS = {"header", "masthead"}
READERS = {"comment", "comments", "commentlist", "disqus", "respond", "replies", "reply"}
OWNER = re.compile(r"(?:©|\(c\)|copyright\b).{0,200}\Z", re.IGNORECASE | re.DOTALL)


class _Page:
    """The lines of one page with what surrounds each of them."""

    def __init__(self, source: str):
        self.lines: list[tuple[str, int, tuple]] = []
        self.open: list[tuple[str, int]] = []  # elements that can hold blocks, and the kind of each
        self.kinds: list[str] = []
        self.holds_article: set[int] = set()
        self.text: list[str] = []
        self.linked = 0
        self.in_link = False
        self._read(source)

    def _read(self, source: str) -> None:
        at = 0
        while (tag := TAG.search(source, at)) is not None:
            self._add(source[at : tag.start()])
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if name == "a":
                self.in_link = not tag[1]
            elif name == "br":
                self.text.append(" ")
            elif name in BLOCKS:
                self._end_line()
                if name in HOLDS:
                    self._close(name) if tag[1] else self._enter(name, tag[3])
            if name in RAW and not tag[1]:
                end = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
        self._add(source[at:])
        self._end_line()

    def _add(self, piece: str) -> None:
        if piece:
            self.text.append(piece)
            self.linked += len(piece) * self.in_link

    def _end_line(self) -> None:
        text = " ".join(entities.unescape("".join(self.text)).split())
        if text:
            self.lines.append((text, min(self.linked, len(text)), tuple(self.open)))
        self.text, self.linked = [], 0

    def _enter(self, name: str, attributes: str) -> None:
        words = {w.lower() for hint in HINT.findall(attributes) for w in NAMES.findall(hint)} if attributes else set()
        kind = ""
        if name in ASIDE or attributes and HIDDEN.search(attributes):
            kind = "aside"
        elif words & READERS:
            kind = "readers"
        elif name in ("article", "main") or words == {"main"}:
            kind = "article"
            self.holds_article.update(i for _, i in self.open)
        elif words & SURROUNDING:
            kind = "surrounding"
        elif name == "header" or words & HEADS:
            # The head of an article is part of it.
            kind = "" if any(self.kinds[i] == "article" for _, i in self.open) else "surrounding"
        self.open.append((name, len(self.kinds)))
        self.kinds.append(kind)

    def _close(self, name: str) -> None:
        """End the innermost open element of this name, with all that was left open in it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                del self.open[i:]
                return


def _between(weights: np.ndarray) -> list[slice]:
    """Runs of lines from a surge of the windows' sums to the next dive."""
    sums = np.convolve([*weights, 0], np.ones(WINDOW))[WINDOW - 1 : -1]
    surge = min(SURGE, sums.max(initial=0))
    runs, start = [], None
    for i, (weight, total) in enumerate(zip(weights, sums)):
        if start is None and weight and total >= surge:
            start = i
        elif start is not None and not total:
            runs.append(slice(start, i))
            start = None
    if start is not None:
        runs.append(slice(start, len(weights)))
    return runs


def main_text(source: str | None) -> str:
    """The main text of a page: its blocks in page order, joined by line breaks; empty if it has none."""
    page = _Page(source or "")
    kinds = [{page.kinds[i] for _, i in around if page.kinds[i] != "surrounding" or i not in page.holds_article}
             for *_, around in page.lines]
    size = np.array([len(text) for text, *_ in page.lines], int)

    def lines(condition) -> np.ndarray:
        return np.array([condition(kind) for kind in kinds], bool)

    inside = lines(lambda kind: not kind & {"aside", "readers", "surrounding"})
    article = inside & lines(lambda kind: "article" in kind)
    if article.any() and size[inside & ~article].sum() <= max(2 * size[article].sum(), UNMARKED):
        # The page marks its text: each of its lines counts, and no other.
        weights, share = np.where(article, np.maximum(size, SURGE), 0), 0.0
        inside = article
    else:
        unnamed = lines(lambda kind: not kind & {"aside", "readers"})
        if 10 * size[inside].sum() < size[unnamed].sum():
            # A class name that covers nearly all of the text names no part of it.
            inside = unnamed
        inside &= np.array([not OWNER.match(text) for text, *_ in page.lines], bool)
        shown = np.array([n - linked for n, (_, linked, _) in zip(size, page.lines)], int)
        weights, share = np.where(inside & (2 * shown >= size), shown, 0), SHARE
    runs = _between(weights)
    most = max((weights[run].sum() for run in runs), default=0)
    kept = [i for run in runs if weights[run].sum() >= share * most for i in range(*run.indices(len(size))) if inside[i]]
    return "\n".join(page.lines[i][0] for i in kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    ``html`` is read whole.  A null or empty page, and one without a main text, has
    an empty ``text``; repeated rows are kept, other columns are left out.
    """
    small_batches(pages.sparkSession)

    @F.arrow_udf("string")
    def text(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(source.as_py()) for source in sources], pa.string())

    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    return extract(read_table(spark, folder, "pages"))
