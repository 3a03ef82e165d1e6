"""Main text of web pages by scoring the tree of their blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_text import append_columns

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^\"'>]+|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z", re.S)
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Elements that never hold article text.
LEFT_OUT = {"nav", "footer", "aside", "form", "noscript", "template", "svg", "math", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video", "head", *RAW}
#: Words that mark page furniture where a whole class, id or role is made of them and of PLAIN ones: sidebar, not has-sidebar.
FURNITURE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "promo", "promotion", "nav", "navbar", "navigation", "menu", "breadcrumb",
    "breadcrumbs", "sidebar", "aside", "footer", "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login", "share", "sharing",
    "social", "related", "recommended", "comment", "comments", "reply", "replies", "disqus", "respond", "pagination", "pager", "widget", "toolbar", "skip", "hidden", "alert", "banner",
}
#: Those for what readers and advertisers wrote, which can be longer than the article.
FOREIGN = {"comment", "comments", "reply", "replies", "disqus", "respond", "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "cookie", "cookies", "consent", "gdpr"}
#: The same for elements outside an article, where they hold the site's name and not the title.
SITE_HEAD = {"header", "masthead", "topbar"}
#: Words that say nothing about what an element holds.
PLAIN = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form", "global", "group", "inner", "is", "item", "items", "left", "link", "links",
    "list", "main", "outer", "page", "panel", "posts", "right", "section", "site", "slot", "stories", "title", "top", "visually", "wrap", "wrapper",
}
HINT = re.compile(r"class|id|role|style|hidden", re.I)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
ARTICLE = {"article", "main"}
#: An open element of the left side ends where one of the right side begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Characters below which a block earns its ancestors no points, and those that earn one more.
SHORTEST, POINT_CHARS = 25, 100
#: What an element's tag and attributes say: nothing, furniture by its name alone, the same with a word of FOREIGN, or never shown.
SHOWN, NAMED, BY_OTHERS, HIDDEN = range(4)


@lru_cache(maxsize=1 << 14)
def named(names: str, outside: bool) -> int:
    """What the names in a class, id or role say of an element, outside an article or in one."""
    found = SHOWN
    for name in names.split():
        parts = {x.lower() for x in NAME_PART.findall(name)}
        telling = parts - PLAIN
        if telling and telling <= (FURNITURE | SITE_HEAD if outside else FURNITURE):
            found = max(found, BY_OTHERS if telling & FOREIGN else NAMED)
    return found


class Page:
    """The blocks of text of a page, in order, and the tree of elements that hold them."""

    def __init__(self, source: str):
        self.tags, self.parents, self.hidden, self.in_article, self._said = ["html"], [-1], [False], [False], [SHOWN]
        self.blocks: list[tuple[int, str, int]] = []
        self._open, self._text, self._linked, self._links = [0], [], 0, 0
        self._open_names: Counter[str] = Counter()
        self.links: Counter[int] = Counter()
        place = 0
        while match := TAG.search(source, place):
            self._read(source[place : match.start()])
            place = match.end()
            ends, name, rest = match[1] or match[4], (match[2] or match[5] or "").lower(), match[3] or match[6] or ""
            if not name:
                continue
            if ends:
                self._end(name)
            elif name in RAW:
                close = re.compile(rf"</{name}\s*>", re.I).search(source, place)
                place = close.end() if close else len(source)
            else:
                self._begin(name, rest)
        self._read(source[place:])
        self._break()
        if any(self._said):
            self._hide_named()

    def _read(self, text: str) -> None:
        if text and not self.hidden[self._open[-1]]:
            text = html.unescape(text) if "&" in text else text
            self._text.append(text)
            if self._links:
                self._linked += len(text)

    def _break(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _begin(self, name: str, rest: str) -> None:
        if name == "a":
            self._links = 1
            self.links[self._open[-1]] += 1
        elif name in EMPTY or name in INLINE and not HINT.search(rest):
            self._text.append(" " if name in ("br", "hr") else "")
        else:
            if name in INLINE and not self._says(name, rest):
                return
            self._break()
            self._links = 0
            top = self.tags[self._open[-1]]
            if top == "p" and name not in INLINE or name in ENDED_BY.get(top, ()):
                self._close()
                if name == "tr" and self.tags[self._open[-1]] == "tr":
                    self._close()
            parent = self._open[-1]
            says = self._says(name, rest)
            self.in_article.append(self.in_article[parent] or name in ARTICLE)
            self.hidden.append(self.hidden[parent] or says == HIDDEN and name not in ARTICLE)
            self._said.append(says)
            self.tags.append(name)
            self.parents.append(parent)
            self._open.append(len(self.tags) - 1)
            self._open_names[name] += 1

    def _close(self) -> str:
        name = self.tags[self._open.pop()]
        self._open_names[name] -= 1
        return name

    def _end(self, name: str) -> None:
        if name == "a":
            self._links = 0
        elif self._open_names[name]:
            self._break()
            while self._close() != name:
                pass

    def _says(self, name: str, rest: str) -> int:
        outside = not self.in_article[self._open[-1]]
        if name in LEFT_OUT or name == "header" and outside:
            return HIDDEN
        found = SHOWN
        if name in ("html", "body") or not HINT.search(rest):
            return found
        for match in ATTRIBUTE.finditer(rest):
            kind, value = match[1].lower(), match[2] or match[3] or match[4] or ""
            if kind in ("class", "id", "role"):
                found = max(found, named(value, outside))
            elif kind == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I) or kind in ("hidden", "aria-hidden") and value.lower() != "false":
                return HIDDEN
        return found

    def _hide_named(self) -> None:
        """Leave out elements named like furniture, but not one around the article or most of the page's text.

        Next to an article element, length says nothing, and text by others is left out however long it is.
        If no text of some length stays, names don't count.
        """
        n = len(self.tags)
        length, around = [0] * n, [False] * n
        for node, text, _ in self.blocks:
            length[node] += len(text)
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            length[up] += length[i]
            around[up] = around[up] or around[i] or self.tags[i] in ARTICLE and not self._said[i] and not self.hidden[i]
        left_out = [False] * n
        for i in range(1, n):
            up = self.parents[i]
            wraps = around[i] and not self.in_article[i] or self._said[i] == NAMED and 2 * length[i] > length[0] and (self.in_article[i] or not around[0])
            left_out[i] = left_out[up] or self._said[i] in (NAMED, BY_OTHERS) and self.tags[i] not in ARTICLE and not wraps
        shown = [b for b in self.blocks if not left_out[b[0]]]
        if any(len(text) >= SHORTEST or self.in_article[node] for node, text, _ in shown) or not any(len(text) >= SHORTEST for _, text, _ in self.blocks):
            self.blocks = shown


def main_text(source: str | None) -> str:
    """The article of a page: one line for each block, in page order.

    Every block gives points for its length and commas to its parent, half as many to the next ancestor and
    less to those above; the points of an element shrink by the share of its text that is links. The best
    element wins, or the article element that holds it, together with siblings that look alike. Lists and boxes made of
    links are left out; inside an article element only if the links are short, as in a menu, and not references.
    """
    page = Page(source or "")
    n = len(page.tags)
    points, length, linked = [0.0] * n, [0] * n, [0] * n
    for node, text, links in page.blocks:
        worth = 1 + text.count(",") + text.count("，") + text.count("、") + min(3, len(text) // POINT_CHARS) if len(text) >= SHORTEST else 0
        step, up = 0, node
        if page.tags[node] in ("p", "li", "td", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6"):
            length[node] += len(text)
            linked[node] += links
            up = page.parents[node]
        while up >= 0:
            points[up] += worth / (1, 2, 6, 9, 12)[min(step, 4)]
            length[up] += len(text)
            linked[up] += links
            step, up = step + 1, page.parents[up]
    density = [b / a if a else 0.0 for a, b in zip(length, linked, strict=True)]
    score = [p * (1 - d) for p, d in zip(points, density, strict=True)]
    best = max(range(n), key=lambda i: score[i])
    if not score[best]:
        best = max((i for i in range(n) if page.tags[i] in ARTICLE), key=lambda i: length[i], default=0)
    article = up = best
    while up >= 0:
        if page.tags[up] in ARTICLE:
            article = up
            break
        up = page.parents[up]
    kept = [False] * n
    kept[article] = True
    if page.tags[article] not in ARTICLE:
        for i in range(1, n):
            if page.parents[i] == page.parents[article] and density[i] < 0.25 and length[i]:
                kept[i] = kept[i] or page.tags[i] in ("p", "h1", "h2", "h3", "pre", "blockquote") or score[i] >= 0.2 * score[best]
    links = [page.links[i] for i in range(n)]
    for i in range(n - 1, 0, -1):
        links[page.parents[i]] += links[i]
    explicit = page.tags[article] in ARTICLE
    dropped = [False] * n
    for i in range(1, n):
        above = page.parents[i]
        kept[i] = kept[i] or kept[above]
        menu = not explicit or links[i] > 1 and linked[i] < SHORTEST * links[i]
        dropped[i] = dropped[above] or i != article and menu and page.tags[i] in ("ul", "ol", "div", "section", "table") and density[i] > 0.7
    return "\n".join(text for node, text, _ in page.blocks if kept[node] and not dropped[node])


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """pages with text, the main text of each page: empty for a null, empty or textless page.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    by a line break. Broken markup is read as far as it goes. A column of pages named text is replaced.
    """
    return append_columns(pages, [T.StructField("text", T.StringType())], html_column, lambda batch: [pa.array(map(main_text, batch.column(html_column).to_pylist()), pa.string())])


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its main text and the text's length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
