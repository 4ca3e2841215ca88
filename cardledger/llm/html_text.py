"""The main text of web pages, by the distribution of text over blocks of lines.

Markup is stripped so that every block element leaves one line. Text lengths are summed
over a sliding window of lines: the sum surges where the article begins and dives where it
ends, and the lines between are its text. Elements that are not part of an article by their
name or class (menus, adverts, forms, comments, ...) leave no lines, unless they wrap the
article: layout elements are often named after a menu or sidebar beside it.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import worker_code

#: Lines in the sliding window, and the characters in it that make a surge.
WINDOW, SURGE = 3, 80
#: A stretch of text apart from the article is kept if it has this part of the longest one's characters.
SECOND = 0.3
#: Article elements with a smaller part of the characters of a text beside them are teasers.
TEASER = 0.1
#: Elements nested deeper than this count as siblings, as in browsers.
DEPTH = 512

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TABLE = frozenset("table thead tbody tfoot tr td th caption".split())
_CELLS = frozenset("td th caption".split())
#: For elements whose end tag may be missing: what they end, and what that must not be outside of.
_SIBLINGS = {
    name: (frozenset(ends.split()), frozenset(lists.split()))
    for names, ends, lists in (("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("td th", "td th", "tr table"), ("tr", "tr", "table"))
    for name in names.split()
}
_ARTICLE = frozenset(("article", "main"))
#: Elements that are parts of a text rather than around all of it.
_WITHIN_TEXT = frozenset("section p blockquote ul ol li dl dt dd figure details pre table thead tbody tfoot tr hgroup header".split())
_NOT_TEXT = frozenset("head title nav footer aside form menu dialog button select datalist object audio video canvas".split())
#: Those of them that can't even wrap an article.
_NEVER_TEXT = frozenset("title button select datalist object audio video canvas".split())
#: Words of a class, id or role that mark something other than the article.
_NOT_TEXT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Those for readers' own texts, which can be longer than the article.
_READERS_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MARKS = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _words(attributes: str, names: tuple[str, ...] = ("class", "id", "role")) -> set[str]:
    """Lower-case words of the class, id and role."""
    return {w.lower() for name, *values in _MARKS.findall(attributes) if name.lower() in names for w in _WORD.findall(" ".join(values))}


def _apart(name: str, attributes: str, in_article: bool, by_id: bool = True) -> bool:
    """Whether an element holds something other than the article; ``by_id`` if its id can tell so.

    The ids of headings don't: they repeat the heading's words, so that links can lead there.
    """
    if name in _NOT_TEXT or name == "header" and not in_article:
        return True
    if "=" not in attributes or name in ("html", "body", *_ARTICLE):
        return False
    marks = _words(attributes, ("class", "id", "role") if by_id and name not in _HEADINGS else ("class", "role"))
    return not marks.isdisjoint(_NOT_TEXT_WORDS) or "header" in marks and not in_article


class _Element:
    """An open or closed element that has lines of its own or may be set apart."""

    __slots__ = ("apart", "article", "clear", "depth", "holds_article", "in_articles", "inner", "kind", "name", "parent", "plain", "text")

    def __init__(self, name: str, parent: _Element | None, apart: bool, attributes: str = ""):
        self.name, self.parent, self.apart = name, parent, apart
        #: Parts of one text have the same name and attributes.
        self.kind = (name, attributes)
        self.depth: int = parent.depth + 1 if parent else 0
        #: The outermost article element around it, itself included.
        self.article: _Element | None = parent.article if parent and parent.article else self if name in _ARTICLE else None
        self.holds_article = False
        #: Characters in it, those outside links, and of these the ones in elements and in article elements within it.
        self.text = self.plain = self.inner = self.in_articles = 0
        #: Those outside links and outside elements within it that are set apart.
        self.clear = 0

    def around(self) -> Iterator[_Element]:
        """The element and all that it is in, from the inside out."""
        at: _Element | None = self
        while at:
            yield at
            at = at.parent


def _opened(top: _Element, name: str) -> _Element:
    """The element that a new block element called ``name`` is in, given the innermost open one."""
    if name == "body":
        while top.parent:
            top = top.parent
        return top
    while top.parent and (top.name == "p" or top.name in _INLINE):
        top = top.parent
    if name in _SIBLINGS:
        ends, lists = _SIBLINGS[name]
        for at in top.around():
            if at.name in ends and at.parent:
                return at.parent
            if at.name in lists:
                break
    return top


def _closed(top: _Element, name: str) -> _Element:
    """The innermost open element after the end tag ``name``, which may belong to none."""
    for at in top.around():
        if at.name == name and at.parent:
            return at.parent
        if at.name in _CELLS and name not in _TABLE:
            break
    return top


def _parts(page: str) -> tuple[list[tuple[str, bool, _Element] | None], list[_Element]]:
    """Pieces of text with whether they are links and what they are in, None between lines; and all elements."""
    root = top = _Element("", None, False)
    parts: list[tuple[str, bool, _Element] | None] = []
    elements, link, end = [root], False, 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > end:
            parts.append((page[end : tag.start()], link, top))
        end = tag.end()
        name, closing = (tag["name"] or "").lower(), tag["close"] == "/"
        if not name:
            continue
        if name == "br":
            parts.append((" ", link, top))
        elif name == "a":
            link = not closing
        inline = name in _INLINE
        if not inline:
            parts.append(None)
            link = False
        if closing:
            top = _closed(top, name)
        elif name not in _EMPTY:
            parent = top if inline else _opened(top, name)
            apart = _apart(name, tag["attributes"], parent.article is not None)
            if parent.depth >= DEPTH and parent.parent:
                parent = parent.parent
            if apart or not inline:
                top = _Element(name, parent, apart, tag["attributes"])
                elements.append(top)
    if end < len(page):
        parts.append((page[end:], link, top))
    return parts, elements


def _titled(parts: list[tuple[str, bool, _Element] | None]) -> set[_Element]:
    """Elements set apart only for an id that repeats the words of their heading, as ids of sections do."""
    titles: dict[_Element, list[str]] = {}
    for part in parts:
        heading = next((e for e in part[2].around() if e.name in _HEADINGS), None) if part else None
        if heading and heading.parent and heading.parent.apart:
            titles.setdefault(heading, []).append(part[0])
    out = set()
    for heading, words in titles.items():
        e, title = heading.parent, {w.lower() for w in _WORD.findall(html.unescape(" ".join(words)))}
        own = _words(e.kind[1], ("id",))
        if own == title and own.isdisjoint(_READERS_WORDS) and not _apart(*e.kind, e.article is not None, by_id=False):
            out.add(e)
    return out


def _left_out(parts: list[tuple[str, bool, _Element] | None], elements: list[_Element]) -> set[_Element]:
    """Elements set apart that don't wrap the article: they hold neither its element nor most of the page's text."""
    if not any(e.apart for e in elements):
        return set()
    titled = _titled(parts)
    for part in parts:
        if part and (size := len(part[0].strip())):
            part[2].text += size
            part[2].plain += 0 if part[1] else size
            part[2].clear += 0 if part[1] else size
    # Elements stand before those in them.
    for e in reversed(elements):
        if e.parent:
            e.parent.text += e.text
            e.parent.plain += e.plain
            e.parent.inner += e.plain
            e.parent.clear += 0 if e.apart else e.clear
            e.parent.in_articles += e.plain if e.article is e else e.in_articles
    posts = (e for e in elements if e.name == "article" and _READERS_WORDS.isdisjoint(_words(e.kind[1])))
    mains = [e for e in elements if e.name == "main"] or [max(posts, key=lambda e: e.text, default=None)]
    for e in mains:
        for at in e.around() if e else ():
            at.holds_article = True
    out = set()
    for e in elements:
        if not e.apart or e.holds_article and e.name not in _NEVER_TEXT:
            continue
        if e in titled and e.plain >= max(SURGE, e.text / 2):
            continue
        beside = e.article.plain - e.plain if e.article else elements[0].in_articles - e.in_articles
        if not _READERS_WORDS.isdisjoint(_words(e.kind[1])):
            region = next((at for at in e.around() if at is not e and at.apart), elements[0])
            if region.clear >= SURGE:
                out.add(e)
        if e.name in _NOT_TEXT - {"form"} or 2 * e.inner <= elements[0].plain or beside >= TEASER * e.plain:
            out.add(e)
    return out


def lines(page: str) -> list[tuple[str, int, _Element]]:
    """Text, characters outside links, and the element of every block that may belong to the article."""
    parts, elements = _parts(page)
    out = _left_out(parts, elements)
    if out:
        for e in elements:
            if e.parent in out:
                out.add(e)
    found: list[tuple[str, int, _Element]] = []
    line: list[tuple[str, bool, _Element]] = []
    for part in (*parts, None):
        if part:
            if part[2] not in out:
                line.append(part)
        elif line:
            text = " ".join(html.unescape("".join(p for p, _, _ in line)).split())
            if text:
                found.append((text, max(0, len(text) - sum(len(p.strip()) for p, link, _ in line if link)), line[0][2]))
            line = []
    return found


def _stretches(found: list[tuple[str, int, _Element]]) -> list[tuple[int, int]]:
    """First line and end of every stretch between a surge and a dive; the borders of article elements end one, too."""
    borders = [0, *(i for i in range(1, len(found)) if found[i][2].article is not found[i - 1][2].article), len(found)]
    sums = [sum(plain for _, plain, _ in found[i : min(i + WINDOW, b)]) for a, b in itertools.pairwise(borders) for i in range(a, b)]
    surge = SURGE if any(e.article for _, _, e in found) else min(SURGE, max(sums, default=0))
    stretches = []
    for a, b in itertools.pairwise(borders):
        start, last = None, a
        for i in range(a, b):
            if start is None:
                if found[i][1] and sums[i] >= surge:
                    start = i
            elif not sums[i]:
                stretches.append((start, last + 1))
                start = None
            if found[i][1]:
                last = i
        if start is not None:
            stretches.append((start, last + 1))
    return stretches


def _home(part: list[tuple[str, int, _Element]]) -> _Element:
    """The element whose blocks have most of a stretch's text, as a whole article could lie in it."""
    sizes: Counter[_Element] = Counter()
    for _, plain, e in part:
        at = e.parent or e
        while at.parent and (at.name in _WITHIN_TEXT or at.name in _INLINE):
            at = at.parent
        sizes[at] += plain
    return max(sizes, key=sizes.__getitem__)


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty if there is none.

    It lies where most text stands between surges and dives. If that is an article element, its
    borders are the article's. Otherwise the article goes from the first surge to the last dive in
    the parent element of the longest stretch.
    """
    found = lines(page or "")
    stretches = _stretches(found)
    articles: Counter[_Element] = Counter()
    for text, _, e in found:
        if e.article:
            articles[e.article] += len(text)
    surged: Counter[_Element] = Counter()
    sizes: dict[tuple[int, int], int] = {}
    for a, b in stretches:
        size = sum(plain for _, plain, _ in found[a:b])
        if article := found[a][2].article:
            surged[article] += size
        else:
            sizes[a, b] = size
    longest = max(sizes, key=sizes.__getitem__, default=None)
    if longest is None or sizes[longest] <= max(surged.values(), default=0):
        return "\n".join(text for text, _, e in found if e.article)
    homes = {(a, b): _home(found[a:b]) for a, b in sizes}
    home = homes[longest]
    if any(h is not home and h.parent is home.parent and h.kind == home.kind for h in homes.values()) and home.parent:
        # The article's parts have an element each.
        home = home.parent
    inside = [s for s, h in homes.items() if home in h.around()]
    kept = set(range(min(a for a, _ in inside), max(b for _, b in inside)))
    for (a, b), size in sizes.items():
        if size >= SECOND * sizes[longest]:
            kept.update(range(a, b))
    return "\n".join(text for i, (text, _, e) in enumerate(found) if i in kept or e.article and articles[e.article] >= TEASER * sizes[longest])


def with_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every page's whole html.

    A null or empty page, and one without an article, has an empty text. Repeated rows stay;
    other columns are left out.
    """
    worker_code.ship(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text, na_action=None)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("bigint"))
