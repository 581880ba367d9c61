"""The main text of web pages, found by scoring each page's element tree.

Every block of text earns points for its length and commas, less its share of link
text.  A container gets the points of its own blocks and half of what the containers
in it have, so the score peaks at the element around the article.  That container is
kept, with those siblings that continue it; menus, forms, adverts, notices and reader
comments never count.

Broken markup is read as browsers do: a new block ends an open paragraph, unknown end
tags are ignored, and a tag or script without an end takes the rest of the page.  A
null or empty page has the text "".  Pages without any text outside links have "" too.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CONTAINERS = frozenset("html body main article section div td th center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS | HEADINGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hr li "
    "menu nav ol p pre search summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, up to their end tag.
RAW = {tag: re.compile(f"</{tag}", re.I) for tag in "iframe noembed noframes script style textarea title xmp".split()}
#: Elements that never hold article text.
DROPPED = frozenset("aside button canvas datalist dialog footer head label menu nav noscript object search select svg template".split()) | RAW.keys()
#: Words in a class, id or role that mark an element as no part of the article.
HINTS = frozenset(
    "ad ads advert advertisement alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer login masthead menubar modal navigation newsletter notice pager "
    "pagination popup promo recommended related respond search share sharing signup social sponsor sponsored "
    "subscribe toolbar".split())
#: Words that also stand in names of whole layouts, such as "with-sidebar".
LAYOUT_HINTS = frozenset("menu nav navbar sidebar widget widgets".split())
#: An opening tag ends an open element of the first set, unless one of the second is in between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        **{h: (HEADINGS, BLOCKS - HEADINGS) for h in HEADINGS}}
NOT_P = BLOCKS - {"p"}
CELLS = frozenset("td th table".split())

MARKUP = re.compile(r"<(?:!--|[!?]|/?[A-Za-z])")
TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|\baria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
LINK = re.compile(r"(?:^|\s)href\s*=", re.I)
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
COMMA = re.compile("[,،、，]")

NO_HINT, LAYOUT_HINT, HINT = range(3)
LIVE, HEADINGS_ONLY, DEAD = range(3)
SIBLING_SHARE = 0.2


def _hint(attributes: str) -> int:
    if not attributes:
        return NO_HINT
    names = " ".join("".join(m) for m in NAMES.findall(attributes))
    words = re.split("[^a-z]+", CAMEL.sub(" ", names).lower())
    if not HINTS.isdisjoint(words) or HIDDEN.search(attributes):
        return HINT
    return NO_HINT if LAYOUT_HINTS.isdisjoint(words) else LAYOUT_HINT


class Page:
    """The tree of a page: ``parent``, ``tag`` and ``hint`` by node, parents first,
    and ``pieces`` of text as (block number, node, whether in a link, raw text)."""

    def __init__(self, source: str):
        self.parent, self.tag, self.hint, self.pieces = [-1], ["html"], [NO_HINT], []
        self._open, self._block = [("html", 0, False)], 0
        at, quotes = 0, True
        while found := MARKUP.search(source, at):
            start = found.start()
            self._text(source[at:start])
            if found[0] in ("<!--", "<!", "<?"):
                end = "-->" if found[0] == "<!--" else ">"
                stop = source.find(end, start + 2)
                at = len(source) if stop < 0 else stop + len(end)
                continue
            tag = TAG.match(source, start) if quotes else None
            if tag:
                closing, name, attributes = tag.groups()
                at = tag.end()
            else:
                # A quote is never closed: from here on a tag ends at the next ">".
                quotes, stop = False, source.find(">", start)
                if stop < 0:
                    return
                closing, name, attributes = re.match(r"<(/?)([^\s/>]+)(.*)", source[start:stop], re.S).groups()
                at = stop + 1
            name = name.lower()
            if closing:
                self._end(name)
            elif name in RAW:
                stop = RAW[name].search(source, at)
                at = stop.start() if stop else len(source)
            else:
                self._start(name, attributes)
        self._text(source[at:])

    def _text(self, raw: str) -> None:
        if raw:
            _, node, link = self._open[-1]
            self.pieces.append((self._block, node, link, raw))

    def _close(self, tags, barriers) -> None:
        """End the innermost open element of ``tags`` and all in it, if no barrier is inside."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in tags:
                del self._open[at:]
                return
            if self._open[at][0] in barriers:
                return

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._text(" ")
        if name in BLOCKS:
            self._block += 1
            self._close({"p"}, NOT_P)
            if name in ENDS:
                self._close(*ENDS[name])
        if name in VOID or name == "html":
            return
        _, node, link = self._open[-1]
        hint = NO_HINT if name == "body" else _hint(attributes)
        if name in BLOCKS or name in DROPPED or hint:
            self.parent.append(node)
            self.tag.append(name)
            self.hint.append(hint)
            node = len(self.tag) - 1
        self._open.append((name, node, link or name == "a" and bool(LINK.search(attributes))))

    def _end(self, name: str) -> None:
        if name in BLOCKS:
            self._block += 1
            self._close({name}, () if name in CELLS or name in ENDS else CELLS)
        else:
            self._close({name}, BLOCKS)

    def states(self, points: list[float]) -> list[int]:
        """Which nodes may hold article text.  A marked element or a form that wraps the
        article is only part of the layout, and so is a form or a "sidebar" that has most
        of the page's points."""
        n = len(self.tag)
        wraps = [tag in ("article", "main") and not hint for tag, hint in zip(self.tag, self.hint)]
        inside = points[:]
        for i in range(n - 1, 0, -1):
            wraps[self.parent[i]] |= wraps[i]
            inside[self.parent[i]] += inside[i]
        state, article = [LIVE] * n, [False] * n
        for i in range(1, n):
            up, tag = self.parent[i], self.tag[i]
            article[i] = article[up] or tag in ("article", "main")
            state[i] = LIVE if state[up] == HEADINGS_ONLY and tag in HEADINGS else state[up]
            layout = wraps[i] or self.hint[i] != HINT and inside[i] * 2 > inside[0]
            if tag in DROPPED or (self.hint[i] or tag == "form") and not layout:
                state[i] = DEAD
            elif tag == "header" and not wraps[i] and state[i] == LIVE:
                state[i] = HEADINGS_ONLY if article[i] else DEAD
        return state


def _blocks(page: Page, state: list[int] | None) -> list[tuple[int, str, int, float]]:
    """(node, text, characters outside links, points) of every block with text in live nodes."""
    out, last, raw, linked = [], None, [], 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(raw)).split())
        if text:
            unlinked = max(0, len(text) - linked)
            points = (1 + len(COMMA.findall(text)) + min(len(text) / 100, 3)) * unlinked / len(text)
            out.append((home, text, unlinked, points))

    for block, node, link, piece in page.pieces:
        if state and state[node] != LIVE:
            continue
        if block != last:
            if raw:
                finish()
            last, raw, linked, home = block, [], 0, node
        raw.append(piece)
        if link:
            linked += len(" ".join(html.unescape(piece).split()))
    if raw:
        finish()
    return out


def main_text(source: str | None) -> str:
    """The blocks of the article, white space inside them turned into one space,
    joined by line breaks."""
    if not source:
        return ""
    page = Page(source)
    n, parent, tag = len(page.tag), page.parent, page.tag
    points = [0.0] * n
    if "form" in tag or LAYOUT_HINT in page.hint:
        for node, _, _, earned in _blocks(page, None):
            points[node] += earned
    state = page.states(points)
    blocks = _blocks(page, state)

    own, score, size, plain = [0.0] * n, [0.0] * n, [0] * n, [0] * n
    for node, text, unlinked, earned in blocks:
        size[node] += len(text)
        plain[node] += unlinked
        while tag[node] not in CONTAINERS:
            node = parent[node]
        own[node] += earned
    for i in range(n - 1, -1, -1):
        score[i] += own[i]
        if i:
            score[parent[i]] += score[i] / 2 if tag[i] in CONTAINERS else score[i]
            size[parent[i]] += size[i]
            plain[parent[i]] += plain[i]
    value = [s * p / c if c and t in CONTAINERS else 0 for s, p, c, t in zip(score, plain, size, tag)]
    best = max(range(n), key=value.__getitem__)
    if not value[best]:
        return ""
    inner = best
    while inner and tag[inner] != "article":
        inner = parent[inner]
    best = inner or best

    def continues(node: int) -> bool:
        if tag[best] == "article" and tag[node] != "article":
            return False
        if tag[node] in CONTAINERS:
            return value[node] >= SIBLING_SHARE * value[best]
        return plain[node] * 2 > size[node]

    kept = [False] * n
    kept[best] = True
    for i in range(1, n):
        kept[i] = kept[i] or kept[parent[i]] or parent[i] == parent[best] and continues(i)
    return "\n".join(text for node, text, _, _ in blocks if kept[node])


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def with_main_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the article of the HTML in ``source`` as column ``text``, never
    null; a column of that name is replaced.  Rows stay as they are, repeats included."""
    return pages.withColumn(text, _main_texts(F.col(source)))
