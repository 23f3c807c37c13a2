"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is the expression that the token streams of a host's pages have in common. Pages are aligned
with it one after the other. An element that some pages lack becomes optional, elements that
come back become a repeated group, and texts that differ become a slot; a text that is the same
on all pages belongs to the template. Every element stands once among its siblings, so a wrapper
doesn't grow with the number of pages, and two wrappers can be aligned like a page and a wrapper. Each batch
of pages gives one wrapper per host, and these are merged 64 at a time until each host has one.

The wrapper says which slots hold the article. Menus, footers, forms and the like are known
by their tags, or by words in their class, id or role, and everything in them goes; an
element that holds the article on some page is never taken for one of them. If a page has an ``article``
element (else an element marked as the article's body, else ``main``), only text in it counts.
On pages without any of these, template texts go as well. A header inside the article belongs to it.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelake.llm.tables import stored

#: A text that is the same on this many pages, and on all pages of the host that have its place, is template.
TEMPLATE_PAGES = 10
MERGED_AT_ONCE = 64

#: Tags whose content isn't text.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Tags without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that don't end a block of text. Cells of a table row are one block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup td th time tt u var wbr".split())
HEAD = set("base link meta noscript script style template title".split())
#: Tags that only separate blocks, unless their names say more.
PLAIN = set("body div html section".split())
#: Which open tag a new tag ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "tbody": {"tr", "thead", "tbody"}, "tfoot": {"tr", "tbody"}, "option": {"option"}}
#: Tags, and words in class, id and role, of what isn't the article.
ASIDE_TAGS = set("aside audio button canvas datalist dialog fieldset footer form head menu nav noscript object select svg template video".split())
ASIDE_WORDS = set(
    """ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices
    overlay pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar
    signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)
#: In an article's own class, only these words count.
ASIDE_ARTICLES = set("ad advert advertisement comment comments related reply sponsored".split())
#: The word after one of these says something else about the page.
QUALIFIERS = set("category format has hide no status tag type with without".split())
BODY_NAMES = set("articlebody article-body article-content entry-content main-content post-body post-content story-body".split())

TAG = re.compile(r"""<(?:!--.*?(?P<open>-->|\Z)|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^"'<>]|"[^"<]*"|'[^'<]*')*+>|[^>]*>)|[!?/][^>]*>)""", re.S)
NAMED = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@lru_cache(1 << 14)
def _kind(tag: str, attributes: str) -> str:
    """The element as a token: its tag, with ``-`` if it isn't part of the article and ``+`` if it is its body."""
    values = [a or b or c for _, a, b, c in NAMED.findall(attributes)]
    if tag not in ("article", "main") and {n for v in values for n in v.lower().split()} & BODY_NAMES:
        return tag + "+"
    words = [w.lower() for v in values for w in ["", *re.findall(r"[A-Z]?[a-z]+|[A-Z]+", v)]]
    aside = {w for before, w in zip(["", *words], words) if before not in QUALIFIERS}
    if tag in ASIDE_TAGS or (tag != "main" and aside & (ASIDE_ARTICLES if tag == "article" else ASIDE_WORDS)):
        return tag + "-"
    if tag in PLAIN:
        return "header" if "header" in aside else ""
    return tag


def tokens(html: str) -> Iterator[tuple[str | None, str | None]]:
    """The page's elements and blocks of text: ``(kind, None)`` opens an element, ``(None, None)`` closes one, ``(None, text)`` is a block.

    Plain ``div`` and ``section`` elements only separate blocks. Missing end tags are implied.
    """
    end = html.rfind(">") + 1
    stack: list[tuple[str, str]] = []
    open_tags: dict[str, int] = defaultdict(int)
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[None, str]]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield None, text

    def close() -> Iterator[tuple[None, None]]:
        tag, kind = stack.pop()
        open_tags[tag] -= 1
        if kind:
            yield None, None

    while found := TAG.search(html, at, end):
        if found.start() > at:
            parts.append(unescape(html[at : found.start()]))
        at = found.end()
        if found["tag"] is None:
            if found["open"] == "":  # a comment that never ends
                at = end = len(html)
            continue
        tag = found["tag"].lower()
        if tag in RAW and not found["end"]:
            stop = re.compile(f"</{tag}", re.I).search(html, at)
            at = stop.start() if stop else len(html)
            continue
        if tag in INLINE or tag in RAW:
            if tag in ("br", "td", "th"):
                parts.append(" ")
            continue
        yield from block()
        if found["end"]:
            while open_tags[tag]:
                last = stack[-1][0]
                yield from close()
                if last == tag:
                    break
            continue
        while stack and (stack[-1][0] == "p" or stack[-1][0] in ENDED_BY.get(tag, ()) or (stack[-1][0] == "head" and tag not in HEAD)):
            yield from close()
        if tag not in VOID:
            kind = _kind(tag, found["more"])
            stack.append((tag, kind))
            open_tags[tag] += 1
            if kind:
                yield kind, None
    parts.append(unescape(re.split(r"<[a-zA-Z/!?]", html[at:], maxsplit=1)[0]))
    yield from block()
    while stack:
        yield from close()


class Wrapper:
    """A tree of elements; the lists hold one entry per element, and element 0 is the page."""

    def __init__(self, saved: str | None = None):
        fields = json.loads(saved) if saved else [[""], [0], [[]], [False], [False], [False], [0], [None], [0]]
        #: ``again``: repeats, alone or in a group; ``joined``: in one group with the next sibling;
        #: ``text``: the same text on all ``texts`` pages so far, or an empty one for a slot.
        self.kind, self.parent, self.children, self.optional, self.again, self.joined, self.seen, self.text, self.texts = fields
        self.child = {(p, k): n for n, (p, k) in enumerate(zip(self.parent, self.kind)) if n}

    def saved(self) -> str:
        return json.dumps([self.kind, self.parent, self.children, self.optional, self.again, self.joined, self.seen, self.text, self.texts], separators=(",", ":"))

    def _align(self, parent: int, last: int, kind: str) -> tuple[int, int]:
        """The element of this kind and its place, after the sibling at place ``last`` (-1: none)."""
        siblings = self.children[parent]
        node = self.child.get((parent, kind))
        if node is None:  # a mismatch: new here, so optional unless this is the first time
            node = self.child[parent, kind] = len(self.kind)
            inside = last >= 0 and self.joined[siblings[last]]
            for values, value in zip(
                (self.kind, self.parent, self.children, self.optional, self.again, self.joined, self.seen, self.text, self.texts),
                (kind, parent, [], self.seen[parent] > 0, inside, inside, 0, None, 0),
            ):
                values.append(value)
            siblings.insert(last + 1, node)
            return node, last + 1
        place = siblings.index(node)
        if place <= last:  # a mismatch: it comes back, so all since then repeats
            self._repeat(siblings[place : last + 1])
        return node, place

    def _repeat(self, group: list[int]) -> None:
        for node in group:
            self.again[node] = True
        for node in group[:-1]:
            self.joined[node] = True

    def _finish(self, parent: int, visited: set[int], times: int = 1) -> None:
        for node in self.children[parent]:
            if node not in visited:
                self.optional[node] = True
        self.seen[parent] += times

    def _read(self, node: int, text: str, pages: int) -> None:
        self.text[node] = text if self.text[node] in (None, text) else ""
        self.texts[node] += pages

    def add_page(self, page: Iterable[tuple[str | None, str | None]]) -> None:
        open_nodes: list[list] = [[0, -1, set()]]
        read = set()
        for kind, text in page:
            node, last, visited = open_nodes[-1]
            if kind:
                child, open_nodes[-1][1] = self._align(node, last, kind)
                visited.add(child)
                open_nodes.append([child, -1, set()])
            elif text:
                self._read(node, text, node not in read)
                read.add(node)
            else:
                self._finish(node, visited)
                open_nodes.pop()
        self._finish(0, open_nodes[0][2])

    def add_wrapper(self, other: Wrapper) -> None:
        same = {0: 0}
        for theirs, children in enumerate(other.children):  # parents come before their children
            mine, last, places = same[theirs], -1, []
            for child in children:
                same[child], last = self._align(mine, last, other.kind[child])
                places.append(last)
            for k, child in enumerate(children):
                self.optional[same[child]] |= other.optional[child]
                if other.again[child]:
                    both = sorted(self.children[mine].index(same[c]) for c in children[k : k + 1 + other.joined[child]])
                    self._repeat(self.children[mine][both[0] : both[-1] + 1])
            self._finish(mine, {same[c] for c in children}, other.seen[theirs])
            if other.text[theirs] is not None:
                self._read(mine, other.text[theirs], other.texts[theirs])

    def expression(self) -> str:
        """The wrapper as a regular expression over elements, with ``#text`` for slots."""
        written = [""] * len(self.kind)
        for node in reversed(range(len(self.kind))):
            parts, group = [], []
            text = self.text[node]
            if text is not None:
                parts.append("#text" if text == "" else json.dumps(text, ensure_ascii=False))
            for child in self.children[node]:
                group.append(written[child] + "?" * self.optional[child])
                if not self.joined[child]:
                    inner = " ".join(group)
                    parts.append(f"({inner})+" if self.again[child] else inner)
                    group = []
            inner = " ".join(parts + group)
            written[node] = f"{self.kind[node]}[{inner}]" if node else inner
        return written[0]

    def slots(self) -> list[int]:
        """For each element how surely its own text is the article's: 4 to 2 in its element, 1 elsewhere, 0 in the template, -1 if it isn't."""
        rank = {"article": 4, "main": 2}
        own = [rank.get(k, 3 if k.endswith("+") else 1) for k in self.kind]
        holds = own.copy()
        for node in reversed(range(1, len(own))):
            holds[self.parent[node]] = max(holds[self.parent[node]], holds[node])
        place = [1] * len(own)
        for node in range(1, len(own)):
            above = place[self.parent[node]]
            aside = self.kind[node].endswith("-") and holds[node] == 1 or self.kind[node] == "header" and above == 1 and holds[node] == 1
            place[node] = -1 if above < 0 or aside else max(above, own[node])
        return [0 if p == 1 and self.text[n] and self.texts[n] >= TEMPLATE_PAGES else p for n, p in enumerate(place)]

    def main_text(self, page: Iterable[tuple[str | None, str | None]], slots: list[int]) -> str:
        open_nodes, blocks = [0], []
        for kind, text in page:
            if kind:
                open_nodes.append(self.child[open_nodes[-1], kind])
            elif text:
                blocks.append((slots[open_nodes[-1]], text))
            else:
                open_nodes.pop()
        best = max((s for s, _ in blocks), default=0)
        return "\n\n".join(text for s, text in blocks if s == best) if best > 0 else ""


def host_of(url: str | Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper``: one wrapper for each host, from all of its pages."""

    def inferred(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Wrapper] = defaultdict(Wrapper)
            for host, html in zip(batch["host"], batch["html"]):
                found[host].add_page(tokens(html))
            yield pd.DataFrame({"host": list(found), "wrapper": [w.saved() for w in found.values()]}, dtype=object)

    def merged(some: pd.DataFrame) -> pd.DataFrame:
        first, *others = sorted(some["wrapper"])
        whole = Wrapper(first)
        for other in others:
            whole.add_wrapper(Wrapper(other))
        return pd.DataFrame({"host": some["host"].iloc[:1], "wrapper": [whole.saved()]})

    schema = "host string, wrapper string"
    parts = stored(pages.where("html IS NOT NULL").select(host_of("url").alias("host"), "html").mapInPandas(inferred, schema), "page-wrappers")
    while (most := parts.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        share = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(-(-most // MERGED_AT_ONCE))).alias("share")
        parts = stored(parts.select("host", "wrapper", share).groupBy("host", "share").applyInPandas(merged, schema), "host-wrappers")
    return parts


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each page. Blocks of text stand two line breaks apart.

    Null and empty pages, and pages without an article's text, have an empty text.
    """

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[Wrapper, list[int]]] = {}
        for batch in batches:
            texts = []
            for html, saved in zip(batch["html"], batch["wrapper"]):
                if not html or not saved:
                    texts.append("")
                    continue
                if saved not in known:
                    known = {} if len(known) > 1000 else known  # those dropped are read again when needed
                    wrapper = Wrapper(saved)
                    known[saved] = wrapper, wrapper.slots()
                wrapper, slots = known[saved]
                texts.append(wrapper.main_text(tokens(html), slots))
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64").array, "url": batch["url"], "text": texts})

    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host_of("url").alias("host"))
    joined = rows.join(host_wrappers(pages), "host", "left").drop("host")
    return joined.mapInPandas(extracted, "page_id long, url string, text string")
