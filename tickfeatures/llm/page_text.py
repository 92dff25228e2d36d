"""The main text of web pages, found by consensus of each host's pages.

A page's article stands in the lowest container that holds nearly all of its
text, with the headline and the ``article`` element around it.  Pages of a host
share templates: each page votes which generalised paths (tags and classes
without digits) stand beside its article.  What most pages of the host put
beside the article is left out on all of them, so a long side text misleads no
page, and a page of another template keeps its own article.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out wherever they stand.  Character references are
decoded, white space inside a block becomes one space, and blocks are joined by
one space.  A part that is left out by its name, or a form, is read all the same
if it holds the page: hardly any text stands outside it.  A null or empty page
has the empty text; a page without a host is read by itself.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from heapq import heapify, heappop, heappush
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from tickfeatures.operators.joins import small_side
from tickfeatures.session import materialize

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Elements that can hold an article.
CONTAINERS = frozenset("html body main article section div td".split())

# Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset(
    "address blockquote br caption center dd details dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hr li ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)

NOT_CONTENT = frozenset(
    "aside button dialog footer head header iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)

# Words in a class, id or role that mark a part as not belonging to the article.
NOT_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer discussion footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification popup promo promoted promotion related replies respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)

# Words that say where a part stands or how it is made, not what it holds.
PLACE_WORDS = frozenset(
    "area bar block body bottom box btn button buttons col column container content fixed float global group icon icons id "
    "inner item items left link links list local main outer overlay page panel posts primary region right row secondary "
    "section site slot small sticky strip top unit wrap wrapper zone".split()
)

# Words by which a class tells what its element has or lacks, not what it is: has-sidebar.
STATES = frozenset("has have hide is no show with without".split())

HEADLINES = frozenset("h1 h2 h3".split())

NEARLY_ALL = 0.9

# The most text, in characters, that may stand outside a part that holds the page.
OUTSIDE = 200

# An open element that ends when one of the named elements begins.
ENDED_BY = {
    "p": BLOCKS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

WORD = re.compile(r"[a-z]+")


def names_other_content(value: str) -> bool:
    """Whether one of the names in a class, id or role stands for other content.

    A name does if it has a word for other content and else only words for places: ``share-buttons``, but not
    ``share-price``, and not ``has-sidebar``.
    """
    for name in value.split():
        words = set(WORD.findall(name))
        if words & NOT_CONTENT_WORDS and words <= NOT_CONTENT_WORDS | PLACE_WORDS and not words & STATES:
            return True
    return False


class Element:
    """An element of the page.

    ``around`` is the next container around it, or itself, and ``doubted`` the next element around it, or itself, that
    may not belong to the article.  ``path`` is a digest of the tags and classes of all containers around it.
    """

    __slots__ = ("tag", "number", "path", "content", "own_header", "parent", "around", "doubted", "size", "cleared")

    def __init__(self, tag: str, number: int = 0, parent: Element | None = None):
        self.tag, self.number, self.parent = tag, number, parent
        self.path = parent.path if parent else ""
        self.content, self.own_header = (parent.content, parent.own_header) if parent else (True, False)
        self.around = parent.around if parent and tag not in CONTAINERS else self
        self.doubted = parent.doubted if parent else None
        self.size, self.cleared = 0, False

    def outer(self) -> Element | None:
        """The next container around this one."""
        return self.parent.around if self.parent else None


class Block(NamedTuple):
    """A block of text, the container it stands in, and its length without links."""

    text: str
    around: Element
    size: int
    headline: bool


class PageReader(HTMLParser):
    """Collects blocks of text, and for each the container around it.

    Every step takes the same time however deeply elements are nested.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.opened: Counter[str] = Counter()
        self.elements = self.open[:]
        self.read: list[tuple[list[tuple[str, Element | None, int]], Element, bool]] = []
        self.parts: list[tuple[str, Element | None, int]] = []

    def end_block(self) -> None:
        if self.parts:
            self.read.append((self.parts, self.open[-1].around, self.opened["h1"] > 0))
        self.parts = []

    def close_from(self, k: int) -> None:
        self.opened.subtract(e.tag for e in self.open[k:])
        del self.open[k:]

    def clear_doubts(self) -> None:
        """Clear the doubted parts that hold the page: hardly any text stands outside them."""
        outside, inside = 0, defaultdict(list)
        for parts, _, _ in self.read:
            for _, doubted, size in parts:
                if doubted:
                    doubted.size += size
                else:
                    outside += size
        held = {e: e.size for e in self.elements if e.doubted is e}
        for e in reversed(held):
            around = e.parent.doubted
            inside[around].append(e)
            if around:
                held[around] += held[e]
        total = sum(held[e] for e in inside[None])
        largest = [(-held[e], e.number, e) for e in inside[None]]
        heapify(largest)
        while largest:
            most = largest[0][2]
            if outside > min(OUTSIDE, (1 - NEARLY_ALL) * held[most]) or 2 * held[most] <= total:
                break
            heappop(largest)
            most.cleared = True
            outside += most.size
            total -= most.size
            for e in inside[most]:
                heappush(largest, (-held[e], e.number, e))
        for e in held:
            e.cleared = e.cleared and (e.parent.doubted is None or e.parent.doubted.cleared)

    def blocks(self) -> list[Block]:
        """The blocks of the page without the parts that do not belong to the article."""
        self.clear_doubts()
        out = []
        for parts, around, headline in self.read:
            kept = [(data, size) for data, doubted, size in parts if doubted is None or doubted.cleared]
            text = " ".join("".join(data for data, _ in kept).split())
            if text:
                out.append(Block(text, around, sum(size for _, size in kept), headline))
        return out

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        if any(self.opened[t] and tag in enders for t, enders in ENDED_BY.items()):
            for k in range(len(self.open) - 1, 0, -1):
                if tag in ENDED_BY.get(self.open[k].tag, ()):
                    self.close_from(k)
                    break
                if self.open[k].tag in CONTAINERS or self.open[k].tag in ("ul", "ol", "dl", "table"):
                    break
        if tag in VOID:
            return
        named = {k: v.lower() for k, v in attrs if v and k in ("class", "id", "role")}
        element = Element(tag, len(self.elements), self.open[-1])
        if tag in NOT_CONTENT:
            # The headline may stand in a header of the article itself.
            element.own_header = tag == "header" and element.content and self.opened["article"] > 0
            element.content = False
        elif tag in HEADLINES and element.own_header:
            element.content = True
        if tag in CONTAINERS:
            element.path = xxh64_hexdigest("/".join([element.path, tag, *WORD.findall(named.get("class", ""))]))
        if tag == "form" or tag not in ("html", "body") and any(map(names_other_content, named.values())):
            element.doubted = element
        self.open.append(element)
        self.opened[tag] += 1
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in NOT_CONTENT:
            self.end_block()
        if not self.opened[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self.close_from(k)
                break
            if self.open[k].tag in CONTAINERS and tag not in BLOCKS | NOT_CONTENT:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].content:
            linked = any(e.tag == "a" for e in self.open[-3:])
            self.parts.append((data, self.open[-1].doubted, 0 if linked else len(data.strip())))


def read_page(html: str | None) -> list[Block]:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks()


def article(blocks: list[Block]) -> list[Block]:
    """The blocks in the lowest container with nearly all text, its headline and the ``article`` around it."""
    enough = NEARLY_ALL * sum(block.size for block in blocks)
    if not enough:
        return blocks
    held: dict[Element, int] = defaultdict(int)
    for block in blocks:
        held[block.around] += block.size
        element = block.around.outer()
        while element and element not in held:
            held[element] = 0
            element = element.outer()
    outside_in = sorted(held, key=lambda e: e.number)
    for e in reversed(outside_in[1:]):
        held[e.outer()] += held[e]
    # Containers with so much text stand in each other, from the outside in.
    chain = [e for e in outside_in if e.tag and held[e] >= enough]
    if not chain:
        return blocks
    # How many containers of the chain stand around each container, or are it.
    depth: dict[Element | None, int] = {None: 0}
    members = set(chain)
    for e in outside_in:
        depth[e] = depth[e.outer()] + (e in members)
    at = len(chain)
    at = max((depth[b.around] for b in blocks if b.headline and depth[b.around]), default=at)
    at = max((k for k, e in enumerate(chain[:at], 1) if e.tag == "article"), default=at)
    return [b for b in blocks if depth[b.around] >= at]


def own_path(block: Block) -> str:
    return block.around.path


def votes(html: str | None) -> list[tuple[str, int]]:
    """The paths where the page has text, with 1 for those beside its article and 0 for those in it."""
    blocks = read_page(html)
    inside = {own_path(b) for b in article(blocks)}
    return [(path, int(path not in inside)) for path in {own_path(b): None for b in blocks}]


def main_text(html: str | None, beside: list[str] | None = None) -> str:
    """The article of a page; text at the paths ``beside`` counts only if there is no other."""
    blocks = read_page(html)
    left = [b for b in blocks if own_path(b) not in beside] if beside else blocks
    return " ".join(b.text for b in article(left or blocks))


def host_of(url: Column | str) -> Column:
    """Host of a URL in lower case, the empty string if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the column ``main_text``; all columns and rows stay."""

    @F.arrow_udf("array<struct<path:string,beside:int>>")
    def page_votes(sources: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("path", pa.string()), ("beside", pa.int32())]))
        return pa.array([votes(source.as_py()) for source in sources], kind)

    @F.arrow_udf("string")
    def text_without(sources: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py(), p.as_py()) for s, p in zip(sources, paths)], pa.string())

    counted = (
        pages.select(host_of(url).alias("_host"), html).where("_host != ''")
        .select("_host", F.inline(page_votes(html)))
        .groupBy("_host", "path").agg(F.avg("beside").alias("share"))
        .where("share > 0.5")
        .groupBy("_host").agg(F.collect_list("path").alias("_beside"))
    )
    beside = small_side(materialize(counted))
    return (
        pages.withColumn("_host", host_of(url)).join(beside, "_host", "left")
        .withColumn("main_text", text_without(html, "_beside")).drop("_host", "_beside")
    )
