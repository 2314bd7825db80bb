"""Main text of web pages by composite text density.

Every element has a density: its characters per tag, weighted down by links.  Elements
named like menus, adverts and the like, and forms, are taken out of the page's tree unless
they hold the article; reader comments always are.  The element whose children have the
largest sum of densities holds the article; the least density on its path to the body
gives the threshold by which further parts of the article are told from their surroundings.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import scan_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
section summary table tbody tfoot thead tr ul""".split())
#: Elements that hold no text of an article.
DROPPED = set("""script style noscript template head title nav footer aside menu iframe button
select textarea option svg canvas object audio video map dialog datalist""".split())
DROPPED_ROLES = set("""navigation banner contentinfo complementary search dialog alertdialog alert menu
menubar toolbar""".split())
#: Words in an element's class or id that tell what it is for.
DROPPED_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
banner cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup login
sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager toc footer header masthead topbar
share sharing social related recommended widget search skip""".split())
COMMENT_NAMES = set("comment comments commentlist disqus reply replies respond".split())
#: Names that are given to prose as well; its density decides.
LOOSE_NAMES = set("header menu share sharing social related recommended widget search skip".split())
#: Words that say nothing about an element's contents.
LAYOUT_NAMES = set("""area articles bar block box container content form group inner links list outer panel
posts section stories wrap wrapper""".split()) | {""}
#: Elements whose names tell nothing: the whole page, and headings, named for links to their sections.
UNNAMED = set("body main article h1 h2 h3 h4 h5 h6".split())
#: Characters per tag in prose, headings included.
PROSE = 50
#: How many times less dense than the threshold a part of the article may be.
VARIATION = 3
#: What an opening tag ends, if it is open, and what shields it from that.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
SHIELDS = set("ul ol dl table article section div main aside body html".split())


class Element:
    """An element of the page; ``parts`` are its texts and elements in page order."""

    __slots__ = ("tag", "parts", "dropped", "names", "heading", "chars", "links", "tags", "link_tags", "density")

    def __init__(self, tag: str, dropped: bool = False, names: frozenset[str] = frozenset()):
        self.tag, self.dropped, self.names = tag, dropped, names
        self.parts: list[str | Element] = []

    def elements(self) -> Iterator[Element]:
        return (p for p in self.parts if isinstance(p, Element))


def _telling_names(tag: str, attrs: dict[str, str | None]) -> frozenset[str]:
    """The words in class and id that tell what an element is for, if it is not part of an article."""
    if tag in UNNAMED or tag != "form" and attrs.keys().isdisjoint(("class", "id", "role")):
        return frozenset()
    kinds, ids = (set(re.split(r"[^a-z]+", (attrs.get(k) or "").lower())) for k in ("class", "id"))
    known = DROPPED_NAMES | COMMENT_NAMES
    # The id of a section repeats its heading, as in "related-work".
    if (tag == "section" or "section" in kinds) and not ids <= known | LAYOUT_NAMES:
        ids = set()
    form = {"form"} if tag == "form" or attrs.get("role") == "form" else set()
    return frozenset((kinds | ids) & known | form)


class _Tree(HTMLParser):
    """Builds the tree, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        #: For each tag, where its open elements stand in ``open``.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._end({"p"}, SHIELDS)
        if tag in ENDED_BY:
            self._end(ENDED_BY[tag], {"ul", "ol", "dl", "table"})
        given = dict(attrs)
        hidden = "hidden" in given or given.get("aria-hidden") == "true"
        dropped = tag in DROPPED or hidden or (given.get("role") or "").lower() in DROPPED_ROLES
        if tag == "header":
            dropped = not (self.places["article"] or self.places["main"])
        element = Element(tag, dropped, _telling_names(tag, given))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe") or tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def _last(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _end(self, tags: set[str], shields: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless a shield stands inside it."""
        last = self._last(tags)
        if last and last >= self._last(shields):
            while len(self.open) > last:
                self.places[self.open.pop().tag].pop()

    def handle_endtag(self, tag: str) -> None:
        shields = SHIELDS if tag not in SHIELDS else set()
        self._end({tag}, shields)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _in_order(root: Element, leaves: Callable[[Element], bool]) -> list[Element]:
    """All elements that stay, each before what it contains; the others leave the tree."""
    out, todo = [], [root]
    while todo:
        at = todo.pop()
        out.append(at)
        at.parts = [p for p in at.parts if isinstance(p, str) or not leaves(p)]
        todo.extend(at.elements())
    return out


def _weigh(elements: list[Element]) -> None:
    """Characters per tag of each element, weighted down by the share of links."""
    for at in reversed(elements):
        inner = list(at.elements())
        at.chars = sum(len(p.split()) and len(p.strip()) for p in at.parts if isinstance(p, str))
        at.chars += sum(e.chars for e in inner)
        at.links = at.chars if at.tag == "a" else sum(e.links for e in inner)
        at.tags = sum(e.tags for e in inner) + (at.tag in BLOCKS or at.tag == "a")
        at.link_tags = sum(e.link_tags for e in inner) + (at.tag == "a")
        at.heading = at.tag in ("h1", "main") or any(e.heading for e in inner)
    whole = elements[0]
    linked = whole.links / max(1, whole.chars)
    for at in elements:
        chars, links = at.chars, max(1, at.links)
        if not chars:
            at.density = 0.0
            continue
        base = math.log(chars / max(1, chars - at.links) * at.links + linked * chars + math.e)
        ratio = chars / links * max(1, at.tags) / max(1, at.link_tags)
        at.density = chars / max(1, at.tags) * math.log(max(1.0, ratio) + 1e-9) / math.log(base + 1e-9 + 1)


def _without_surroundings(elements: list[Element]) -> list[Element]:
    """The weighed elements without those that their names and contents tell from the article."""
    whole = elements[0]

    def leaves(element: Element) -> bool:
        if not element.names or element.heading:
            return False
        prose = element.chars - element.links
        rest = whole.chars - whole.links - prose
        if element.names & COMMENT_NAMES:
            return rest > 0
        dense = (element.chars >= PROSE * element.tags and 4 * element.links < element.chars
                 and element.density >= whole.density / VARIATION)
        return prose <= 4 * rest and not (dense and element.names <= LOOSE_NAMES)

    return _in_order(whole, leaves)


def _article(elements: list[Element]) -> set[Element]:
    """The elements that hold the article, outermost first."""
    parent = {e: at for at in elements for e in at.elements()}
    outer = [e for e in elements if e.tag in BLOCKS]
    total = {e: sum(c.density for c in e.elements() if c.tag in BLOCKS) or e.density for e in outer}
    top = max(outer, key=lambda e: total[e])
    path = [top]
    while path[-1] in parent:
        path.append(parent[path[-1]])
    threshold = min(e.density for e in path[:-1] or path) / VARIATION
    chosen = {top}
    # Along the path, what stands between dense neighbours belongs to the article too, but for lists of links.
    for inner, at in zip(path, path[1:]):
        blocks = [e for e in at.elements() if e.tag in BLOCKS]
        dense = [i for i, e in enumerate(blocks)
                 if e is inner or e.chars and (e.density >= threshold or e.tag == "h1")]
        chosen.update(e for e in blocks[dense[0]:dense[-1] + 1] if e is not inner and 2 * e.links <= e.chars)
    return chosen


def _blocks(element: Element, chosen: set[Element]) -> Iterator[str]:
    """The texts of the blocks inside the chosen elements, in page order."""
    line: list[str] = []
    todo: list[tuple[object, bool]] = [(element, element in chosen)]
    while todo:
        at, inside = todo.pop()
        if isinstance(at, str):
            if inside:
                line.append(at)
            continue
        if at is None or at.tag in BLOCKS:
            if text := " ".join("".join(line).split()):
                yield text
            line = []
        if at is None:
            continue
        if at.tag in ("br", "td", "th", "img"):
            line.append(" ")
        if at.tag in BLOCKS:
            todo.append((None, inside))
        todo.extend((p, inside or isinstance(p, Element) and p in chosen) for p in reversed(at.parts))
    if text := " ".join("".join(line).split()):
        yield text


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, each on one line, with an empty line between them.

    Character references are decoded and white space inside a block becomes one space.
    Reader comments are left out unless the page holds no other text.
    A null or empty page, or one without an article, gives an empty text.
    """
    html = html or ""
    # A tag that the page ends in is no text; the parser would try each "<" in it anew.
    unfinished = re.compile("<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    tree = _Tree()
    tree.feed(html[:unfinished.start()] if unfinished else html)
    tree.close()
    elements = _in_order(tree.root, lambda e: e.dropped)
    _weigh(elements)
    if any(e.names for e in elements):
        elements = _without_surroundings(elements)
        _weigh(elements)
    if not tree.root.chars:
        return ""
    return "\n\n".join(_blocks(tree.root, _article(elements)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to ``pages`` (html, ...), in place of html.

    Earlier columns of these names are replaced; all others are kept.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    pages = pages.withColumn("text", extract("html")).drop("html")
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(scan_table(spark, data_dir, "pages").select("page_id", "url", "html"))
