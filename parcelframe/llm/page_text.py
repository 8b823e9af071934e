"""Main text of web pages by a minimum cut.

A page becomes a row of sections: neighbouring text blocks of one container.  Signs such
as tag, class names, length and links give each section a cost for being content and one
for being boilerplate.  Sections that follow each other or share a container pay for
being told apart.  The cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelframe.llm.text import annotate

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | <[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
NAME = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements and words of class, id or role that mark what is not the article.
BOILERPLATE_TAGS = frozenset("nav footer aside button menu dialog head".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promotion related reply replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
FORM_TAGS = frozenset(("form", "fieldset"))  # some sites wrap the whole page in one, so they only raise a doubt
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_NAMES = frozenset("article content entry main post story".split())
LAYOUT_NAMES = frozenset("has no with without".split())  # "with-sidebar" tells what stands beside the text
CLOSED_BY = {"p": frozenset("p ul ol div table article section aside nav footer header form h1 h2 h3 h4 h5 h6 pre "
                            "blockquote".split()),
             "li": frozenset(["li"]), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")),
             "tr": frozenset(["tr"]), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd"))}

REFUSED = 1000.0  # cost that no neighbourhood outweighs
DOUBT = 6.0  # cost of a boilerplate name, for texts of up to LONG words; it falls as they grow
LONG = 100
NEIGHBOUR, SAME_CONTAINER = 0.5, 1.0


@dataclass
class Element:
    tag: str
    number: int
    refused: bool = False
    doubts: int = 0
    wanted: bool = False


@dataclass
class Section:
    container: int
    refused: bool
    doubts: int
    wanted: bool
    blocks: list[str] = field(default_factory=list)
    size: int = 0
    linked: int = 0


def open_element(tag: str, attributes: str, number: int, parent: Element) -> Element:
    """The element with its signs and those it takes over from its parent.

    Boilerplate names add up along the way down; an article or main element takes one back.
    """
    hidden = named = False
    doubted = tag in FORM_TAGS
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        hidden |= key == "hidden" or key == "aria-hidden" and value == "true"
        if key in ("class", "id", "role") and tag not in ("html", "body"):  # their names describe the site
            for words in map(NAME.findall, value.split()):
                if words and words[0] not in LAYOUT_NAMES:
                    boilerplate = not BOILERPLATE_NAMES.isdisjoint(words)
                    doubted |= boilerplate
                    named |= not boilerplate and not CONTENT_NAMES.isdisjoint(words)
    refused = hidden or tag in BOILERPLATE_TAGS or tag == "header" and not parent.wanted
    return Element(tag, number, parent.refused or refused,
                   max(parent.doubts + doubted - (tag in CONTENT_TAGS), 0),
                   tag in CONTENT_TAGS or named or parent.wanted and not doubted)


def sections(page: str) -> list[Section]:
    """Text blocks in page order, gathered while container and signs stay the same."""
    found: list[Section] = []
    stack = [Element("", 0)]
    pieces: list[str] = []
    linked = links = at = count = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            holders = [e for e in stack if e.tag not in INLINE]
            block = holders[-1]
            container = holders[-2] if len(holders) > 1 and block.tag in CLOSED_BY or re.fullmatch("h[1-6]", block.tag) \
                else block
            key = (container.number, stack[-1].refused, stack[-1].doubts, stack[-1].wanted)
            if not found or (found[-1].container, found[-1].refused, found[-1].doubts, found[-1].wanted) != key:
                found.append(Section(*key))
            found[-1].blocks.append(text)
            found[-1].size += len(text)
            found[-1].linked += min(linked, len(text))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) if links else 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag not in INLINE:
            flush() if tag != "br" else pieces.append(" ")
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth and not (tag in INLINE and any(e.tag not in INLINE for e in stack[depth + 1:])):
                del stack[depth:]
        elif tag not in VOID:
            for i in range(len(stack) - 1, 0, -1):
                if tag in CLOSED_BY.get(stack[i].tag, ()):
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE:
                    break
            count += 1
            stack.append(open_element(tag, token["attributes"], count, stack[-1]))
        links = sum(e.tag == "a" for e in stack) if tag == "a" or token["end"] else links
    if at < len(page):
        add(page[at:])
    flush()
    return found


def content_odds(section: Section) -> float:
    """How much cheaper it is to call the section content than boilerplate."""
    if section.refused:
        return -REFUSED
    words = sum(b.count(" ") + 1 for b in section.blocks)
    return (3.0 if section.wanted else -1.0) + min(words / 12, 4.0) - 6.0 * section.linked / section.size \
        - DOUBT * section.doubts / max(words / LONG, 1.0)


def source_side(pull: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: which nodes stay with the source.

    A positive ``pull`` ties a node to the source, a negative one to the sink.  Flow is
    pushed along all shortest paths at once, then along the next longer ones, until none is left.
    """
    n = len(pull)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]

    def tie(a: int, b: int, there: float, back: float) -> None:
        room[a][b] = room[a].get(b, 0.0) + there
        room[b][a] = room[b].get(a, 0.0) + back

    for i, x in enumerate(pull):
        tie(source, i, x, 0.0) if x > 0 else tie(i, sink, -x, 0.0)
    for a, b, x in ties:
        tie(a, b, x, x)
    ways = [list(x) for x in room]
    while True:
        steps = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for b in ways[a]:
                if room[a][b] > 1e-9 and b not in steps:
                    steps[b] = steps[a] + 1
                    queue.append(b)
        if sink not in steps:
            return [i in steps for i in range(n)]
        tried = [0] * (n + 2)  # ways of each node that lead no further
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                path = [source]
                continue
            while tried[a] < len(ways[a]):
                b = ways[a][tried[a]]
                if room[a][b] > 1e-9 and steps.get(b) == steps[a] + 1:
                    path.append(b)
                    break
                tried[a] += 1
            else:
                path.pop()
                if path:
                    tried[path[-1]] += 1


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by one space."""
    found = sections(page or "")
    last: dict[int, int] = {}
    ties = []
    for i, section in enumerate(found):
        if i:
            ties.append((i - 1, i, NEIGHBOUR))
        if section.container in last:
            ties.append((last[section.container], i, SAME_CONTAINER))
        last[section.container] = i
    keep = source_side([content_odds(s) for s in found], ties)
    return " ".join(b for s, kept in zip(found, keep) if kept for b in s.blocks)


def extract(pages: DataFrame, keep: list[str], page: str = "html") -> DataFrame:
    """``document`` (the columns ``keep``) and ``found``: text and n_chars, for every row.

    Null and empty pages have an empty text; repeated rows are extracted alike.
    """

    def make():
        def apply(column):
            texts = [main_text(x) for x in column.to_pylist()]
            return [pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]

        return apply

    return annotate(pages, page, keep, "text string, n_chars long", make)


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    found = extract(spark.read.parquet(f"{source_dir}/pages.parquet"), ["page_id", "url"])
    return found.select("document.*", "found.*")
