"""Main text of web pages, from the place where a site's pages keep it.

The pages of a host mostly share a template.  Each page scores its containers
by how much plain text they hold, and votes for the best one's path of tags
and classes, with numbers taken out.  Spark adds up the votes of each host.
Every page is then read again with its host's paths, best first; a page that
has none of them falls back on its own best container.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardrisk.llm.scratch import Scratch, broadcast_if_small
from cardrisk.llm.tokens import slices

#: A path is kept if it has one in so many votes of its host, so a host keeps that many at most.
SHARE = 100

#: A quote opens a value only after an equals sign.  Nothing is tried twice, so a page takes time in proportion to its length.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
#: Elements whose content is no markup, or is never shown.
_RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "select", "object", "canvas", "annotation", "xmp", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_SKIP = {"nav", "header", "footer", "aside", "form", "head", "button", "menu", "dialog", "fieldset"}
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_INLINE |= set("math semantics mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split())
_CLOSES_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: What a new element closes if it is still open, up to the element that holds its kind.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}
_CONTAINERS = {"article", "main", "section", "div", "td", "body"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A class, id or role marks what isn't the article if it consists of such words, and of words for places and boxes.
_BOILERPLATE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|masthead|notices?|popup|modal|overlay|newsletter|"
    r"subscribe|signup|login|share|sharing|social|related|recommended|widget|search|toolbar|complementary|contentinfo|alert"
)
#: Marks of text that can be longer than the article, so length doesn't speak against them.
_ADDED = re.compile(r"cookies?|consent|comments?|commentlist|disqus|replies|reply|respond")
_PLACE = re.compile(r"\d*|site|main|top|bottom|left|right|primary|secondary|global|list|box|bar|wrapper|container|section|area|body|links?|buttons?|items?|inner|posts?")


@lru_cache(10_000)
def _mark(name: str) -> int:
    """0 for a name that says nothing, 1 for boilerplate, 2 for added text such as comments."""
    parts = re.split("[_-]+", name.lower())
    kinds = [2 if _ADDED.fullmatch(x) else 1 if _BOILERPLATE.fullmatch(x) else 0 for x in parts]
    return max(kinds) if all(k or _PLACE.fullmatch(x) for k, x in zip(kinds, parts)) else 0


@dataclass(eq=False)
class Element:
    """An element of a page.  Its text is what is shown of the blocks from ``first`` to before ``last``."""

    tag: str
    path: str
    skip: bool
    up: Element | None = None
    mark: int = 0
    inline: bool = False
    first: int = 0
    last: int = 0
    shown: int = 0
    plain: int = 0
    score: float = 0.0


def _attributes(attributes: str) -> tuple[dict[str, str], int]:
    """Attributes by name, and the mark that class, id and role set."""
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    return found, max((_mark(x) for k in ("class", "id", "role") for x in found.get(k, "").split()), default=0)


def _open(tag: str, attributes: str, up: Element, block: int) -> Element:
    found, mark = _attributes(attributes)
    skip = tag in _SKIP and not (tag == "header" and up.tag in ("article", "main")) or "hidden" in found or found.get("aria-hidden") == "true"
    classes = ".".join(sorted(re.sub(r"\d+", "#", found.get("class", "")).lower().split()))
    # a digest, so that paths of deeply nested elements stay short
    path = hashlib.blake2b(f"{up.path}/{tag}.{classes}".encode(), digest_size=10).hexdigest()
    mark = 0 if tag in _HEADINGS or tag in ("html", "body") else mark
    return Element(tag, path, up.skip or skip, up, mark, up.inline or tag in _INLINE, block, block)


def _apply_marks(elements: list[Element]) -> None:
    """Skip what is marked, but for wrappers of the only article or of most of the page's text."""
    within = {id(e) for e in elements if e.mark == 2}
    total = elements[0].plain
    for e in elements[1:]:
        if id(e.up) in within:
            within.add(id(e))
        elif e.mark == 2:
            total -= e.plain
    articles = {id(e) for e in elements if e.tag in ("article", "main") and e.plain and not e.mark}
    under: set[int] = set()
    for e in elements:
        if e.tag in ("article", "main") or e.mark == 1 and 2 * e.plain > total:
            e.mark = 0
        if e.mark or id(e.up) in under:
            under.add(id(e))
    if articles <= under:
        for e in reversed(elements):
            if id(e) in articles:
                e.mark = 0
                articles.add(id(e.up))
    for e in elements[1:]:
        e.skip = e.skip or e.up.skip or e.mark > 0


def containers(page: str) -> tuple[list[Element], list[str]]:
    """The containers of a page that aren't boilerplate, in page order and with scores; and all blocks of text, empty if not shown."""
    root = here = Element("", "", False)
    elements, words, links, at, link = [root], [], 0, 0, 0
    blocks: list[tuple[Element, str, int]] = []
    opened: Counter[str] = Counter()

    def flush() -> None:
        nonlocal words, links
        text = " ".join("".join(words).split())
        if text and not here.skip:
            blocks.append((here, text, links))
            here.plain += max(len(text) - links, 0)
        words, links = [], 0

    def close(to: Element) -> None:
        nonlocal here
        flush()
        while here is not to:
            opened[here.tag] -= 1
            here.last, here = len(blocks), here.up

    def nearest(tags: set[str], border: set[str] = frozenset()) -> Element | None:
        if not any(opened[t] for t in tags):
            return None
        box = here
        while box is not None and box.tag not in tags:
            if box.tag in border:
                return None
            box = box.up
        return box

    def say(text: str) -> None:
        nonlocal links
        if text:
            text = html.unescape(text)
            words.append(text)
            links += len(text) * bool(link)

    end_of_tags = page.rfind(">")
    while at < len(page):
        m = _TOKEN.search(page, at) if at <= end_of_tags or "<!--" in page[at:] else None
        if m is None:
            say(page[at:])
            break
        say(page[at : m.start()])
        at = m.end()
        closing, tag = m[1], (m[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            link = 0 if closing else 1
        elif tag in _INLINE and not here.inline and not (m[3] and not closing and _attributes(m[3])[1]):
            if tag == "br":
                words.append(" ")
        elif closing:
            box = nearest({tag})
            if box is not None:
                close(box.up)
        elif tag not in _VOID:
            if tag in _CLOSES_P and (p := nearest({"p"}, _CONTAINERS | {"li", "table"})):
                close(p.up)
            if tag in _CLOSES and (old := nearest(*_CLOSES[tag])):
                close(old.up)
            flush()
            here = _open(tag, m[3], here, len(blocks))
            opened[tag] += 1
            elements.append(here)
        else:
            flush()
    close(root)
    root.last = len(blocks)
    for e in reversed(elements[1:]):
        e.up.plain += e.plain
    _apply_marks(elements)
    for box, text, links in blocks:
        if not box.skip:
            box.shown += 1
            box.score += (len(text) - 1.5 * links) * (1 if box.tag in ("p", "blockquote", "pre", "h1", "h2", "h3") else 0.5)
    for e in reversed(elements[1:]):
        e.up.shown += e.shown
        # each container passes on less, so that the innermost one with all the text wins
        e.up.score += e.score * (0.8 if e.tag in _CONTAINERS else 1)
    return [e for e in elements if not e.skip and e.shown and (e.tag in _CONTAINERS or e is root)], ["" if box.skip else text for box, text, _ in blocks]


def best_container(found: list[Element]) -> Element | None:
    """An article or main element with text, or else the container that scores most."""
    named = [e for e in found if e.tag in ("article", "main")]
    return max(named or found, key=lambda e: e.score, default=None)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        best = [best_container(containers(page or "")[0]) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_pydict({"host": batch.column("host"), "path": pa.array([b and b.path for b in best], pa.string()), "score": pa.array([float(b.score) if b else 0.0 for b in best])})


def main_text(page: str, paths: list[str]) -> str:
    """Blocks of the first of ``paths`` that the page has, one on each line."""
    found, blocks = containers(page)
    for path in paths:
        same = [e for e in found if e.path == path]
        if same:
            break
    else:
        same = [best] if (best := best_container(found)) else []
    kept, at = [], 0
    for e in same:  # in page order; one that lies within another adds nothing
        kept += [b for b in blocks[max(at, e.first) : e.last] if b]
        at = max(at, e.last)
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page or "", paths or []) for page, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist())]
        yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def extract_pages(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space.  Pages without html or
    without an article have an empty text.  Pages with no url vote together.
    Repeated rows each get a row; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = pages.select("host", "html").mapInArrow(_vote, "host string, path string, score double").where("path is not null")
    # a page's vote counts more the more text it found, but no single page outvotes many
    totals = votes.groupBy("host", "path").agg(F.sum(F.log1p(F.greatest("score", F.lit(0.0)))).alias("votes"))
    totals = scratch.save(totals, "votes")
    all_votes = totals.groupBy("host").agg(F.sum("votes").alias("all"))
    best = totals.join(broadcast_if_small(all_votes), "host").where(F.col("votes") * SHARE >= F.col("all"))
    order = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)
    winners = scratch.save(best.groupBy("host").agg(order.getField("path").alias("paths")), "paths")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(broadcast_if_small(winners, 100_000), "host", "left").mapInArrow(_extract, f"page_id {kind}, url string, text string")
