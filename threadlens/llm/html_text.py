"""Main text of web pages by tag-path ratios.

A page is cut into text blocks, each under its path of tags from the root.
Content repeats: paragraphs of an article share a path, and that path holds
much text and punctuation per block and few links.  For every path these
ratios are computed, smoothed over neighbouring blocks and multiplied; paths
above a threshold are content, and all their blocks are kept in page order.

So is what stands among them, such as titles and short last parts: all blocks of
the ``article`` or ``main`` element around nearly all content.  A page without
one gives all blocks of the smallest element that holds all content, but outside
the part with nearly all of it no menus, which are blocks that are mostly links.

Scripts and the like are never read.  Menus, headers, footers, sidebars, forms and
elements whose class or id names such a part (adverts, notices, comments) are left out
before the ratios are taken, but never an element around the article: a class often
tells what a page has (``has-sidebar``), and a form may wrap all of it.  Inside the
article only whole parts go by name, not headings or paragraphs.

Repeated rows are read each on their own.  A page is held whole, with some ten times its
size for its elements and blocks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.text_blocks import Block, with_text_results

# Elements that hold no text of the page.
HIDDEN = frozenset(
    "head script style noscript template iframe object svg canvas math button select textarea audio video".split()
)
# Elements left out with all they hold, unless they are around the article.
OUTSIDE = frozenset("nav header footer aside form dialog menu".split())
# Elements that only mark up text inside a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key ends open elements of its value.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"},
}
# Words in a class or id that name a part outside the article.
PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"nav\w*|menu|breadcrumbs?|header|masthead|footer|copyright|sidebar|widget|related|recommend\w*|share|sharing|"
    r"social|comments?|disqus|respond|replies|newsletter|subscribe|subscription|signup|login|pagination|pager|toolbar)"
    r"(?=$|[\s_-])",
    re.IGNORECASE,
)
# Inside the article a name counts only if all its words are of these: parts, and what they are made of.
PARTS_INSIDE = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent popup modal nav navigation breadcrumb "
    "breadcrumbs sidebar widget widgets related recommended recommendations share sharing social comment comments disqus respond "
    "replies newsletter subscribe subscription signup login pagination pager toolbar".split()
)
MADE_OF = frozenset(
    "area bar block body box button buttons container content form group icons inner item items link links list post posts "
    "section slot thread top bottom unit wrap wrapper".split()
)
TEXT_LEVEL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead blockquote pre figcaption caption".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_MARKS = re.compile(r"[.,;:!?…。，！？]")
SHARE_OF_BEST = 0.15
HELD_SHARE = 0.9
LEAST_LEFT = 0.05
CONTAINERS = frozenset("article main div section td body".split())


class _Element:
    __slots__ = ("tag", "parent", "path", "names", "hidden", "part", "inside", "out", "size", "held")

    def __init__(self, tag: str, parent: _Element | None, path: int, names: str = ""):
        self.tag, self.parent, self.path, self.names = tag, parent, path, names
        self.hidden = tag in HIDDEN or bool(parent and parent.hidden)
        self.part = self.inside = self.out = False
        self.size = self.held = 0


def _speaks_of_part(names: str) -> bool:
    """Whether a class or id names a part outside the article and nothing else."""
    words = [re.split("[-_]+", name.lower()) for name in names.split()]
    return any(not PARTS_INSIDE.isdisjoint(name) and all(w in PARTS_INSIDE or w in MADE_OF for w in name) for name in words)


def _is_part(element: _Element) -> bool:
    if element.tag in ("", "html", "body", "main"):
        return False
    by_name = _speaks_of_part if element.tag in TEXT_LEVEL else PARTS.search
    return element.tag in OUTSIDE or bool(element.names and by_name(element.names))


def _mark_parts(elements: list[_Element]) -> None:
    """Set ``out`` on all elements that are in a part outside the article; parents come first."""
    near: dict[_Element, _Element | None] = {}  # the closest part around each element
    alone: dict[_Element | None, int] = defaultdict(int)  # characters by closest part
    own = {e: e.size for e in elements}
    for e in reversed(elements[1:]):
        e.parent.size += e.size
    for e in elements:
        e.part = _is_part(e)
        near[e] = e if e.part else near.get(e.parent)
        alone[near[e]] += own[e]

    articles = [e for e in elements if e.tag in ("article", "main") and not e.part and e.size > LEAST_LEFT * elements[0].size]
    article = max(articles, key=lambda e: (near[e] is None or not near[e].names, e.tag == "article", e.size), default=None)
    if article:
        article.inside = True
        e = article
        while e:
            e.part, e = False, e.parent
    else:
        # Without an article, a form or named part stays if hardly anything would be left without it.
        left = alone[None]
        doubtful = [e for e in elements if e.part and e.tag not in OUTSIDE - {"form"}]
        for e in sorted(doubtful, key=lambda e: -e.size):
            if left >= LEAST_LEFT * e.size:
                break
            e.part = False
            left += alone[e]
    for e in elements[1:]:
        if e.parent.inside:
            e.inside = True
            e.part = e.tag in OUTSIDE or (e.tag not in TEXT_LEVEL and _speaks_of_part(e.names))
        e.out = e.parent.out or e.part


def text_blocks(html: str) -> list[tuple[_Element, str, int]]:
    """The blocks of a page outside HIDDEN and its parts: element, text and characters in links."""
    root = here = _Element("", None, 0)
    elements, found = [root], []
    paths: dict[tuple[int, str], int] = {}
    still_open: dict[str, int] = defaultdict(int)
    parts: list[str] = []
    links = link_chars = 0

    def flush() -> None:
        nonlocal link_chars
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text and not here.hidden:
                found.append((here, text, min(link_chars, len(text))))
                here.size += len(text)
            parts.clear()
        link_chars = 0

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            link_chars += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        closing, rest = token[2] or token[5], token[4] or token[7] or ""
        if tag in VOID:
            if tag == "hr":
                flush()
            else:
                parts.append(" " if tag == "br" else "")
        elif tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
        elif closing:
            flush()
            links = 0
            while still_open[tag]:
                still_open[here.tag] -= 1
                done, here = here, here.parent
                if done.tag == tag:
                    break
        else:
            flush()
            links = 0
            ends = ENDS.get(tag, ())
            while here.tag in ends or here.tag == "p":  # a block never stands inside a paragraph
                still_open[here.tag] -= 1
                here = here.parent
            names = " ".join("".join(m) for m in _NAMES.findall(rest)) if "=" in rest else ""
            if not rest.endswith("/") or tag not in ("svg", "iframe"):
                here = _Element(tag, here, paths.setdefault((here.path, tag), len(paths) + 1), names)
                elements.append(here)
                still_open[tag] += 1
    parts.append(html[at:])
    flush()
    _mark_parts(elements)
    return [block for block in found if not block[0].out]


def path_scores(blocks: list[tuple[_Element, str, int]]) -> dict[int, float]:
    """For each tag path the product of its smoothed text and punctuation ratios."""
    sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(4))
    for element, text, links in blocks:
        sums[element.path] += (1, len(text), len(_MARKS.findall(text)), links)
    text_ratio = np.array([sums[e.path][1] / sums[e.path][0] for e, _, _ in blocks])
    mark_ratio = np.array([1 + sums[e.path][2] / sums[e.path][0] for e, _, _ in blocks])
    smooth = lambda x: np.convolve(np.pad(x, 1, "edge"), [0.25, 0.5, 0.25], "valid")
    fused = smooth(text_ratio) * smooth(mark_ratio)
    scores: dict[int, list[float]] = defaultdict(list)
    for (element, _, _), score in zip(blocks, fused, strict=True):
        scores[element.path].append(score * (1 - sums[element.path][3] / sums[element.path][1]))
    return {path: float(np.mean(x)) for path, x in scores.items()}


def _holder(element: _Element, size: float) -> _Element:
    """The smallest container around ``element`` that holds ``size`` characters of content."""
    while element.parent and (element.held < size or element.tag not in CONTAINERS):
        element = element.parent
    return element


def _within(element: _Element | None, outer: _Element | None) -> bool:
    while element and element is not outer:
        element = element.parent
    return element is not None


def main_text(html: str) -> str:
    """The article's blocks, joined by line feeds; empty if the page has none."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    scores = path_scores(blocks)
    least = SHARE_OF_BEST * max(scores.values())
    content = [(e, len(text)) for e, text, _ in blocks if scores[e.path] >= least]
    total = sum(size for _, size in content)
    for element, size in content:
        while element:
            element.held += size
            element = element.parent
    best = max(content, key=lambda x: x[1])[0]
    most, every = _holder(best, HELD_SHARE * total), _holder(best, total)
    article = most
    while article and article.tag not in ("article", "main"):
        article = article.parent

    def kept(element: _Element, text: str, links: int) -> bool:
        if scores[element.path] >= least or _within(element, article or most):
            return True
        return article is None and 2 * links <= len(text) and _within(element, every)

    return "\n".join(text for element, text, links in blocks if kept(element, text, links))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Append ``text``, the main text of the whole page; a null page has an empty one.

    Other columns pass through; an input column named ``text`` gives way.
    """

    def run(block: Block) -> list:
        return [[main_text(block.text(r).decode("utf-8", "replace")) for r in range(block.rows)]]

    return with_text_results(pages, html, T.StructType([T.StructField("text", T.StringType())]), run)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
