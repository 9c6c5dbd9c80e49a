"""Main text of web pages, by boosted trees over the elements of a page and a consistent choice over its tree.

Every block element gets features: its tag, words in its class, id and role, text and link density of its subtree, depth,
place on the page and how it compares with its siblings. Boosted trees turn them into the probability that the element
is part of the article. Then the most likely consistent labelling of the whole tree is found: below an element that is not
part of the article nothing is, and leaving the article again inside it takes strong evidence.

The trees learn from pages of the corpus that mark their article with <article> or <main>, both as they are and rebuilt with other
markup (plain div elements, other class names, notices, comments and forms around the text), so that they don't rely on such marks.
"""

from __future__ import annotations

import html as html_lib
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm import text as tx
from lockstep.llm.boosting import BoostedTrees
from lockstep.llm.sampling import sample_rows

#: Elements whose content is never running text.
SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in
           "script style noscript template title textarea select button svg iframe object math canvas audio video".split()}
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
                   "sub sup time tt u var wbr nobr input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a new one of the same group ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
TAG_GROUPS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer", "address"}, {"aside", "dialog"}, {"form", "fieldset"}, {"p", "blockquote", "pre"},
              {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol", "dl", "dd", "dt"}, {"div", "section"}, {"table", "tbody", "tr", "td", "th"}]
#: Words in class, id and role that tend to mark what surrounds an article, and what belongs to it.
AROUND = frozenset("ad ads advert advertisement adverts author-box banner bar breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright "
                   "dialog discussion disqus dropdown footer form gdpr header legal links login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
                   "privacy promo promoted recommended related replies reply search share sharing sidebar signup site skip social sponsor sponsored subscribe "
                   "tags toolbar top trending widget".split())
WITHIN = frozenset("article articlebody blog body content entry main news page post prose story text".split())
#: A comment, a tag, a declaration, or one cut off by the end. Of a tag whose quotes hide a "<" or ">", only the beginning.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]{0,99}+)((?:[^<>"']++|"[^"<>]*+"|'[^'<>]*+')*+)(>?)
                       |<[!?][^>]*+(?:>|\Z)""", re.S | re.X)
UNQUOTED = re.compile(r"""[^<>"']*+""")
WITHOUT_QUOTES = re.compile(r"[^<>]*+(?:>|\Z)")
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+")


@dataclass
class Element:
    """A block element: its place in the tree, and the text and link characters in it."""

    tag: str
    parent: int
    depth: int
    around: int = 0
    within: int = 0
    blocks: list[int] = field(default_factory=list)
    children: list[int] = field(default_factory=list)
    chars: int = 0
    links: int = 0
    stops: int = 0
    elements: int = 1


def tag_end(page: str, at: int, known: dict[int, int]) -> int:
    """Where the tag with attributes from ``at`` on ends, or -1 if no ">" outside quotes ends it.

    ``known`` keeps the result for every opening quote met on a page, so each is followed once and a page takes linear time.
    """
    passed = []
    while True:
        at = UNQUOTED.match(page, at).end()
        if at in known or at == len(page) or page[at] in "<>":
            end = known[at] if at in known else at + 1 if page[at:at + 1] == ">" else -1
            break
        passed.append(at)
        at = page.find(page[at], at + 1) + 1
        if not at:
            end = -1
            break
    known.update(dict.fromkeys(passed, end))
    return end


def tokens(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """(start, end, slash, tag, attributes) of everything that is not text; ``tag`` is empty for what is no element or a skipped one."""
    known, at = {}, 0
    while m := TOKEN.search(page, at):
        at = m.end()
        if not m[2]:
            yield m.start(), at, "", "", ""
            continue
        tag, attributes = m[2].lower(), m[3]
        if not m[4]:
            at = tag_end(page, m.end(2), known)
            if at < 0:
                rest = WITHOUT_QUOTES.match(page, m.end(2))
                if not rest:  # a "<" in the text
                    at = m.start() + 1
                    continue
                at = rest.end()
                if page[at - 1] != ">":
                    yield m.start(), at, "", "", ""
                    continue
            attributes = page[m.end(2):at - 1]
        if tag in SKIPPED and not m[1]:
            end = SKIPPED[tag].search(page, at)
            at, tag = end.end() if end else len(page), ""
        yield m.start(), at, m[1], tag, attributes


def parse(page: str) -> tuple[list[Element], list[str]]:
    """Block elements in page order (the first is the page itself) and text blocks with references decoded and white space made single."""
    elements, blocks = [Element("", -1, 0)], []
    open_, parts, links, in_link = [0], [], 0, 0

    def flush() -> None:
        nonlocal parts, links
        text = " ".join("".join(parts).split())
        if text:
            owner = elements[open_[-1]]
            owner.blocks.append(len(blocks))
            owner.chars += len(text)
            owner.links += min(links, len(text))
            owner.stops += text.count(". ") + text.count(", ") + text.endswith((".", "!", "?"))
            blocks.append(text)
        parts, links = [], 0

    at = 0
    for start, end, slash, tag, attributes in tokens(page):
        if start > at:
            text = html_lib.unescape(page[at:start])
            parts.append(text)
            links += len(text) if in_link else 0
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if slash else 1
            continue
        flush()
        in_link = 0
        if slash:
            for i in range(len(open_) - 1, 0, -1):
                if elements[open_[i]].tag == tag:
                    del open_[i:]
                    break
        elif tag not in VOID:
            if elements[open_[-1]].tag == "p":  # a block ends an open paragraph
                open_.pop()
            ends, walls = CLOSES.get(tag, ()), CONTAINERS.get(tag, ())
            for i in range(len(open_) - 1, 0, -1) if ends else ():
                if elements[open_[i]].tag in walls:
                    break
                if elements[open_[i]].tag in ends:
                    del open_[i:]
                    break
            names = {x for a in ATTRIBUTE.finditer(attributes) for x in NAME_PART.findall((a[1] or a[2] or a[3] or "").lower())} if attributes else ()
            parent = open_[-1]
            elements.append(Element(tag, parent, elements[parent].depth + 1, len(AROUND.intersection(names)), len(WITHIN.intersection(names))))
            elements[parent].children.append(len(elements) - 1)
            open_.append(len(elements) - 1)
    parts.append(html_lib.unescape(page[at:]))
    flush()
    for e in reversed(elements[1:]):
        up = elements[e.parent]
        up.chars, up.links, up.stops, up.elements = up.chars + e.chars, up.links + e.links, up.stops + e.stops, up.elements + e.elements
    return elements, blocks


def element_features(elements: list[Element]) -> list[list[float]]:
    """One row per element."""
    out, total, before = [], max(1, elements[0].chars), 0
    marks = [(0, 0, 0)] * len(elements)  # of the elements above: article, around, within
    tags = [Counter(elements[c].tag for c in e.children) for e in elements]
    for i, e in enumerate(elements):
        up = elements[e.parent] if i else e
        above = marks[e.parent] if i else (0, 0, 0)
        marks[i] = (above[0] or e.tag in TAG_GROUPS[0], above[1] + e.around, above[2] + e.within)
        siblings = max(1, len(up.children))
        out.append([*(e.tag in group for group in TAG_GROUPS), e.around, e.within, above[0], above[1], above[2], e.depth, log1p(e.chars), log1p(e.chars / e.elements),
                    e.links / max(1, e.chars), 100 * e.stops / (e.chars + 50), e.chars / total, before / total, log1p(siblings), e.chars * siblings / (up.chars + 1),
                    up.links / max(1, up.chars), log1p(up.chars), tags[e.parent if i else 0][e.tag] / siblings])
        before += e.chars if not e.children else 0
    return out


def choose(elements: list[Element], likely: np.ndarray, leave: float = 3.0, enter: float = 0.7) -> list[bool]:
    """For each element, whether its own text is part of the article, under the most likely consistent labelling.

    An element is inside the article, outside it with everything below, or (above the article) undecided. ``enter`` is the cost of an
    undecided element and ``leave`` that of one outside whose parent is inside.
    """
    n = len(elements)
    p = np.clip(likely, 0.001, 0.999)
    inside, outside, undecided = np.log(p), np.log(1 - p), np.full(n, -enter)
    for i in range(n - 1, 0, -1):
        up = elements[i].parent
        inside[up] += max(inside[i], outside[i] - leave)
        outside[up] += outside[i]
        undecided[up] += max(inside[i], outside[i], undecided[i])
    state, own = [""] * n, [False] * n
    for i, e in enumerate(elements):
        above = state[e.parent] if i else "undecided"
        options = {"outside": outside[i] - (leave if above == "inside" else 0)}
        if above != "outside":
            options["inside"] = inside[i]
        if above == "undecided":
            options["undecided"] = undecided[i]
        state[i] = max(options, key=options.get)
        own[i] = state[i] == "inside" or state[i] == "undecided" and p[i] > 0.5
    return own


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, one per line."""
    parsed = [parse(page) for page in pages]
    rows = [row for elements, _ in parsed for row in element_features(elements)]
    likely, at, out = trees.predict(np.array(rows, float)), 0, []
    for elements, blocks in parsed:
        own = choose(elements, likely[at:at + len(elements)])
        at += len(elements)
        out.append("\n".join(blocks[b] for b in sorted(b for e, mine in zip(elements, own, strict=True) if mine for b in e.blocks)))
    return out


def article_marks(elements: list[Element], tags: set[str]) -> list[bool | None]:
    """Whether each element lies in one of ``tags``; None for those that hold both kinds."""
    marks: list[bool | None] = [False] * len(elements)
    for i, e in enumerate(elements):
        marks[i] = e.tag in tags or i > 0 and marks[e.parent] is True
    for i in range(len(elements) - 1, 0, -1):
        if marks[i] is not False and marks[elements[i].parent] is False:
            marks[elements[i].parent] = None
    return marks


def rebuilt_page(blocks: list[str], words: list[str], rng: random.Random) -> str:
    """The text of an article in another layout; <x-article> marks it for learning and is taken for a div."""
    say = lambda low, high: html_lib.escape(" ".join(rng.choice(words) for _ in range(rng.randint(low, high))))
    name = lambda options: rng.choice([f' class="{rng.choice(options)}"', f' id="{rng.choice(options)}"', f' class="{rng.choice(options)} x{rng.randint(1, 9)}"', ""])
    tag = lambda own: rng.choice(["div", "div", own])
    links = lambda n: "<ul>" + "".join(f'<li><a href="/{i}">{say(1, 3)}</a></li>' for i in range(n)) + "</ul>"

    def part(own: str, options: list[str], content: str) -> str:
        t = tag(own)
        return f"<{t}{name(options) if t == own else f' class="{rng.choice(options)}"'}>{content}</{t}>"

    heading = f"<h1>{say(3, 9)}</h1>" if rng.random() < 0.7 else ""
    body = "".join(f"<h2>{html_lib.escape(b)}</h2>" if len(b) < 30 and rng.random() < 0.3 else f"<li>{html_lib.escape(b)}</li>" if rng.random() < 0.05 else f"<p>{html_lib.escape(b)}</p>" for b in blocks)
    comments = part("section", ["comments", "discussion", "replies", "comment-list"], f"<h3>{say(1, 2)}</h3>" + "".join(f'<div class="comment"><p>{say(3, 40)}</p></div>' for _ in range(rng.randint(1, 6))))
    extras = [part("aside", ["ad", "advert", "promo", "sponsored", "banner"], say(3, 25)), part("aside", ["related", "recommended", "share", "newsletter"], links(rng.randint(2, 6))), comments]
    inner = "".join(x for x in extras if rng.random() < 0.2)
    top = [part("header", ["header", "site-header", "masthead", "top"], f"<div>{say(1, 5)}</div>" + links(rng.randint(0, 4))), part("nav", ["nav", "menu", "navbar", "breadcrumb"], links(rng.randint(2, 12))),
           part("div", ["cookie-notice", "cookie-banner", "consent", "notice"], f"<p>{say(6, 40)}</p>")]
    below = [part("aside", ["sidebar", "widget", "related"], f"<h3>{say(1, 3)}</h3>" + links(rng.randint(2, 9)) + f"<p>{say(3, 30)}</p>"), comments,
             part("form", ["search", "subscribe", "login", "newsletter"], f"<p>{say(2, 12)}</p><input>"), part("footer", ["footer", "copyright", "site-footer", "legal"], f"<p>{say(3, 30)}</p>" + links(rng.randint(0, 5)))]
    article = f"<x-article{name(['article', 'content', 'post', 'entry-content', 'story', 'main-text'])}>{heading}{body}</x-article>{inner}"
    wrap = rng.choice(["{}", "<div>{}</div>", '<div class="wrapper"><div class="row">{}</div></div>', '<div id="page">{}</div>'])
    return "<html><body>" + "".join(x for x in top if rng.random() < 0.6) + wrap.format(article) + "".join(x for x in below if rng.random() < 0.6) + "</body></html>"


def fit_trees(pages: list[str], seed: int = 5) -> BoostedTrees:
    """Learn from pages that mark their article; without any, from layouts filled with plain words."""
    rng, rows, marks = random.Random(seed), [], []

    def learn(page: str, tags: set[str]) -> list[str]:
        elements, blocks = parse(page)
        own = article_marks(elements, tags)
        for e in elements:
            e.tag = "div" if e.tag == "x-article" else e.tag
        for row, mark, e in zip(element_features(elements), own, elements, strict=True):
            if mark is not None and e.chars:
                rows.append(row)
                marks.append(mark)
        return [blocks[b] for mark, e in zip(own, elements, strict=True) if mark for b in e.blocks]

    texts = [blocks for page in pages if (blocks := learn(page, TAG_GROUPS[0]))] or [["This is a paragraph of plain words, and it ends here."] * 5]
    words = [w for blocks in texts[:200] for b in blocks[:5] for w in b.split()[:50]]
    for i in range(max(600, len(texts))):
        learn(rebuilt_page(texts[i % len(texts)], words, rng), {"x-article"})
    return BoostedTrees().fit(np.array(rows, float), np.array(marks, float))


def fit(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", max_pages: int = 600, max_chars: int = 20_000) -> BoostedTrees:
    """Fit on about ``max_pages`` pages of up to ``max_chars`` characters, chosen by a hash of their ids."""
    chosen = sample_rows(pages, id_column, max_pages, 1).filter(F.length(html_column) <= max_chars)
    return fit_trees(sorted(r[0] for r in chosen.select(html_column).toLocalIterator()))


def extract(pages: DataFrame, trees: BoostedTrees, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, url, text) of every row; the text is empty where a page has none or is NULL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200)
                texts = main_texts([x or "" for x in rows.column(2).to_pylist()], trees)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())], [id_column, url_column, "text"])

    rows = pages.select(F.col(id_column), F.col(url_column).cast("string"), F.col(html_column).cast("string"))
    return tx.small_batches(rows).mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, `{url_column}` string, text string")
