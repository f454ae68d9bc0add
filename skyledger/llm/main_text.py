"""The main text of web pages, cut from its surroundings by a minimum cut.

A page is a row of text blocks, gathered into sections by the element that
holds them. A classifier gives each section a cost for being called content and one
for being called boilerplate; sections that follow each other, or stand in the
same element, cost something if they are told apart. The cheapest labelling is a
minimum cut of this graph, found by maximum flow.

The classifier starts from fixed weights. Pages that name their parts by themselves
(article, nav, footer and so on) refine them, from features that do not use those
names, and so also serve pages that use none.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("head title script style noscript template svg iframe object canvas audio video select option datalist textarea button annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
    " math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
CONTENT = frozenset(("article", "main"))
SURROUNDING = frozenset(("nav", "footer", "aside", "header", "menu", "dialog"))
#: Words in class, id or role by which pages mark what is not their text.
MARKS = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|gdpr|header|login|masthead|menu|modal"
    r"|nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
#: Elements that gather no blocks of their own: the element around them holds what they hold.
PARAGRAPHS = frozenset("p li ul ol h1 h2 h3 h4 h5 h6".split())
#: Elements to fill in; a form with more words than this for each of them, and one more, is a wrapper round a page.
FIELDS = frozenset(("input", "select", "textarea"))
WORDS_PER_FIELD = 25
#: Cost of telling neighbours and siblings apart, and the most that the classifier's score can cost.
NEIGHBOUR, SIBLING, MOST_SCORE = 0.5, 0.25, 4.0
#: Cost of going against what the page itself says: for a long text, and what a short one adds. The
#: features of a few words say little; those of a long text outweigh a name that only describes the layout.
NAMED, NAMED_SHORT, SHORT_WORDS = 2.0, 5.0, 25

#: Weights of the features before any page has refined them, in the order of section_features: text in
#: long blocks that holds much of the page is content, links are not; depth and place say nothing yet.
START_WEIGHTS = (-3.5, 0.3, 0.8, -4.0, 0.1, 3.0, 0.0, 0.0)
#: How many sections it takes to move the weights far from these.
START_SECTIONS = 10


@dataclass
class Section:
    """Blocks in a row that the same element holds."""

    holder: int
    named: int  # 1 content, -1 boilerplate, 0 unsaid
    depth: int
    form: int  # number of the form around it, 0 if none
    blocks: list[str] = field(default_factory=list)
    linked: int = 0


@dataclass(slots=True)
class _Element:
    """An open element, with what holds for all text in it."""

    name: str = ""
    said: int = 0
    holder: int = 0
    depth: int = 0
    form: int = 0


class _Reader(HTMLParser):
    """Gathers the sections of a page. Unclosed elements end with the element around them.

    What an element passes on is kept with it, so deep nesting costs no more than flat text.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element()]
        self.count: Counter[str] = Counter()  # open elements by name
        self.sections: list[Section] = []
        self.text: list[str] = []
        self.fields: Counter[int] = Counter()  # by form
        self.hidden = self.links = self.linked = self.elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        around = self.open[-1]
        if tag in FIELDS and ("type", "hidden") not in attrs:
            self.fields[around.form] += 1
        if tag in VOID:
            return
        self.elements += 1
        said = around.said if tag in INLINE else self.said_by(tag, attrs)
        form = self.elements if tag == "form" else 0 if tag in CONTENT else around.form
        holds = tag not in INLINE and tag not in PARAGRAPHS
        self.open.append(_Element(tag, said, self.elements if holds else around.holder, around.depth + holds, form))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def said_by(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """What the page says of the text in a new element: as Section.named.

        An article or main element ends what the class of an outer element says,
        but not within another article, where it is a comment or a reference. One
        that is marked itself says nothing.
        """
        outer = self.open[-1].said
        if outer < 0 and tag not in CONTENT:
            return outer
        within = lambda names: any(self.count[name] for name in names)
        marked = tag not in ("html", "body") and any(v and MARKS.search(v) for k, v in attrs if k in ("class", "id", "role"))
        if tag in CONTENT:
            if outer < 0 and (marked or self.count["article"] or within(SURROUNDING)):
                return outer
            return 0 if marked else 1
        if marked or (tag in SURROUNDING and not (tag == "header" and within(CONTENT))):
            return -1
        return outer

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        while self.count[tag]:
            name = self.open.pop().name
            self.count[name] -= 1
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) * (self.links > 0)

    def end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        linked, self.text, self.linked = self.linked, [], 0
        if not block:
            return
        at = self.open[-1]  # the element around the paragraph or list item holds the block
        last = self.sections[-1] if self.sections else None
        if last is None or (last.holder, last.named, last.form) != (at.holder, at.said, at.form):
            last = Section(at.holder, at.said, at.depth, at.form)
            self.sections.append(last)
        last.blocks.append(block)
        last.linked += linked

    def without_forms(self) -> list[Section]:
        """The sections less those in forms, unless a form wraps a page. An article in a form is not part of it."""
        words: Counter[int] = Counter()
        for s in self.sections:
            words[s.form] += sum(b.count(" ") + 1 for b in s.blocks)
        return [s for s in self.sections if not s.form or words[s.form] > WORDS_PER_FIELD * (self.fields[s.form] + 1)]


def read_sections(html: str) -> list[Section]:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.without_forms()


def section_features(sections: list[Section]) -> np.ndarray:
    """Size, links, sentences, depth and place of each section; no names of elements."""
    whole = sum(len(b) for s in sections for b in s.blocks) or 1
    rows = []
    for k, s in enumerate(sections):
        size = sum(map(len, s.blocks))
        words = sum(b.count(" ") + 1 for b in s.blocks)
        stops = sum(b.count(". ") + b.endswith((".", "!", "?", "…")) for b in s.blocks)
        rows.append((1.0, math.log(words), math.log(words / len(s.blocks)), min(s.linked / size, 1.0), stops / len(s.blocks), size / whole, k / len(sections), min(s.depth, 10) / 10))
    return np.array(rows).reshape(len(rows), 8)


def content_side(content: list[float], other: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    ``content`` and ``other`` are the capacities from the source and to the
    sink, ``edges`` join nodes both ways. In each round all shortest paths are
    filled at once, so that pages with many sections take few rounds.
    """
    n = len(content)
    source, sink = n, n + 1
    # an edge and the way back follow each other, so that e ^ 1 is the other way
    arcs: list[list[int]] = [[] for _ in range(n + 2)]
    target: list[int] = []
    room: list[float] = []
    both = [(source, k, content[k] - min(content[k], other[k]), 0.0) for k in range(n)]
    both += [(k, sink, other[k] - min(content[k], other[k]), 0.0) for k in range(n)]
    for a, b, there, back in both + [(a, b, c, c) for a, b, c in edges]:
        for x, y, free in ((a, b, there), (b, a, back)):
            arcs[x].append(len(target))
            target.append(y)
            room.append(free)
    while True:
        level = {source: 0}
        queue = [source]
        for a in queue:
            for e in arcs[a]:
                if room[e] > 1e-9 and target[e] not in level:
                    level[target[e]] = level[a] + 1
                    queue.append(target[e])
        if sink not in level:
            return [k in level for k in range(n)]
        untried = [list(a) for a in arcs]
        path: list[int] = []
        while True:
            a = target[path[-1]] if path else source
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path = path[: next(k for k, e in enumerate(path) if room[e] <= 1e-9)]
            elif untried[a]:
                e = untried[a][-1]
                if room[e] > 1e-9 and level.get(target[e]) == level[a] + 1:
                    path.append(e)
                else:
                    untried[a].pop()
            elif path:
                untried[target[path.pop() ^ 1]].pop()
            else:
                break


def extract(html: str, weights: np.ndarray) -> str:
    """The blocks labelled content, in page order, joined by one space.

    Where the cut leaves nothing, the most likely section stays that the page does
    not name and that is not mostly links: articles of a single sentence look like little.
    """
    sections = read_sections(html)
    if not sections:
        return ""
    features = section_features(sections)
    names = NAMED + NAMED_SHORT * np.exp(-np.exp(features[:, 1]) / SHORT_WORDS)
    costs = (np.clip(features @ weights, -MOST_SCORE, MOST_SCORE) + names * [s.named for s in sections]).tolist()
    edges = [(k - 1, k, NEIGHBOUR) for k in range(1, len(sections))]
    last: dict[int, int] = {}
    for k, s in enumerate(sections):
        if s.holder in last:
            edges.append((last[s.holder], k, SIBLING))
        last[s.holder] = k
    chosen = content_side([max(c, 0.0) for c in costs], [max(-c, 0.0) for c in costs], edges)
    if not any(chosen):
        plain = [k for k, s in enumerate(sections) if not s.named and 2 * s.linked < sum(map(len, s.blocks))]
        best = max(plain, key=lambda k: costs[k], default=None)
        chosen = [k == best for k in range(len(sections))]
    return " ".join(b for s, keep in zip(sections, chosen, strict=True) if keep for b in s.blocks)


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of ``y`` on the features ``x``, held near the start weights."""
    start = np.array(START_WEIGHTS)
    hold, sign = START_SECTIONS + 0.01 * len(x), 1 - 2 * y
    loss = lambda w: np.logaddexp(0, sign * (x @ w)).sum() + hold / 2 * ((w - start) ** 2).sum()
    w, now = start, loss(start)
    for _ in range(30):  # Newton steps, halved while they lead uphill
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold * np.eye(len(w)), x.T @ (p - y) + hold * (w - start))
        while (after := loss(w - step)) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        if now - after <= 1e-9 * now:
            break
        w, now = w - step, after
    return w


def train(pages: DataFrame, most_pages: int = 2_000, id_column: str = "page_id", html_column: str = "html") -> np.ndarray:
    """Weights refined by the named sections of at most ``most_pages`` pages, chosen by a hash of the id."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, content = [np.empty((0, 8))], [np.empty(0, bool)]
            for html in batch.column("html").to_pylist():
                sections = read_sections(html)
                said = np.array([s.named for s in sections], int)
                if (said > 0).any():  # else all that is named may stand in a layout class
                    features.append(section_features(sections)[said != 0])
                    content.append(said[said != 0] > 0)
            # one row of packed numbers a batch: small enough to gather from long pages too
            packed = [pa.array([np.concatenate(part).tobytes()], pa.binary()) for part in (features, content)]
            yield pa.RecordBatch.from_arrays(packed, ["features", "content"])

    # the ids are chosen first, so that no task receives the pages of all others
    given = pages.where(F.col(html_column).isNotNull()).select(F.xxhash64(id_column).alias("order"), F.col(html_column).alias("html"))
    chosen = given.select("order").distinct().orderBy("order").limit(most_pages)
    sample = given.join(F.broadcast(chosen), "order", "left_semi").select("html")
    rows = sample.mapInArrow(named, "features binary, content binary").collect()
    x = np.frombuffer(b"".join(r.features for r in rows)).reshape(-1, 8)
    return fit(x, np.frombuffer(b"".join(r.content for r in rows), bool).astype(float))


def extract_main_text(pages: DataFrame, kept: list[str], id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``row`` (a struct of the ``kept`` columns) and ``text`` for every row of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. Character references are decoded and white
    space within a block is one space. Null and empty pages, and those without
    content, give an empty text; repeated rows give one each.
    """
    weights = train(pages, id_column=id_column, html_column=html_column)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(html, weights) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*(F.col(c) for c in kept)).alias("row"), F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    return rows.mapInArrow(extracted, f"row {rows.schema['row'].dataType.simpleString()}, text string")
