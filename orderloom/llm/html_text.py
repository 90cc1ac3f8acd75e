"""Main text of web pages.

The standard library's parser reports tags and text as it reads a page. They
are gathered into lines, one for each block of the layout. The ratio of text
to tags of each line is smoothed over its neighbours with a Gaussian, and
lines above the threshold form the content clusters. The clusters decide which
regions of the page are kept; short lines between them and beside them in the
same region belong to the text. Elements help with the borders: an article is
one region, lists of links are no prose, and menus, forms, notices and the
like stand aside.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderloom.llm.arrays import schema_with
from orderloom.session import ship_package

# Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of the article.
ASIDE = frozenset(
    "aside audio button canvas dialog footer head iframe math menu nav noscript object script search select "
    "style svg template textarea title video".split()
)
# Words in class, id or role that mark such parts, as <form> does. They also occur in names of what surrounds the text.
MARKS = frozenset(
    "banner breadcrumb breadcrumbs complementary contentinfo cookie cookies footer hidden masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup search share sharing sidebar signup social subscribe toolbar "
    "widget".split()
)
# Words that mark what may be longer than the text itself, and hold articles of its own.
ADDED = frozenset(
    "ad ads advert adverts advertisement advertising comment comments disqus promo promoted promotion related replies "
    "sponsor sponsored".split()
)
# Words that say nothing of their own. Inside an article a name counts only if it has no words besides these and the
# marks: related-posts stands aside, related-work is a chapter.
PLAIN = frozenset(
    "area bar block bottom box button buttons container footer form group header inner item items link links list main "
    "outer page panel post posts row section site slot text top unit wrap wrapper".split()
)
# A name with one of these words tells about an element's contents or state: with-sidebar, no-comments.
ABOUT = frozenset("has no not open with without".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that lay out a region; other blocks only shape the text in it.
REGIONS = frozenset("article body center details div fieldset form main section td th".split())
# An open element of the first kind ends when one of the second begins.
CLOSED_BY = {
    "p": BLOCKS - {"body", "html"}, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]), "head": frozenset(["body"]),
}
SIGMA = 1.5
# Characters for each tag from which on a line is plain prose; one very long line then does not lift the threshold.
PROSE = 100
MARK = regex.compile(r"[\p{L}\p{N}]+")


class Element(NamedTuple):
    """An open element and what its text belongs to."""

    tag: str = ""
    aside: bool = False
    part: int = 0  # number of its article or main part, 0 outside
    article: bool = False
    block: str = ""  # the block that its text stands in
    region: int = 0  # the region around that block
    inner: int = 0  # the region around blocks in this element
    linked: bool = False
    mark: int = 0  # the innermost marked element around, 0 for none


class Mark(NamedTuple):
    """An element whose name suggests that it stands aside."""

    around: int = 0  # the marked element around it
    added: bool = False
    free: bool = False  # whether it stands outside of all articles


class Line(NamedTuple):
    text: str
    tags: int
    links: int
    linked: int  # characters in links
    place: Element


def marked_as(attrs: list[tuple[str, str | None]], inside: bool) -> tuple[bool, bool]:
    """Whether class, id or role hold a word of MARKS or ADDED, and whether one of ADDED.

    ``inside`` an article the whole name must be made of such words.
    """
    marked = added = False
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for word in value.lower().split():
                words = MARK.findall(word)
                if ABOUT.isdisjoint(words) and not (inside and set(words) - MARKS - ADDED - PLAIN):
                    added |= not ADDED.isdisjoint(words)
                    marked |= not MARKS.isdisjoint(words)
    return marked or added, added


class PageLines(HTMLParser):
    """Collects the lines of a page with their tags, links and place."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.count: Counter[str] = Counter()  # open elements by tag
        self.blocks: list[int] = []  # places in ``open`` of those that shape the layout
        self.parts = self.regions = 0
        self.lines: list[Line] = []
        self.marks = [Mark()]
        self.text: list[str] = []
        self.tags = self.links = self.linked = 0

    def _place(self) -> Element:
        return self.open[-1] if self.open else Element()

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.tags, self.links, self.linked, self._place()))
        self.text = []
        self.tags = self.links = self.linked = 0

    def _drop(self, at: int) -> None:
        self.count.subtract(x.tag for x in self.open[at:])
        del self.open[at:]
        while self.blocks and self.blocks[-1] >= at:
            self.blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        self.tags += 1
        if self.blocks and tag in CLOSED_BY.get(self.open[self.blocks[-1]].tag, ()):
            self._end_line()
            self._drop(self.blocks[-1])
        if tag in VOID:
            if tag == "hr":
                self._end_line()
            return
        around = self._place()
        part = around.part
        outside = tag in ASIDE or tag == "header" and not part
        marked = added = False
        if attrs and not outside and tag not in ("html", "body"):
            outside = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
            marked, added = marked_as(attrs, part > 0)
        mark = around.mark
        if marked or tag == "form":
            self.marks.append(Mark(mark, added, not part))
            mark = len(self.marks) - 1
        if tag in BLOCKS or outside or marked:
            self._end_line()
        if tag in ARTICLES and not part:
            self.parts += 1
            part = self.parts
        link = tag == "a" and any(name == "href" for name, _ in attrs)
        self.links += link
        block, region, inner = around.block, around.region, around.inner
        if tag in BLOCKS:
            block, region = tag, inner
            if tag in REGIONS:
                self.regions += 1
                inner = self.regions
        if tag in BLOCKS or tag == "head":
            self.blocks.append(len(self.open))
        self.count[tag] += 1
        article = around.article or tag == "article"
        self.open.append(Element(tag, around.aside or outside, part, article, block, region, inner, around.linked or link, mark))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if not self.count[tag]:
            return
        at = len(self.open) - 1
        while self.open[at].tag != tag:  # these end with it, so each is passed only once
            at -= 1
        marked = self.open[at].mark != (self.open[at - 1].mark if at else 0)
        if tag in BLOCKS or self.open[at].aside or marked:
            self._end_line()
        self._drop(at)

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self._place().linked:
            self.linked += len(data.strip())


def content_lines(lines: list[Line]) -> tuple[np.ndarray, np.ndarray]:
    """Which lines stand out by their own text-to-tag ratio or the smoothed one, and which by both."""
    ratios = np.array([min(len(x.text) / max(x.tags, 1), PROSE) for x in lines], float)
    reach = np.arange(-4, 5)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(np.pad(ratios, 4, constant_values=ratios.mean()), kernel / kernel.sum(), mode="valid")
    threshold = smooth.mean() * (1 - 1e-9)
    return (smooth >= threshold) | (ratios >= threshold), (smooth >= threshold) & (ratios >= threshold)


def beside_marks(lines: list[Line], marks: list[Mark], articles: bool) -> list[Line]:
    """The lines outside of the marked elements that stand aside.

    Names are only a hint. An element that holds the articles of the page or
    most of its clustered text is part of the layout around the text, and so
    are all of them where they hold most of it together.
    """
    if not any(x.place.mark for x in lines):
        return lines
    clusters, _ = content_lines(lines)
    weight = [len(x.text) * int(c) * (x.place.block not in HEADINGS) for x, c in zip(lines, clusters)]
    held, with_parts = [0] * len(marks), [False] * len(marks)
    for x, w in zip(lines, weight):
        held[x.place.mark] += w
        with_parts[x.place.mark] |= x.place.part > 0
    for m in range(len(marks) - 1, 0, -1):  # an element comes after those around it
        held[marks[m].around] += held[m]
        with_parts[marks[m].around] |= with_parts[m]
    unmarked = sum(w for x, w in zip(lines, weight) if x.place.part and not x.place.mark)

    def is_layout(m: int) -> bool:
        if with_parts[m] and marks[m].free:
            return not unmarked or not marks[m].added and held[m] >= unmarked
        return not marks[m].added and not (marks[m].free and unmarked) and 2 * held[m] > total

    def within(names: set[int]) -> list[bool]:
        """For each marked element whether it or one around it is among ``names``."""
        inside = [False]
        for m, mark in enumerate(marks[1:], 1):
            inside.append(m in names or inside[mark.around])
        return inside

    def left_by(names: set[int]) -> int:
        inside = within(names)
        return sum(w for x, w in zip(lines, weight) if not inside[x.place.mark])

    total = sum(weight)
    aside = {m for m in range(1, len(marks)) if not is_layout(m)}
    hints = {m for m in aside if not marks[m].added and not (marks[m].free and unmarked)}
    freed = left_by(aside - hints)
    if freed > 2 * left_by(aside):
        aside -= hints
    if not freed:  # all text is in elements with such names
        aside = {m for m in aside if marks[m].free and articles}
    inside = within(aside)
    return [x for x in lines if not inside[x.place.mark]]


def link_lists(lines: list[Line]) -> np.ndarray:
    """Which lines are mostly links and hold or follow or precede another link."""
    linked = [2 * x.linked > len(x.text) and x.place.block not in HEADINGS for x in lines]
    near = zip([False, *linked], linked, [*linked[1:], False], lines)
    return np.array([own and (before or after or x.links > 1) for before, own, after, x in near], bool)


def with_short_lines(lines: list[Line], core: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Add to the core of the clusters the short lines that belong to it.

    These are the lines between two of its lines, and before and after them
    the rest of an article, or headings and blocks of the same kind in the same
    region. Outside of articles, lists of links count only inside the text of one
    region.
    """
    places = [x.place for x in lines]
    at = np.flatnonzero(core).tolist()
    kinds = {(places[i].region, places[i].block) for i in at}
    regions = {region for region, _ in kinds}
    keep = core | np.array([
        p.article or not listed and (p.part > 0 or (p.region, p.block) in kinds or p.block in HEADINGS and p.region in regions)
        for p, listed in zip(places, lists)
    ], bool)
    for a, b in zip(at, at[1:]):
        one = places[a].region == places[b].region or 0 < places[a].part == places[b].part
        keep[a:b] |= one | ~lists[a:b]
    return keep


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, one per line. Null and empty pages have none."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page._end_line()
    lines = beside_marks([x for x in page.lines if not x.place.aside], page.marks, page.parts > 0)
    if not lines:
        return ""
    clusters, core = content_lines(lines)
    lists = link_lists(lines)
    size = np.array([len(x.text) for x in lines])
    part = np.array([x.place.part for x in lines])
    for p in np.unique(part[part > 0]):  # an article that consists of links is kept with them
        if 2 * size[lists & (part == p)].sum() > size[part == p].sum():
            lists[part == p] = False
    core = core & ~lists if (core & ~lists).any() else core if core.any() else clusters
    # Articles without clusters are teasers. Text beside the others is not part of them, unless it outweighs them.
    inside = np.isin(part, part[clusters & (part > 0)])
    if not inside.any() or size[core & (part == 0)].sum() > size[core & inside].sum():
        inside |= part == 0
    at = np.flatnonzero(inside)
    lines, core, lists = [lines[i] for i in at], core[at], lists[at]
    return "\n".join(x.text for x, kept in zip(lines, with_short_lines(lines, core, lists)) if kept)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page; an existing column of that name is replaced. Pages are read whole."""
    ship_package(pages.sparkSession)
    kept = pages.select(html, *[pages[c] for c in pages.columns if c not in (html, text)])
    schema = schema_with(kept, **{text: "string"})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.names)

    return kept.mapInArrow(extract, schema)
