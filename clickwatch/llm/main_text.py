"""The main text of web pages: the contiguous region with the highest score.

A page is a sequence of words and tags.  Words score positive where main text stands and negative elsewhere,
tags cost a little, and one linear scan finds the region with the largest sum.  Where a page marks its main
text with an ``article`` or ``main`` element, that tells the two kinds of words apart.  On other pages, weights
do, which are learned from the pages that do mark it.  Asides are left out of the text, so their words and
tags neither count nor teach anything about the same elements elsewhere.

Every step takes time in proportion to the page, also where tags are never closed or very deeply nested.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.arrays import blocks
from clickwatch.llm.shared import Shared

#: About how many labelled pages the weights are learned from, if there are more.
TRAINING_PAGES = 2_000

#: Comments, elements whose content is no text, and tags.  A quote opens a value only after an equals sign.  What is
#: never closed goes on to the end of the page, so no part of it is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[/a-zA-Z!?](?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAME = re.compile(r"</?\s*([a-zA-Z][a-zA-Z0-9-]*)")
MARKS = re.compile(r"(?<![\w-])(class|role|id)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = frozenset("title meta link base style script noscript template".split())
#: Elements that hold text by nature; others mostly arrange a page.
TEXTUAL = HEADINGS | frozenset("p li dd dt blockquote pre td th figcaption caption".split())
#: Elements, and words in the classes and ids of others, that never belong to the main text.
ASIDE = frozenset("nav aside footer button label legend datalist menu dialog head".split())
ASIDE_MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu|sidebar|footer|cookies?|notices?|banner|comments?|comment-\w+|share|social|related|newsletter|breadcrumbs?)(?:$|[\s_-])", re.IGNORECASE)
#: Elements whose marks say nothing: text may be about cookies, and ids are often made from it.
UNMARKED = INLINE | HEADINGS | {"p", "html", "body", "main"}
LABELS = frozenset(("article", "main"))


class Element:
    """An open element: the block that its text stands in, and whether it is an aside or in one."""

    __slots__ = ("name", "home", "around", "aside", "labelled", "id", "form", "start")

    def __init__(self, name: str, home: str, around: Element | None, aside: bool, labelled: bool, form: Element | None, start: int):
        self.name, self.home, self.around, self.aside, self.labelled, self.start = name, home, around, aside, labelled, start
        self.id = None  # only if nothing but the id makes the element an aside
        self.form = form or (self if name == "form" else None)  # forms in forms are none


class Part:
    """A tag, or the text between two tags."""

    __slots__ = ("kind", "text", "words", "owner", "aside", "labelled", "breaks")

    def __init__(self, kind: str, text: str | None, owner: Element, labelled: bool, breaks: bool):
        self.kind, self.text, self.owner, self.labelled, self.breaks, self.aside = kind, text, owner, labelled, breaks, False
        self.words = len(text.split()) if text else 0


def _slug(text: str) -> str:
    return re.sub(r"[\W_]+", "-", text.lower()).strip("-")


def _settle_asides(elements: list[Element], parts: list[Part]) -> None:
    """Pass asides on to all inside them, except those that hold the page's articles.

    Where every article stands in some aside, as on a page whose frame has the class ``with-sidebar``, the
    elements around the articles with the fewest asides are none.  Without articles, the same goes for ``main``.
    A form is an aside unless it holds most of the page's words.  ``elements`` come in the order of their start
    tags, so each one after those around it.
    """
    for name in ("article", "main"):
        depth, inside, found = {}, {}, []
        for e in elements:
            depth[e] = depth[e.around] + e.around.aside if e.around else 0
            inside[e] = bool(e.around) and (e.around.name == name or inside[e.around])
            if e.name == name and not inside[e]:
                found.append(e)
        if found:
            fewest, cleared = min(depth[e] for e in found), set()
            for e in found:
                at = e.around if depth[e] == fewest else None
                while at and at not in cleared:
                    at.aside = False
                    cleared.add(at)
                    at = at.around
            break
    for e in elements:
        e.aside = e.aside or bool(e.around and e.around.aside)
    words: Counter[Element | None] = Counter()
    for part in parts:
        if not part.owner.aside:
            words[part.owner.form] += part.words
    half = words.total() / 2
    for e in elements:
        if e.form is e and words[e] <= half or e.around and e.around.aside:
            e.aside = True


def parts(page: str) -> list[Part]:
    """The page's tags and texts in order, each with the element that it belongs to."""
    out: list[Part] = []
    stack = [Element("html", "html", None, False, False, None, 0)]
    elements, opened = stack[:], Counter()

    def close(name: str) -> Element:
        """Close the innermost element of this name and all inside it."""
        while True:
            last = stack.pop()
            opened[last.name] -= 1
            if last.name == name:
                return last

    at = 0
    for token in TOKEN.finditer(page):
        if at < token.start():
            out.append(Part("", html.unescape(page[at : token.start()]), stack[-1], stack[-1].labelled, False))
        at = token.end()
        named = NAME.match(token[0])
        if not named or token[1]:
            continue
        name = named[1].lower()
        owner = stack[-1]
        if token[0][1] == "/":
            kind = f"/{name}"
            if opened[name]:
                owner = close(name)
                if name in HEADINGS and owner.around.id and _slug("".join(p.text or "" for p in out[owner.start :])) == owner.around.id:
                    owner.around.aside = False
        else:
            marks = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in MARKS.finditer(token[0])}
            classes = " ".join(marks[m] for m in ("class", "role") if marks.get(m))
            kind = f"{name}.{classes}" if classes else name
            if name not in VOID:
                if opened["head"] and stack[-1].name == "head" and name not in IN_HEAD or name == "p" and stack[-1].name == "p":
                    close(stack[-1].name)
                around = stack[-1]
                aside = name in ASIDE or name == "header" and not around.labelled
                by_id = False
                # The page's main text is no aside, whatever its classes say; articles in an article may be comments.
                if not aside and name not in UNMARKED and (name != "article" or opened[name]):
                    aside = bool(ASIDE_MARKS.search(classes))
                    by_id = not aside and bool(ASIDE_MARKS.search(marks.get("id", "")))
                home = around.home if name in INLINE else kind
                owner = Element(name, home, around, aside or by_id, around.labelled or name in LABELS, around.form, len(out))
                owner.id = _slug(marks["id"]) if by_id else None
                stack.append(owner)
                elements.append(owner)
                opened[name] += 1
        out.append(Part(kind, None, owner, stack[-1].labelled, name not in INLINE))
    if at < len(page):
        out.append(Part("", html.unescape(page[at:]), stack[-1], stack[-1].labelled, False))
    _settle_asides(elements, out)
    for part in out:
        part.aside = part.owner.aside
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside: Counter[tuple[str, bool]] = Counter()
    outside: Counter[tuple[str, bool]] = Counter()
    for block in blocks(batches, "html"):
        for page in block.column("html").to_pylist():
            found = parts(page or "")
            if any(p.labelled for p in found):
                for p in found:
                    if p.aside:
                        continue
                    key = (p.kind, False) if p.text is None else (p.owner.home, True)
                    (inside if p.labelled else outside)[key] += 1 if p.text is None else p.words
    keys = list(inside | outside)
    yield pa.record_batch(
        {
            "kind": pa.array([k for k, _ in keys], pa.string()),
            "word": pa.array([w for _, w in keys], pa.bool_()),
            "inside": pa.array([inside[k] for k in keys], pa.int64()),
            "outside": pa.array([outside[k] for k in keys], pa.int64()),
        }
    )


class Weights:
    """What a word in each element scores, and what each tag costs."""

    def __init__(self, counts: list[tuple[str, bool, int, int]]):
        self.words, self.tags = {}, {}
        for kind, word, inside, outside in counts:
            share = (inside + 0.5) / (inside + outside + 1)
            if word:
                self.words[kind] = 2 * share - 1
            else:
                self.tags[kind] = 0.1 * math.log(max(share, 1e-3))

    def _word(self, home: str) -> float:
        name = home.partition(".")[0]
        if home in self.words or name == home:
            return self.words.get(home, 0.5)
        # Text right inside an element of unknown class, unless that is made for text, is mostly an insertion.
        return self.words.get(name, 0.5) if name in TEXTUAL else -0.5

    def scores(self, parts: list[Part]) -> list[float]:
        """The score of each part of a page."""
        marked = any(p.labelled and p.words and not p.aside for p in parts)
        word = lambda p: (1.0 if p.labelled else -1.0) if marked else self._word(p.owner.home)
        return [0.0 if p.aside else self.tags.get(p.kind, -0.1) if p.text is None else p.words * word(p) for p in parts]


def main_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the largest sum; empty if none is positive."""
    best, region, start, total = 0.0, (0, 0), 0, 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best region, one on each line."""
    found = parts(page)
    start, end = main_region(weights.scores(found))
    pieces = ["\n\0" if p.breaks else " " if p.kind == "br" else "" if p.text is None or p.aside else p.text for p in found[start:end]]
    lines = (" ".join(block.split()) for block in "".join(pieces).split("\n\0"))
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch], weights: Weights) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "html"):
        texts = [main_text(page or "", weights) for page in block.column("html").to_pylist()]
        yield pa.record_batch({**{c: block.column(c) for c in ("page_id", "url")}, "text": pa.array(texts, pa.string())})


def learn_weights(pages: DataFrame, limit: int = TRAINING_PAGES) -> Weights:
    """Weights from about ``limit`` pages that mark their main text; without any, defaults hold.

    The pages are picked by a hash, so that they come from all sites, however the table is sorted.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    picked = F.pmod(F.xxhash64("page_id", "url"), F.lit(max(marked.count(), 1))) < limit
    counts = marked.where(picked).select("html").mapInArrow(_count, "kind string, word boolean, inside long, outside long")
    return Weights([tuple(r) for r in counts.groupBy("kind", "word").agg(F.sum("inside"), F.sum("outside")).collect()])


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line breaks.  A null or empty page, and one without words, has an empty text.
    """
    held = Shared(pages.sparkSession, weights)
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        lambda b: _extract(b, held.value), f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )
