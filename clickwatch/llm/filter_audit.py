"""How the filters of a corpus interact: what each one removes in every order of applying them.

Documents are counted by part of the corpus and by the set of filters that they fail.  A part's counts form
a decision diagram: each level asks about one filter, equal sub-diagrams are one node, and every node knows
how many documents it stands for.  Swapping neighbouring levels leads from one order of the filters to the
next.  In each order, the path of the documents that pass everything shows, step by step, what is left and
what goes.

The diagrams hold counts only, at most one for each set of filters, so a part is small whatever the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.llm.arrays import SPACE, U, blocks, span_hashes, text_bytes, word_spans

Weight = tuple[int, ...]
EMPTY = 0


class Diagram:
    """Counted sets of failed filters; ``order`` holds the filter that each level asks about."""

    def __init__(self, counts: dict[int, Weight], filters: int):
        """``counts`` gives the weights of each set, as a number whose bit ``i`` stands for filter ``i``."""
        self.order = list(range(filters))
        width = len(next(iter(counts.values()), (0,)))
        self.weights: list[Weight] = [(0,) * width]
        self.children: list[tuple[int, int]] = [(EMPTY, EMPTY)]
        self._known: dict[tuple, int] = {}
        self.root = self._build(counts, 0)

    def _build(self, counts: dict[int, Weight], level: int) -> int:
        if not counts:
            return EMPTY
        if level == len(self.order):
            return self._intern((EMPTY, EMPTY), next(iter(counts.values())))
        split = [{s: w for s, w in counts.items() if s >> level & 1 == fails} for fails in (0, 1)]
        return self._node(*[self._build(part, level + 1) for part in split])

    def _node(self, passes: int, fails: int) -> int:
        if passes == fails == EMPTY:
            return EMPTY
        return self._intern((passes, fails), tuple(map(sum, zip(self.weights[passes], self.weights[fails], strict=True))))

    def _intern(self, children: tuple[int, int], weight: Weight) -> int:
        found = self._known.setdefault((children, weight), len(self.weights))
        if found == len(self.weights):
            self.children.append(children)
            self.weights.append(weight)
        return found

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one."""
        done: dict[tuple[int, int], int] = {}

        def turned(node: int, depth: int) -> int:
            if node == EMPTY:
                return EMPTY
            if (node, depth) not in done:
                passes, fails = self.children[node]
                if depth < level:
                    new = self._node(turned(passes, depth + 1), turned(fails, depth + 1))
                else:
                    new = self._node(*[self._node(*both) for both in zip(self.children[passes], self.children[fails], strict=True)])
                done[node, depth] = new
            return done[node, depth]

        self.root = turned(self.root, 0)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Weight, Weight]]:
        """For each filter in order: its number, the weights that it keeps and those that it removes."""
        node = self.root
        for number in self.order:
            node, removed = self.children[node]
            yield number, self.weights[node], self.weights[removed]


def neighbour_swaps(size: int) -> Iterator[int]:
    """Places to swap with the next one, in turn, so that every order of ``size`` things comes up once."""
    if size < 2:
        return
    for turn, place in enumerate([*neighbour_swaps(size - 1), None]):
        # The last thing wanders through the others, then these take one step of their own.
        leftward = turn % 2 == 0
        yield from reversed(range(size - 1)) if leftward else range(size - 1)
        if place is not None:
            yield place + leftward


def _audit(part: str, counts: dict[int, Weight], names: list[str]) -> list[tuple]:
    diagram = Diagram(counts, len(names))
    orders = [(tuple(diagram.order), list(diagram.steps()))]
    for place in neighbour_swaps(len(names)):
        diagram.swap(place)
        orders.append((tuple(diagram.order), list(diagram.steps())))
    failing, alone, share = {}, {}, dict.fromkeys(range(len(names)), 0)
    for _, steps in orders:
        failing[steps[0][0]] = steps[0][2][0]
        alone[steps[-1][0]] = steps[-1][2][0]
        for number, _, removed in steps:
            share[number] += removed[0]
    return [
        (part, [names[i] for i in order], step, names[i], kept[0], removed[0], failing[i] - removed[0], alone[i], share[i], list(removed[1:]))
        for order, steps in orders
        for step, (i, kept, removed) in enumerate(steps, 1)
    ]


RESULT = (
    "part string, filters array<string>, step int, filter string, kept long, removed long, redundant long, "
    "unique_fails long, shapley long, lost array<long>"
)


def audit_filters(counted: DataFrame, filters: list[str], docs: str = "docs", kinds: tuple[str, ...] = ()) -> DataFrame:
    """One row for each part of a corpus, order of the filters and step.

    ``counted`` has a text column ``part``, a boolean column for each filter (true: fails; null counts as
    false), the number ``docs`` of such documents and, for each of ``kinds``, how many of them are of that kind.
    Rows may repeat a combination.  Returns the order (``filters``), the ``step`` (from 1) and its ``filter``,
    and the number of documents

    * ``kept`` after this step and ``removed`` by it;
    * ``redundant``: failing this filter, but removed before;
    * ``unique_fails``: failing this filter only;
    * ``shapley``: removed by this filter, summed over all orders;
    * ``lost``: removed here, for each of ``kinds``.

    There are as many orders as ways to arrange the filters, so this suits some six filters at most.  No
    documents give no rows.
    """
    sets = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * F.lit(1 << i) for i, f in enumerate(filters)), F.lit(0))
    weights = [docs, *kinds]
    sums = counted.groupBy("part", sets.alias("set")).agg(*[F.sum(w).cast("long").alias(f"w{i}") for i, w in enumerate(weights)])

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {int(r[0]): tuple(map(int, r[1:])) for r in rows[["set", *[f"w{i}" for i in range(len(weights))]]].itertuples(index=False)}
        return pd.DataFrame(_audit(rows["part"].iloc[0], counts, filters), columns=[f.split()[0] for f in RESULT.split(", ")])

    return sums.groupBy("part").applyInPandas(audit, RESULT)


SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))
#: Filters of texts: too few words, too few different words, too many capitals, symbols, copies.
TEXT_FILTERS = ["few_words", "repetitive", "capitals", "symbols", "copy"]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        raw, offsets = text_bytes(block.column("text"))
        starts, ends, rows = word_spans(raw, offsets, SPACE)
        words = np.diff(rows)
        row = np.repeat(np.arange(len(block)), words)
        _, first = np.unique(span_hashes(raw, starts, ends) + row.astype(U), return_index=True)
        different = np.bincount(row[first], minlength=len(block))
        count = lambda found: np.diff(np.concatenate([[0], np.cumsum(found)])[offsets])
        capitals, points = count((raw >= 0x41) & (raw <= 0x5A)), count((raw & 0xC0) != 0x80)
        whole = memoryview(raw)
        digests = [hashlib.blake2b(whole[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.record_batch(
            {
                "doc_id": block.column("doc_id"),
                "part": block.column("part"),
                "few_words": pa.array(words < 100),
                "repetitive": pa.array(100 * different < 80 * words),
                "capitals": pa.array(100 * capitals > 10 * points),
                "symbols": pa.array(count(SYMBOLS[raw]) > 0),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """How many documents of each part fail which of ``TEXT_FILTERS``, for ``audit_filters``.

    Words stand between ASCII white space.  A text fails ``few_words`` below 100 words, ``repetitive`` if
    less than 80 % of its words are different, ``capitals`` if more than 10 % of its characters are A-Z,
    ``symbols`` if it holds any of ``#$%&*|``, and ``copy`` if a document with a smaller ``doc_id`` has the
    same text, in any part.  A null text is empty.  A null ``part`` is the empty text.  Rows without
    ``doc_id`` are no copies and have none.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) tells which documents are ``good`` or ``bad``; where it
    repeats an id, one row that says so is enough.

    Copies are counted before they are brought together, so a text that very many documents share is a
    few rows by then.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    judged = named.mapInArrow(
        _judge, f"doc_id {kind}, part string, few_words boolean, repetitive boolean, capitals boolean, symbols boolean, digest binary"
    )
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    one = ["part", *TEXT_FILTERS[:-1], "quality", "toxic", "digest"]
    rows = judged.join(marks, "doc_id", "left").fillna(False, ["quality", "toxic"]).groupBy("doc_id", *one).agg(F.count("*").alias("rows"))
    # The smallest id of each kind, with the number of rows that have it.
    named_first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows")))
    nameless = F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0))
    alike = rows.groupBy(*one).agg(F.sum("rows").alias("rows"), named_first.alias("first"), nameless.alias("nameless"))
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id") == earliest, F.col("first.rows")).otherwise(0) + F.col("nameless")
    split = alike.withColumn("originals", originals).select(
        *one, F.inline(F.array(F.struct(F.lit(False).alias("copy"), F.col("originals").alias("docs")), F.struct(F.lit(True).alias("copy"), (F.col("rows") - F.col("originals")).alias("docs"))))
    )
    good, bad = (F.when(F.col(c), F.col("docs")).otherwise(0).alias(n) for c, n in (("quality", "good"), ("toxic", "bad")))
    return split.where("docs > 0").select("part", *TEXT_FILTERS, "docs", good, bad)
