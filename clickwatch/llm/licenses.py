"""Licence notices in texts, found through their rarest words.

A notice is one or more phrases that follow each other.  How many documents hold each word of the first
phrases is counted over the whole corpus.  The index files each phrase under its rarest word, with the word's
place in it.  Where that word stands in a file, its place tells where the phrase would have to start, and the
places of the phrase's other words are compared from there, rarest first.  What is left is verified: the
other phrases of the notice have to follow.

Where notices overlap, the one with the most words counts, so that a notice has one label: "GNU Lesser General
Public License, version 2.1" is that and not also a licence without version.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.arrays import LOWER, PUNCTUATION, blocks, span_hashes, text_bytes, word_spans
from clickwatch.llm.license_notices import NOTICES, Notice
from clickwatch.llm.shared import Shared


def _hashes(phrase: str) -> list[int]:
    words = phrase.split()
    joined = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    return span_hashes(joined, np.concatenate([[0], ends[:-1] + 1]), ends).tolist()


class NoticeIndex:
    """First phrases by their rarest word, and the notices that begin with each."""

    def __init__(self, notices: tuple[Notice, ...], documents: int, holding: dict[int, int]):
        self.notices = notices
        self.rarity = lambda h: math.log((1 + documents) / (1 + min(holding.get(h, 0), documents)))
        self.rest = [[_hashes(p) for p in n.phrases[1:]] for n in notices]
        self.first: dict[str, list[int]] = defaultdict(list)
        for number, notice in enumerate(notices):
            self.first[notice.phrases[0]].append(number)
        self.phrases, self.size, self.score = [], {}, {}
        for phrase in self.first:
            hashes = _hashes(phrase)
            self.size[phrase] = len(hashes)
            order = sorted(range(len(hashes)), key=lambda i: (-self.rarity(hashes[i]), i))
            self.phrases.append((phrase, [(i, np.uint64(hashes[i])) for i in order]))
            # How sure a place is grows with the rarity of its words.
            self.score[phrase] = 1 - math.exp(-sum(map(self.rarity, hashes)) - 0.1)
        self.words = np.array(sorted({int(places[0][1]) for _, places in self.phrases}), np.uint64)
        del self.rarity


def _file_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = text_bytes(column)
    raw = LOWER[raw]
    starts, ends, rows = word_spans(raw, offsets, PUNCTUATION)
    return span_hashes(raw, starts, ends), rows


def _among(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the words that are in ``known`` (sorted, not empty)."""
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words)


def _count_words(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts: Counter[int] = Counter()
    for block in blocks(batches, "text"):
        words, rows = _file_words(block.column("text"))
        at = _among(words, known)
        row = np.searchsorted(rows, at, "right") - 1
        held = np.unique(np.stack([row.astype(np.uint64), words[at]]), axis=1)[1]
        counts.update(held.tolist())
    hashes = np.array(list(counts), np.uint64).view(np.int64)
    yield pa.record_batch({"word": pa.array(hashes, pa.int64()), "docs": pa.array(list(counts.values()), pa.int64())})


def _following(words: np.ndarray, at: int, end: int, phrases: list[list[int]], gap: int) -> int | None:
    """Where the last of the phrases ends, if each begins at most ``gap`` words after the one before."""
    for phrase in phrases:
        near = words[at : min(at + gap + len(phrase), end)].tolist()
        found = next((i for i in range(len(near) - len(phrase) + 1) if near[i : i + len(phrase)] == phrase), None)
        if found is None:
            return None
        at += found + len(phrase)
    return at


def _matches(words: np.ndarray, rows: np.ndarray, index: NoticeIndex) -> Iterator[tuple[int, int, int, int, float]]:
    """Row, start, end, notice and score of everything that fits, overlaps included."""
    at = _among(words, index.words)
    at = at[np.argsort(words[at], kind="stable")]
    sorted_words = words[at]
    for phrase, places in index.phrases:
        (place, rarest), *others = places
        low, high = np.searchsorted(sorted_words, rarest, "left"), np.searchsorted(sorted_words, rarest, "right")
        start = at[low:high] - place
        row = np.searchsorted(rows, at[low:high], "right") - 1
        fits = (start >= rows[row]) & (start + index.size[phrase] <= rows[row + 1])
        start, row = start[fits], row[fits]
        for place, word in others:
            fits = words[start + place] == word
            start, row = start[fits], row[fits]
        for first, doc in zip(start.tolist(), row.tolist(), strict=True):
            for number in index.first[phrase]:
                notice = index.notices[number]
                end = _following(words, first + index.size[phrase], int(rows[doc + 1]), index.rest[number], notice.gap)
                if end is not None:
                    yield doc, first, end, number, index.score[phrase]


def _one_each(matches: list[tuple[int, int, int, int, float]], length: list[int]) -> Iterator[tuple[int, int, int, int, float]]:
    """Of matches (sorted) that overlap, the one with the most words, then of those beside it, and so on."""
    group: list[tuple[int, int, int, int, float]] = []
    reach = 0
    for match in [*matches, None]:
        if group and (match is None or match[0] != group[-1][0] or match[1] >= reach):
            used: list[tuple[int, int]] = []
            for found in sorted(group, key=lambda m: (-length[m[3]], m[2], m[3])):
                if all(found[2] <= a or found[1] >= b for a, b in used):
                    used.append(found[1:3])
                    yield found
            group, reach = [], 0
        if match:
            group.append(match)
            reach = max(reach, match[2])


def _find(batches: Iterator[pa.RecordBatch], index: NoticeIndex) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "base": pa.bool_(), "score": pa.float64()}))
    length = [sum(len(p.split()) for p in n.phrases) for n in index.notices]
    for block in blocks(batches, "text"):
        words, rows = _file_words(block.column("text"))
        found = [[] for _ in range(len(block))]
        matches = sorted(_matches(words, rows, index))
        names = [m for m in matches if index.notices[m[3]].base]
        others = [m for m in matches if not index.notices[m[3]].base]
        for doc, first, _, number, score in [*names, *_one_each(others, length)]:
            notice = index.notices[number]
            found[doc].append({"label": notice.label, "start": first - int(rows[doc]), "base": notice.base, "score": score})
        yield pa.record_batch(
            {"doc_id": block.column("doc_id"), "n_words": pa.array(np.diff(rows), pa.int64()), "found": pa.array(found, kind)}
        )


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` for each row of ``docs``.

    ``found`` lists every place of every ``base`` notice, and each other notice once: its ``label``, the word
    where it starts (from 0), whether it is a ``base`` one, and a ``score`` from 0 to 1, which grows with the
    rarity of its words.  Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters.  A
    null or empty text has no words and no licences.
    """
    texts = docs.select("doc_id", "text")
    known = np.array(sorted({h for n in notices for h in _hashes(n.phrases[0])}), np.uint64)
    counted = texts.mapInArrow(lambda b: _count_words(b, known), "word long, docs long").groupBy("word").agg(F.sum("docs"))
    holding = {int(np.int64(word).view(np.uint64)): docs_ for word, docs_ in counted.collect()}
    shared = Shared(docs.sparkSession, NoticeIndex(notices, texts.count(), holding))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        lambda b: _find(b, shared.value),
        f"doc_id {kind}, n_words long, found array<struct<label:string,start:bigint,base:boolean,score:double>>",
    )
