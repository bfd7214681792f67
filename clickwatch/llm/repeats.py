"""Removal of long passages that an earlier document already holds.

Equal passages are found by recompression.  Every document is a sequence of words; in each round,
runs of one symbol and then pairs of neighbouring symbols get a name of their own.  A name is a hash
of its parts, so the same parts have the same name on every machine without any exchange.  A symbol
also carries the range of words that decided it.  Wherever those words occur again, the same symbol
arises, so two equal windows always hold the same symbols inside.

Each window of ``window`` words is filed under one symbol of its inside (the one whose deciding words
have the smallest hash), and neighbouring windows with the same symbol form one segment.  Segments, not windows, are
shuffled:

1. symbols that only one document holds settle their segments: nothing there is repeated;
2. a segment whose whole text an earlier document has under the same symbol is settled as repeated, and
   so are those whose symbol comes with one text only;
3. only the segments left over, at the edges of repeats, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.config import stored
from clickwatch.llm.arrays import SPACE, Rolling, U, blocks, mix, span_hashes, text_bytes, word_spans

ROUNDS = 3


def recompress(symbols: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name runs and pairs for some rounds.

    ``symbols`` holds 0 between documents and at both ends; 0 never joins a run or pair.  Returns the
    symbols left and the range ``[lo, hi)`` of input positions that decided each of them.
    """
    lo = np.arange(len(symbols))
    hi = lo + 1
    for turn in range(rounds):
        # Runs: it takes both neighbours to know where a run ends.
        new = np.ones(len(symbols), bool)
        new[1:] = (symbols[1:] != symbols[:-1]) | (symbols[1:] == 0)
        at = np.flatnonzero(new)
        size = np.diff(at, append=len(symbols))
        gap = symbols[at] == 0
        last = at + size - 1
        lo_run = np.where(gap, lo[at], lo[np.maximum(at - 1, 0)])
        hi_run = np.where(gap, hi[last], hi[np.minimum(last + 1, len(symbols) - 1)])
        symbols = np.where(size > 1, mix(symbols[at] + size.astype(U) * U(0xC2B2AE3D27D4EB4F)) | U(1), symbols[at])
        lo, hi = lo_run, hi_run

        # Pairs: a hash bit makes each symbol a left or a right part, so no two pairs overlap.
        gap = symbols == 0
        right = (mix(symbols + U(turn + 1)) & U(1)).astype(bool)
        opens = np.zeros(len(symbols), bool)
        opens[:-1] = ~right[:-1] & right[1:] & ~gap[:-1] & ~gap[1:]
        closes = np.roll(opens, 1)
        lo_own = np.where(right & ~gap & ~closes, np.roll(lo, 1), lo)
        hi_own = np.where(~right & ~gap & ~opens, np.roll(hi, -1), hi)
        pair = mix(symbols ^ (np.roll(symbols, -1) * U(0x9FB21C651E98DF25))) | U(1)
        symbols = np.where(opens, pair, symbols)[~closes]
        lo, hi = lo_own[~closes], np.where(opens, np.roll(hi, -1), hi_own)[~closes]
    return symbols, lo, hi


def _smallest(values: np.ndarray, from_: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` in each range ``[from_, to)``; no range is empty."""
    out = np.zeros(len(from_), U)
    level = np.frexp((to - from_).astype(float))[1] - 1
    for step in range(level.max(initial=-1) + 1):
        rows = np.flatnonzero(level == step)
        out[rows] = np.minimum(values[from_[rows]], values[to[rows] - (1 << step)])
        if len(values) > 1 << step:
            values = np.minimum(values[: -(1 << step)], values[1 << step :])
    return out


def _file_windows(words: np.ndarray, starts: np.ndarray, window: int, rolling: Rolling) -> np.ndarray:
    """For each window, the smallest hash of the symbols decided inside it.

    Long runs of one word can leave no symbol inside.  Such a window is filed under the smallest name of
    two neighbours that differ, or under its only word.
    """
    _, lo, hi = recompress(words)
    n = len(words)
    from_ = np.concatenate([[0], np.cumsum(np.bincount(lo, minlength=n))])[starts]
    to = np.cumsum(np.bincount(hi, minlength=n + 1))[starts + window]
    out = words[starts]
    found = np.flatnonzero(to > from_)
    # The words that decided a symbol tell it from symbols that other texts hold by chance.
    out[found] = _smallest(rolling.of(lo, hi), from_[found], to[found])
    runs = np.flatnonzero(to <= from_)
    if len(runs) and window > 1:
        none = np.iinfo(U).max
        pairs = np.where(words[:-1] != words[1:], rolling.of(np.arange(n - 1), np.arange(2, n + 1)), none)
        pair = _smallest(pairs, starts[runs], starts[runs] + window - 1)
        out[runs] = np.where(pair < none, pair, out[runs])
    return out


def _spaced_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows with a 0 before, between and after rows; the place of each row's first word."""
    raw, offsets = text_bytes(column)
    starts, ends, rows = word_spans(raw, offsets, SPACE)
    spaced = np.zeros(len(starts) + len(column) + 1, U)
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    spaced[np.arange(len(starts)) + row + 1] = span_hashes(raw, starts, ends) | U(1)
    return spaced, rows + np.arange(len(rows)) + 1


def _segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        words, begin = _spaced_words(block.column("text"))
        counts = np.maximum(np.diff(begin) - window, 0)  # a gap follows each row's words
        if not counts.sum():
            continue
        row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = begin[row] + place
        rolling = Rolling(words)
        symbol = _file_windows(words, starts, window, rolling)
        new = np.ones(len(starts), bool)
        new[1:] = (symbol[1:] != symbol[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        size = np.diff(at, append=len(starts))
        whole = rolling.of(starts[at], starts[at] + size - 1 + window)
        yield pa.record_batch(
            {
                "doc_id": block.column("doc_id").take(pa.array(row[at])),
                "start": pa.array(place[at], pa.int32()),
                "size": pa.array(size, pa.int32()),
                "symbol": pa.array(symbol[at].view(np.int64)),
                "whole": pa.array(mix(whole + size.astype(U)).view(np.int64)),
            }
        )


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row for each window of the open segments of each text."""
    for block in blocks(batches, "text"):
        words, begin = _spaced_words(block.column("text"))
        rolling = Rolling(words)
        open_ = block.column("open")
        row = np.repeat(np.arange(len(open_)), np.diff(open_.offsets.to_numpy()))
        start, size, symbol = (f.to_numpy(zero_copy_only=False) for f in open_.flatten().flatten())
        segment = np.repeat(np.arange(len(size)), size)
        place = start[segment] + np.arange(len(segment)) - np.repeat(np.cumsum(size) - size, size)
        fits = begin[row[segment]] + place + window < begin[row[segment] + 1]
        segment, place = segment[fits], place[fits]
        at = begin[row[segment]] + place
        yield pa.record_batch(
            {
                "doc_id": block.column("doc_id").take(pa.array(row[segment])),
                "start": pa.array(place, pa.int32()),
                "symbol": pa.array(symbol[segment]),
                "whole": pa.array(rolling.of(at, at + window).view(np.int64)),
            }
        )


def _cut(batches: Iterator[pa.RecordBatch], window: int, rejoin: bool) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        counts, removed, kept = [], [], []
        for text, ranges in zip(block.column("text"), block.column("ranges"), strict=True):
            words = (text.as_py() or "").encode().split()
            gone = 0
            if ranges.is_valid and len(words):
                start, size = (f.to_numpy(zero_copy_only=False) for f in ranges.values.flatten())
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, np.minimum(start, len(words)), 1)
                np.add.at(edge, np.minimum(start + size - 1 + window, len(words)), -1)
                keep = np.cumsum(edge)[:-1] == 0
                gone = len(words) - int(keep.sum())
                counts.append(len(words))
                words = list(compress(words, keep))
            else:
                counts.append(len(words))
            removed.append(gone)
            kept.append(b" ".join(words).decode() if gone or rejoin else text.as_py())
        yield pa.record_batch(
            {
                "doc_id": block.column("doc_id"),
                "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
                "rest": block.column("rest"),
            }
        )


def remove_repeats(docs: DataFrame, window: int = 50, rejoin: bool = True) -> DataFrame:
    """Cut out of each text the words of every window that starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``.  Words are what stands between ASCII
    white space.  Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the words left,
    joined by one space) and ``rest`` (a struct with all other columns of ``docs``, whatever their
    names), one row for each input row.

    Without ``rejoin``, texts that lose nothing are returned as they are, white space and null included.

    A null text has no words.  A text shorter than the window stays whole.  A row without ``doc_id``
    stays whole and is no earlier copy of anything.  Rows that share a ``doc_id`` count as one
    document; a place removed in one of them is removed in all.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    segments = stored(
        texts.mapInArrow(lambda b: _segments(b, window), f"doc_id {id_type}, start int, size int, symbol long, whole long"),
        "repeat-segments",
    )
    # Counts are stored before each join: a join of two shuffled tables can be split where one key is hot.
    shared = stored(
        segments.groupBy("symbol")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("whole") < F.max("whole")).alias("varied"))
        .where("first < last")
        .select("symbol", "varied"),
        "repeat-symbols",
    )
    live = stored(segments.join(shared, "symbol"), "repeat-candidates")
    first = stored(live.groupBy("symbol", "whole").agg(F.min("doc_id").alias("first")), "repeat-first")
    judged = live.join(first, ["symbol", "whole"]).withColumn("repeated", F.col("first") < F.col("doc_id"))

    open_ = (
        judged.where(~F.col("repeated") & F.col("varied"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "size", "symbol")).alias("open"))
    )
    windows = stored(
        texts.join(open_, "doc_id").mapInArrow(
            lambda b: _windows(b, window), f"doc_id {id_type}, start int, symbol long, whole long"
        ),
        "repeat-windows",
    )
    copied = stored(
        windows.groupBy("symbol", "whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"),
        "repeat-first-windows",
    )
    late = windows.join(copied, ["symbol", "whole"]).where("first < doc_id").select("doc_id", "start", F.lit(1).alias("size"))

    ranges = (
        judged.where("repeated")
        .select("doc_id", "start", "size")
        .unionByName(late)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    )
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(None).cast("int").alias("none")]
    whole = docs.select("doc_id", "text", F.struct(*others).alias("rest")).join(ranges, "doc_id", "left")
    rest = whole.schema["rest"].dataType.simpleString()
    return whole.select("doc_id", "text", "rest", "ranges").mapInArrow(
        lambda b: _cut(b, window, rejoin), f"doc_id {id_type}, n_words long, n_removed long, kept_text string, rest {rest}"
    )
