"""Finds passages of benchmark items in training texts.

Benchmark texts are cut into windows of words.  A hash set of all windows goes to every worker, eight bytes for
each, and every window of every text is looked up in it.  The few that are found are verified by a join on the
words themselves, which also names the items.  Neither the windows' words nor their items pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.config import stored
from clickwatch.llm.arrays import LOWER, PUNCTUATION, Rolling, U, blocks, span_hashes, text_bytes, word_spans
from clickwatch.llm.shared import Shared


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    raw, offsets = text_bytes(column)
    raw = LOWER[raw]
    return raw, *word_spans(raw, offsets, PUNCTUATION)


def _joined(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, length: np.ndarray) -> list[bytes]:
    """The words of each window, joined by spaces."""
    whole = raw.tobytes()
    starts, ends = starts.tolist(), ends.tolist()
    return [b" ".join(whole[starts[i] : ends[i]] for i in range(a, a + n)) for a, n in zip(first.tolist(), length.tolist(), strict=True)]


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The windows of benchmark items, and the hashes of each one's words."""
    for block in blocks(batches, "text"):
        raw, starts, ends, rows = _words(block.column("text"))
        counts = np.diff(rows)
        length = np.minimum(counts, size)
        windows = np.where(counts > 0, counts - length + 1, 0)
        item = np.repeat(np.arange(len(block)), windows)
        first = rows[item] + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        words = span_hashes(raw, starts, ends)
        hashes = Rolling(words).of(first, first + length[item]) + length[item].astype(U)
        for at in range(0, len(first), 10_000):
            some = slice(at, at + 10_000)
            yield pa.record_batch(
                {
                    "item": block.column("item_id").take(pa.array(item[some])),
                    "length": pa.array(length[item[some]], pa.int32()),
                    "hash": pa.array(hashes[some].view(np.int64)),
                    "last": pa.array(words[first[some] + length[item[some]] - 1].view(np.int64)),
                    "words": pa.array(_joined(raw, starts, ends, first[some], length[item[some]]), pa.binary()).cast(pa.string()),
                }
            )


class WindowSet:
    """Hashes of the windows and of all their words, sorted, and the lengths that windows have."""

    def __init__(self, windows: DataFrame):
        column = lambda name: np.sort(windows.select(name).distinct().toArrow()[name].to_numpy().view(U))
        self.hashes, self.last = column("hash"), column("last")
        self.lengths = sorted(r[0] for r in windows.select("length").distinct().collect())


def _held(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _scan(batches: Iterator[pa.RecordBatch], known: WindowSet) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32(), "words": pa.string()}))
    for block in blocks(batches, "text"):
        raw, starts, ends, rows = _words(block.column("text"))
        words = span_hashes(raw, starts, ends)
        rolling = Rolling(words)
        # A window can only end with a word that ends one of the benchmark's.
        last = np.flatnonzero(_held(known.last, words)) if known.lengths else np.zeros(0, np.int64)
        row_start = np.repeat(rows[:-1], np.diff(rows))
        found, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length in known.lengths:
            at = last - length + 1
            at = at[at >= row_start[last]]
            hit = at[_held(known.hashes, rolling.of(at, at + length) + U(length))]
            found.append(hit)
            sizes.append(np.full(len(hit), length))
        first, length = np.concatenate(found), np.concatenate(sizes)
        order = np.argsort(first, kind="stable")
        first, length = first[order], length[order]
        row = np.searchsorted(rows, first, "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(first - rows[row], pa.int32()), pa.array(length, pa.int32()), pa.array(_joined(raw, starts, ends, first, length), pa.binary()).cast(pa.string())],
            fields=list(kind.value_type),
        )
        yield pa.record_batch(
            {
                "doc_id": block.column("doc_id"),
                "key": block.column("key"),
                "n_words": pa.array(np.diff(rows), pa.int64()),
                "hits": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(block) + 1)), pa.int32()), spans).cast(kind),
            }
        )


def _key() -> Column:
    """What tells texts apart: the id and a hash of both id and text.  Rows alike in both have the same words."""
    return F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.xxhash64("text", "doc_id").alias("hash"))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = 13, one_in: int = 20) -> DataFrame:
    """For each row of ``docs``: which of its words lie inside a window of a benchmark item.

    Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters.  A window is
    ``size`` neighbouring words of an item, or all words of a shorter one.  Returns ``doc_id``,
    ``n_words``, ``hit_words`` (their places, from 0), ``items`` (the ids of the items found, sorted as
    text), ``contaminated`` (at least one word in ``one_in`` is hit) and ``key``, which equal rows share.

    Null texts and texts without words are never hit.  Items without an id hit words, but aren't
    listed.  An empty benchmark hits nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = stored(items.mapInArrow(lambda b: _windows(b, size), "item string, length int, hash long, last long, words string"), "benchmark-windows")
    known = Shared(docs.sparkSession, WindowSet(windows))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(
        docs.select("doc_id", _key().alias("key"), "text").mapInArrow(
            lambda b: _scan(b, known.value),
            f"doc_id {kind}, key struct<id:string,hash:bigint>, n_words long, hits array<struct<start:int,length:int,words:string>>",
        ),
        "benchmark-hits",
    )
    hits = scanned.where(F.size("hits") > 0).select("key", F.inline("hits")).distinct()
    named = stored(windows.groupBy("words").agg(F.collect_set("item").alias("items")), "benchmark-items")
    places = F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("length") - 1)))
    verified = hits.join(named, "words").groupBy("key").agg(
        F.array_sort(F.array_distinct(places)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    hit_words = F.coalesce("hit_words", F.array().cast("array<int>"))
    found = scanned.drop("hits").join(verified, "key", "left").select(
        "doc_id", "key", "n_words", hit_words.alias("hit_words"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
    count = F.size("hit_words")
    return found.withColumn("contaminated", (count > 0) & (count * F.lit(one_in) >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 13, one_in: int = 20) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    found = stored(find_benchmark_words(docs, benchmark, size, one_in).where("contaminated").select("key").distinct(), "contaminated")
    rows = docs.select(_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.join(found, "key", "left_anti").select("doc.*")
