"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint has eight bytes.  Two fingerprints that differ in at most ``distance`` bits
agree in at least ``8 - distance`` whole bytes, at the same positions.  The inverted index therefore
has one posting for each choice of that many byte positions and each value of those bytes: two
fingerprints share a posting exactly if their count of equal positional bytes reaches the guaranteed
minimum.  Single-byte postings would give the same counts, but each would hold 1/256 of all
documents, and tallying them would take a quadratic number of pairs.

Each posting is then verified bit by bit.  It holds distinct fingerprints that differ in
``distance`` bytes only, so its size has a bound whatever the input, and it reports a tree of links
for each connected group instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.config import stored
from clickwatch.llm.arrays import LOWER, SPACE, blocks, text_bytes, word_spans
from clickwatch.operators.components import connected_components

SEED = 42


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        raw, offsets = text_bytes(block.column("text"))
        raw = LOWER[raw]
        starts, ends, rows = word_spans(raw, offsets, SPACE)
        # All words joined by one space: word i then starts at at[i].
        size = ends - starts
        at = np.concatenate([[0], np.cumsum(size + 1)])
        joined = np.full(at[-1], 0x20, np.uint8)
        joined[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = raw[~SPACE[raw]]
        joined = joined.tobytes()
        out = np.zeros(len(block), np.uint64)
        weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
        places = at.tolist()
        for row, (first, stop) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)):
            if first == stop:
                continue
            last = max(first + 1, stop - shingle + 1)
            step = min(shingle, stop - first)
            hashes = [
                xxhash.xxh64_intdigest(joined[a : b - 1], SEED)
                for a, b in zip(places[first:last], places[first + step : last + step], strict=True)
            ]
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            out[row] = weights[2 * bits.sum(0, dtype=np.int64) > len(hashes)].sum(dtype=np.uint64)
        yield pa.record_batch({"doc_id": block.column("doc_id"), "print": pa.array(out.view(np.int64))})


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``print``: the 64-bit fingerprint as a signed long, for each row of ``docs``.

    Words are lower-cased (A-Z only) and split at ASCII white space.  A bit is 1 if more than half of
    the XXH64 hashes of the text's shingles have it, repeats included.  A text with fewer words than
    a shingle counts as one shingle; a null or empty text has fingerprint 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda b: _fingerprints(b, shingle), f"doc_id {kind}, print long")


def _trees(prints: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect the fingerprints of one posting just as all pairs within ``distance`` would."""
    left, right = [], []
    rest, queue = prints, []
    while len(rest):
        if queue:
            root = queue.pop()
        else:
            root, rest = rest[0], rest[1:]
        near = np.bitwise_count((rest ^ root).view(np.uint64)) <= distance
        if near.any():
            found = rest[near]
            left.append(np.full(len(found), root))
            right.append(found)
            queue.extend(found)
            rest = rest[~near]
    return left, right


def _verify(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each posting; rows come sorted by posting, which may go on in the next batch."""
    held = None
    empty = pa.record_batch({"posting": pa.array([], pa.int64()), "print": pa.array([], pa.int64())})
    for batch in _with_end(batches, empty):
        posting = batch.column(0).to_numpy()
        prints = batch.column(1).to_numpy()
        if held is not None:
            posting, prints = np.concatenate([held[0], posting]), np.concatenate([held[1], prints])
        edges = np.flatnonzero(np.diff(posting)) + 1
        done = len(posting) if not len(batch) else (edges[-1] if len(edges) else 0)
        held = posting[done:], prints[done:]
        starts = np.concatenate([[0], edges[edges < done]]) if done else edges[:0]
        sizes = np.diff(starts, append=done)
        left, right = [], []
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            a, b = _trees(prints[start : start + size], distance)
            left += a
            right += b
        if left:
            yield pa.record_batch({"a": pa.array(np.concatenate(left)), "b": pa.array(np.concatenate(right))})


def _with_end(batches: Iterator[pa.RecordBatch], end: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield from (b for b in batches if len(b))
    yield end


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``print``) that connect all those within ``distance`` bits."""
    choices = list(combinations(range(8), 8 - distance))
    packed = []
    for number, places in enumerate(choices):
        value = F.lit(number).cast("long")
        for place in places:
            value = F.shiftleft(value, 8).bitwiseOR(F.shiftrightunsigned("print", 8 * place).bitwiseAND(F.lit(255)))
        packed.append(value)
    postings = prints.select(F.explode(F.array(*packed)).alias("posting"), "print")
    return (
        postings.repartition("posting")
        .sortWithinPartitions("posting")
        .mapInArrow(lambda b: _verify(b, distance), "a long, b long")
        .distinct()
    )


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """``print`` and ``component``, a fingerprint that all those linked with it share; lone fingerprints are left out."""
    return connected_components(links(prints, distance), "a", "b").withColumnRenamed("node", "print")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; the component is
    the smallest ``doc_id`` reachable by links, itself included.  Documents with equal fingerprints,
    such as all those without words, are linked too.  A row without ``doc_id`` can link others but
    gives no component its name.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    named = classes.join(_groups(classes, distance), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    merged = named.join(smallest, "component").select("print", "component_id")
    return prints.join(merged, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, unchanged.

    The row with the smallest ``doc_id`` stays; rows without one come last.  Each row is judged by its own
    text, so rows that share an id but not a text can both stay, and of repeated rows one does.
    """
    # What tells rows apart: the id, and a hash of both id and text.
    own = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text", "doc_id").alias("hash"))
    rows = docs.select(own.alias("doc_id"), "text")
    classes = stored(fingerprints(rows, shingle).groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    named = classes.join(_groups(classes, distance), "print", "left")
    kept = named.groupBy(F.coalesce("component", "print")).agg(F.min("first").alias("first"))
    key = [F.coalesce(F.col("first.doc_id").cast("string"), F.lit("")).alias("id"), F.col("first.hash").alias("hash")]
    whole = docs.select(own.alias("first"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    found = whole.select(*key, "doc").join(kept.select(*key), ["id", "hash"])
    return found.dropDuplicates(["id", "hash"]).select("doc.*")
