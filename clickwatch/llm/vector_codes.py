"""Vectors as short codes: one byte for each part of a vector, by product quantisation.

A vector becomes whole numbers and is cut into equal parts.  Each part position has a codebook; the code
names the entry next to each part.  All distances are exact, so a code never depends on how the rows are
spread over machines.

The nearest entry is found by an Orchard search.  Every entry has a list of the others, nearest first.  A
search goes down the list of the best entry so far, jumps to the list of any better one, looks at each
entry once, and stops where the list is more than twice as far from its owner as the part is: nothing
beyond can be nearer.  All parts of a batch search together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.shared import Shared

#: Whole numbers are kept within these bounds, so that sums of squares fit 64 bits.
LARGEST = 1 << 22


def whole_numbers(column: pa.Array, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, as rows of ``width`` numbers with zeros at the end."""
    offsets = column.offsets.to_numpy()
    size = np.diff(offsets)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).clip(-LARGEST, LARGEST).astype(np.int64)
    if len(size) and (size == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(size), width), np.int64)
    out[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(offsets[:-1] - offsets[0], size)] = values
    return out


class Codebook:
    """The entries of one part position, each with the others sorted by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
        np.fill_diagonal(apart, -1)  # first in its own list, before copies of it
        self.near = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.far = np.take_along_axis(apart, self.near, 1)
        # A first guess: the entry next in the direction in which the entries differ most.
        widest = np.ptp(entries, axis=0).argmax()
        self.axis, self.ranked = widest, np.argsort(entries[:, widest], kind="stable")
        self.bounds = entries[self.ranked, widest]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, of equal ones the first, and its squared distance."""
        middle = (self.bounds[1:] + self.bounds[:-1]) / 2
        best = self.ranked[np.searchsorted(middle, parts[:, self.axis])]
        distance = ((parts - self.entries[best]) ** 2).sum(1)
        found, error = best.copy(), distance.copy()
        if len(self.entries) == 1:
            return found, error
        # The searches that go on: row, best entry so far, its distance, place in its list, entries seen.
        rows, place = np.arange(len(parts)), np.zeros(len(parts), np.int64)
        seen = np.zeros((len(parts), len(self.entries)), bool)
        seen[rows, best] = True
        while len(rows):
            on = self.far[best, place] <= 4 * distance
            found[rows[~on]], error[rows[~on]] = best[~on], distance[~on]
            rows, best, distance, place = rows[on], best[on], distance[on], place[on]
            entry = self.near[best, place]
            new = np.flatnonzero(~seen[rows, entry])
            seen[rows[new], entry[new]] = True
            away = ((parts[rows[new]] - self.entries[entry[new]]) ** 2).sum(1)
            better = (away < distance[new]) | (away == distance[new]) & (entry[new] < best[new])
            jump = new[better]
            place += 1
            best[jump], distance[jump], place[jump] = entry[jump], away[better], 0
            ended = place == self.near.shape[1]
            if ended.any():
                found[rows[ended]], error[rows[ended]] = best[ended], distance[ended]
                rows, best, distance, place = rows[~ended], best[~ended], distance[~ended], place[~ended]
        return found, error


class Quantiser:
    """Codebooks for all part positions of vectors of one width."""

    def __init__(self, entries: np.ndarray, scale: int):
        """``entries`` is a table of positions, entries and components."""
        self.entries, self.scale = entries, scale
        self.books = [Codebook(e) for e in entries]

    def parts(self, column: pa.Array) -> np.ndarray:
        positions, _, size = self.entries.shape
        return whole_numbers(column, self.scale, positions * size).reshape(-1, positions, size)


def _totals(batches: Iterator[pa.RecordBatch], quantiser: Quantiser) -> Iterator[pa.RecordBatch]:
    """Number and sum of the parts next to each entry, over all rows of a task."""
    positions, entries, size = quantiser.entries.shape
    count, total = np.zeros((positions, entries), np.int64), np.zeros((positions, entries, size), np.int64)
    for batch in batches:
        parts = quantiser.parts(batch.column("embedding"))
        for position, book in enumerate(quantiser.books):
            found, _ = book.nearest(parts[:, position])
            count[position] += np.bincount(found, minlength=entries)
            for place in range(size):  # a batch's sums are far below 2^53, so they are exact
                total[position, :, place] += np.bincount(found, parts[:, position, place], entries).astype(np.int64)
    position, entry = np.nonzero(count)
    yield pa.record_batch(
        {
            "position": pa.array(position, pa.int32()),
            "entry": pa.array(entry, pa.int32()),
            "count": pa.array(count[position, entry]),
            "total": pa.array(list(total[position, entry]), pa.list_(pa.int64())),
        }
    )


def _encode(batches: Iterator[pa.RecordBatch], quantiser: Quantiser) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = quantiser.parts(batch.column("embedding"))
        found = [book.nearest(parts[:, position]) for position, book in enumerate(quantiser.books)]
        codes = np.stack([f.astype(np.uint8) for f, _ in found], axis=1)
        raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(np.ascontiguousarray(codes))])
        columns = {c: batch.column(c) for c in ("vec_id", "label")}
        yield pa.record_batch({**columns, "code": raw.cast(pa.binary()), "error": pa.array(sum(e for _, e in found))})


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows whose vector is there and has finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))


def learn_codebooks(vectors: DataFrame, positions: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Quantiser | None:
    """Codebooks from all rows of ``vectors``; none if no row is usable.

    Components become ``floor(scale * x)``.  The first codebooks are the parts of the vectors with the smallest
    ``vec_id`` (of equal ids, the smallest vector first; rows without id come last).  Each round moves every
    entry to the componentwise ``floor`` of the mean of the parts next to it; entries next to none stay.

    Vectors that are shorter than the longest one, or whose length can't be cut into ``positions`` equal
    parts, get zeros at the end.  Whole numbers beyond ``LARGEST`` count as that.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    usable = usable_vectors(vectors)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return None
    size = max(1, -(-longest // positions))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    start = whole_numbers(first["embedding"].combine_chunks(), scale, positions * size).reshape(-1, positions, size)
    quantiser = Quantiser(start.transpose(1, 0, 2), scale)
    for _ in range(rounds):
        held = Shared(vectors.sparkSession, quantiser)
        sums = (
            usable.select("embedding")
            .mapInArrow(lambda b, held=held: _totals(b, held.value), "position int, entry int, count long, total array<long>")
            .groupBy("position", "entry")
            .agg(F.sum("count"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)]))
        )
        moved = quantiser.entries.copy()
        for position, entry, count, total in sums.collect():  # one row for each entry at most
            moved[position, entry] = np.array(total) // count
        quantiser = Quantiser(moved, scale)
    return quantiser


def encode_vectors(vectors: DataFrame, quantiser: Quantiser | None) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` for each usable row of ``vectors``.

    ``code`` has the number of the nearest entry, as a byte, for each part; ``error`` is the sum of the squared
    distances.  Rows whose vector is null or holds null, NaN or infinite numbers are left out.
    """
    usable = usable_vectors(vectors)
    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"
    if quantiser is None:
        return vectors.sparkSession.createDataFrame([], schema)
    held = Shared(vectors.sparkSession, quantiser)
    return usable.mapInArrow(lambda b: _encode(b, held.value), schema)
