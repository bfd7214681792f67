"""Numpy views of Arrow text columns: bytes, words and hashes of whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
BLOCK_BYTES = 4 << 20

#: Bytes that separate words: by white space only, or by everything but ASCII letters, digits and
#: the bytes of non-ASCII characters.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=U)


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts have at most ``limit`` bytes together, or one row each.

    Keeps the working arrays small however long the texts are.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null as empty) and the offset of each row, with the end."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each row, with the end."""
    solid = ~separators[raw]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; different numbers stay different."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(raw) + 1,), "<u8", padded, 0, (1,))
    left = ends - starts
    out = mix(left.astype(U) + U(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    rows, at = slice(None), starts
    while len(at):
        out[rows] = mix((out[rows] ^ (lanes[at] & _LANE_MASK[np.minimum(left, 8)])) + U(0x9E3779B97F4A7C15))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


class Rolling:
    """Hashes of runs of symbols, from prefix sums of ``symbol * base ** position`` modulo 2^64."""

    _base = 0xD1342543DE82EF95
    _powers = np.ones(1, U)
    _inverse = np.ones(1, U)

    def __init__(self, symbols: np.ndarray):
        n = len(symbols) + 1
        if len(Rolling._powers) < n:
            steps = np.full(n - 1, self._base, U), np.full(n - 1, pow(self._base, -1, 1 << 64), U)
            Rolling._powers, Rolling._inverse = (np.concatenate([np.ones(1, U), np.cumprod(s, dtype=U)]) for s in steps)
        self.sums = np.zeros(n, U)
        np.cumsum(symbols * self._powers[: n - 1], out=self.sums[1:], dtype=U)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts])


def lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
