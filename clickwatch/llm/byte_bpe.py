"""Byte-level BPE: texts to token ids and back, by the ranks of a ``.tiktoken`` file.

A text is cut into pre-tokens by a pattern, and each pre-token is encoded on its own, in two tiers.
A minimal perfect hash over the vocabulary answers for all pre-tokens that are a token as a whole.
The others are merged byte by byte: linked symbols, with a heap that gives the pair of lowest rank,
so that a pre-token of any length takes time n log n.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clickwatch.llm.arrays import SPACE, U, blocks, mix, span_hashes, text_bytes
from clickwatch.llm.shared import Shared

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens that a worker process remembers before it starts anew.
CACHED_WORDS = 600_000
NO_PAIR = -1


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[i] for i in range(len(tokens))]


def _joined_hashes(tokens: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
    raw = np.frombuffer(b"".join(tokens), np.uint8)
    return span_hashes(raw, np.concatenate([[0], ends[:-1]]), ends)


class PerfectHash:
    """Finds the number of a known key with one probe; has exactly as many slots as keys.

    Keys share buckets.  A bucket's shift sends all its keys to free slots; a bucket of one key
    simply names its slot.
    """

    def __init__(self, keys: list[bytes]):
        hashes = _joined_hashes(keys)
        self.size, self.buckets = len(keys), max(1, len(keys) // 4)
        self.shift = np.zeros(self.buckets, np.int64)
        home = (hashes % U(self.buckets)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(home, minlength=self.buckets))[:-1])
        taken = np.zeros(self.size, bool)
        self.number = np.zeros(self.size, np.int64)
        tries = np.arange(1, 65, dtype=U)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) < 2:
                break
            base = U(0)
            while True:
                slots = (mix(hashes[group][:, None] + tries + base) % U(self.size)).astype(np.int64)
                inside = np.sort(slots, axis=0)
                good = ~taken[slots].any(0) & (inside[1:] != inside[:-1]).all(0)
                if good.any():
                    break
                base += U(len(tries))
            pick = int(good.argmax())
            self.shift[home[group[0]]] = int(tries[pick] + base)
            taken[slots[:, pick]] = True
            self.number[slots[:, pick]] = group
        single = [g[0] for g in groups if len(g) == 1]
        free = np.flatnonzero(~taken)
        self.shift[home[single]] = -1 - free
        self.number[free] = single
        self.check = hashes[self.number]

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key, or -1."""
        hashes = _joined_hashes(keys)
        shift = self.shift[(hashes % U(self.buckets)).astype(np.int64)]
        slot = np.where(shift < 0, -1 - shift, (mix(hashes + shift.astype(U)) % U(self.size)).astype(np.int64))
        return np.where(self.check[slot] == hashes, self.number[slot], -1)


class Codec:
    """Encodes and decodes with one vocabulary; build it once and broadcast it."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.whole = PerfectHash(tokens)
        ids = {t: i for i, t in enumerate(tokens)}
        self.bytes = [ids[bytes([b])] for b in range(256)]
        self.packed = [i.to_bytes(4, "little") for i in range(len(tokens))]
        self.pairs = {}
        for token, rank in ids.items():
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = rank
        self.first = [self.pairs.get(a << 32 | b, NO_PAIR) for a in self.bytes for b in self.bytes]
        self.cache: dict[bytes, bytes] = {}

    def merge(self, word: bytes) -> bytes:
        """The packed ids of one pre-token: always merges the leftmost pair of the lowest rank."""
        rank_of, end = self.pairs.get, len(word)
        ids = [self.bytes[b] for b in word]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        first = self.first
        ranks = [first[a << 8 | b] for a, b in pairwise(word)]  # of the pair that starts at each symbol
        ranks.append(NO_PAIR)
        heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank != NO_PAIR]
        heapify(heap)
        while heap:
            top = heappop(heap)
            rank, i = top >> 32, top & 0xFFFFFFFF
            if ranks[i] != rank:
                continue
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j], ranks[j] = rank, NO_PAIR, NO_PAIR
            if k < end:
                before[k] = i
                ranks[i] = other = rank_of(rank << 32 | ids[k], NO_PAIR)
                if other != NO_PAIR:
                    heappush(heap, other << 32 | i)
            else:
                ranks[i] = NO_PAIR
            k = before[i]
            if k >= 0:
                ranks[k] = other = rank_of(ids[k] << 32 | rank, NO_PAIR)
                if other != NO_PAIR:
                    heappush(heap, other << 32 | k)
        return b"".join([self.packed[i] for i in ids if i != NO_PAIR])

    def encode_pieces(self, pieces: list[bytes], split) -> list[bytes]:
        """The packed ids of pieces of text that no pre-token crosses."""
        words = [[w.encode() for w in split(p.decode())] for p in pieces]
        cache = self.cache
        if len(cache) > CACHED_WORDS:
            cache.clear()
        new = list({w for ws in words for w in ws if w not in cache})
        for word, number in zip(new, self.whole.find(new).tolist() if new else (), strict=True):
            cache[word] = self.packed[number] if number >= 0 else self.merge(word)
        return [b"".join([cache[w] for w in ws]) for ws in words]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def _pieces(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of each piece: rows are cut before white space that follows anything else.

    The pattern ends every token there.  Non-ASCII white space is left inside pieces.
    """
    cut = SPACE[raw]
    before = [np.concatenate([np.zeros(n, np.uint8), raw[:-n]])[: len(raw)] for n in (1, 2, 3)]
    wide = (before[2] >= 0xE1) & (before[2] <= 0xE3) | (before[1] == 0xC2) & ((before[0] == 0x85) | (before[0] == 0xA0))
    controls = (before[0] >= 0x1C) & (before[0] <= 0x1F)
    cut &= ~(SPACE[before[0]] | wide | controls)
    cut[offsets[offsets < len(raw)]] = True
    return np.flatnonzero(cut)


def _encode(batches: Iterator[pa.RecordBatch], codec: Codec, decode: bool) -> Iterator[pa.RecordBatch]:
    split = regex.compile(codec.pattern).findall
    for block in blocks(batches, "text"):
        raw, offsets = text_bytes(block.column("text"))
        starts = _pieces(raw, offsets)
        ends = np.append(starts[1:], len(raw))
        _, first, which = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        whole = raw.tobytes()
        pieces = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        packed = codec.encode_pieces(pieces, split)
        which, rows = which.tolist(), np.searchsorted(starts, offsets).tolist()
        ids = [b"".join([packed[i] for i in which[a:b]]) for a, b in pairwise(rows)]
        columns = {
            "doc_id": block.column("doc_id"),
            "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "ids": pa.array(ids, pa.binary()),
        }
        if decode:
            columns["decoded"] = pa.array([codec.decode(x) for x in ids], pa.binary())
        yield pa.record_batch(columns)


def encode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, decode: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every whole text, one row for each row of ``docs``.

    ``ids`` holds the token ids as packed little-endian unsigned 32-bit numbers, the form in which
    training shards store them.  With ``decode`` the column ``decoded`` has the bytes that the ids
    stand for.  Special tokens are never produced; their strings in a text are ordinary text.  A null
    or empty text has no tokens.
    """
    codec = Shared(docs.sparkSession, Codec(read_ranks(ranks_path), pattern))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids binary" + ", decoded binary" * decode
    return docs.select("doc_id", "text").mapInArrow(lambda b: _encode(b, codec.value, decode), schema)
