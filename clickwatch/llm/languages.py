"""Language identification by character models with interpolated Kneser-Ney smoothing.

Every language has a model of its letters: how likely a character is after the three before it in the
same word.  Kneser-Ney smoothing discounts each count, and gives what it takes to the next shorter
context, where a character counts by how many different characters it follows.  Every model keeps all
n-grams of its language in sorted arrays, so that rare languages lose none to frequent ones.  A text gets
the language with the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.arrays import SPACE, U, blocks, mix, span_hashes, text_bytes, word_spans
from clickwatch.llm.shared import Shared

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"

LETTERS = np.packbits([chr(c).isalpha() for c in range(0x110000)])


def _distinct_words(column: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, which of them each word is, and each row's first word."""
    raw, offsets = text_bytes(column)
    starts, ends, rows = word_spans(raw, offsets, SPACE)
    _, first, which = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
    whole = raw.tobytes()
    return [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], which, rows


def _grams(words: list[bytes], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` characters up to each letter and each word end, and the word of each.

    Anything but letters counts as 0, the end of a word; contexts don't reach beyond it.
    """
    text = b" ".join(words).decode().lower()
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    word = np.cumsum(codes == 0x20) - (codes == 0x20)
    codes = np.append(np.where(letters[codes], codes, 0), 0)
    word = np.append(word, word[-1:] if len(word) else [0])
    grams = np.zeros((len(codes), ORDER), np.int64)
    grams[:, -1] = codes
    for back in range(1, ORDER):
        grams[back:, -1 - back] = codes[:-back]
        if back > 1:
            grams[:, -1 - back] *= grams[:, -back] != 0
    keep = (grams[:, -1] != 0) | (grams[:, -2] != 0)
    return grams[keep], word[keep]


def _hash(grams: np.ndarray) -> np.ndarray:
    out = np.full(len(grams), grams.shape[1], U)
    for column in grams.T:
        out = mix(out ^ (column.astype(U) * U(0x9E3779B97F4A7C15)))
    return out


def _count(batches: Iterator[pa.RecordBatch], packed: np.ndarray) -> Iterator[pa.RecordBatch]:
    letters = np.unpackbits(packed).astype(bool)
    for block in blocks(batches, "text"):
        langs = block.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(langs.indices.to_numpy() == number)
            words, which, _ = _distinct_words(block.column("text").take(pa.array(rows)))
            if not words:
                continue
            grams, word = _grams(words, letters)
            _, first, same = np.unique(_hash(grams), return_index=True, return_inverse=True)
            counts = np.bincount(same, np.bincount(which, minlength=len(words))[word]).astype(np.int64)
            flat = pa.array(grams[first].ravel(), pa.int32())
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * len(first), pa.string()),
                    "gram": pa.FixedSizeListArray.from_arrays(flat, ORDER).cast(pa.list_(pa.int32())),
                    "seen": pa.array(counts),
                }
            )


class CharacterModel:
    """Log-probabilities of the n-grams of one language, and weights of their contexts."""

    def __init__(self, grams: np.ndarray, seen: np.ndarray, floor: float):
        self.floor = floor
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for order in range(1, ORDER + 1):
            if order == ORDER:
                tail, count = grams, seen
            else:  # in how many different longer n-grams each one ends
                _, first = np.unique(_hash(grams[:, -order - 1 :]), return_index=True)
                tail, count = grams[first, -order:], np.ones(len(first))
            keys, first, which = np.unique(_hash(tail), return_index=True, return_inverse=True)
            counts, known = np.bincount(which, count), tail[first]
            contexts, home = np.unique(_hash(known[:, :-1]), return_inverse=True)
            total = np.bincount(home, counts)
            spare = DISCOUNT * np.bincount(home) / total
            own = np.maximum(counts - DISCOUNT, 0) / total[home]
            below = np.exp(self.log_probability(known[:, 1:]))
            self.tables.append((keys, np.log(own + spare[home] * below), contexts, np.log(spare)))

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of the last character of each n-gram after the others."""
        order = grams.shape[1]
        if not order or not len(grams):
            return np.full(len(grams), self.floor)
        keys, values, contexts, spare = self.tables[order - 1]
        hashes = _hash(grams)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        out = values[at]
        new = np.flatnonzero(keys[at] != hashes)
        if len(new):
            before = _hash(grams[new, :-1])
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            out[new] = self.log_probability(grams[new, 1:]) + np.where(contexts[at] == before, spare[at], 0.0)
        return out


class CharacterModels:
    """One model for each language, and the cross-entropy from which its texts are rejected."""

    def __init__(self, langs: list[str], lang: np.ndarray, grams: np.ndarray, seen: np.ndarray):
        self.langs, self.letters, self.limits = langs, LETTERS, np.full(len(langs), np.inf)
        floor = -np.log(max(2, len(np.unique(grams[:, -1])) + 1))
        self.models = [CharacterModel(grams[lang == i], seen[lang == i], floor) for i in range(len(langs))]

    def cross_entropy(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character for each text and language, and the number of letters of each text."""
        letters = np.unpackbits(self.letters).astype(bool)
        words, which, rows = _distinct_words(column)
        if not words:
            return np.zeros((len(column), len(self.langs))), np.zeros(len(column))
        grams, word = _grams(words, letters)
        _, first, same = np.unique(_hash(grams), return_index=True, return_inverse=True)
        grams_once = grams[first]
        row = np.repeat(np.arange(len(column)), np.diff(rows))
        total = lambda weights: np.bincount(row, np.bincount(word, weights, len(words))[which], len(column))
        size, letter = total(np.ones(len(word))), total((grams[:, -1] != 0).astype(float))
        sums = np.stack([total(m.log_probability(grams_once)[same]) for m in self.models], axis=1) if self.models else np.zeros((len(column), 0))
        return -sums / np.maximum(size, 1)[:, None], letter


def _predict(batches: Iterator[pa.RecordBatch], models: CharacterModels) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        entropy, letters = models.cross_entropy(block.column("text"))
        if not models.langs:  # nothing to compare with
            entropy, letters = np.zeros((len(block), 1)), np.zeros(len(block))
        best = entropy.argmin(1)
        lowest = entropy.min(1)
        # How far the best language is ahead, as if each text had 50 characters.
        share = 1 / np.exp(-50 * (entropy - lowest[:, None])).sum(1)
        some = letters > 0
        yield pa.record_batch(
            {
                "doc_id": block.column("doc_id"),
                "lang": pa.array([models.langs[i] if ok else UNKNOWN for i, ok in zip(best, some, strict=True)], pa.string()),
                "score": pa.array(np.where(some, share, 0.0)),
                "entropy": pa.array(lowest, mask=~some),
                "rejected": pa.array(~some | (lowest > np.append(models.limits, np.inf)[best])),
            }
        )


def learn_languages(labelled: DataFrame, reject: float = 0.005) -> CharacterModels:
    """Models for every ``lang`` of ``labelled``, from the whole of all its texts.

    n-grams are counted over all rows, and all are kept.  Without any labelled text that has a letter, the models know
    no language.  The rejection limit of a language is the cross-entropy that a share of ``reject`` of all its texts
    exceeds, to four decimals.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    packed = LETTERS
    counts = (
        labelled.select("lang", "text")
        .mapInArrow(lambda b: _count(b, packed), "lang string, gram array<int>, seen long")
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    if not len(counts):
        return CharacterModels([], np.zeros(0, np.int64), np.zeros((0, ORDER), np.int64), np.zeros(0))
    coded = counts["lang"].combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    names = coded.dictionary.to_pylist()
    langs = sorted(names)
    lang = np.array([langs.index(name) for name in names])[coded.indices.to_numpy()]
    grams = counts["gram"].combine_chunks()
    grams = (grams.chunk(0) if isinstance(grams, pa.ChunkedArray) else grams).flatten().to_numpy().reshape(-1, ORDER)
    models = CharacterModels(langs, lang, grams.astype(np.int64), counts["seen"].to_numpy())
    held = Shared(labelled.sparkSession, models)
    texts = labelled.select(F.lit(0).alias("doc_id"), "text")
    scored = texts.mapInArrow(lambda b: _predict(b, held.value), _SCHEMA.format("int")).where("entropy is not null")
    # Counts of rounded values keep the exact percentile small, however many texts there are.
    steps = scored.groupBy("lang", F.round("entropy", 4).alias("entropy")).agg(F.count("*").alias("texts"))
    limits = steps.groupBy("lang").agg(F.percentile("entropy", F.lit(1 - reject), F.col("texts")).alias("limit"))
    for row in limits.collect():
        models.limits[langs.index(row["lang"])] = row["limit"]
    return models


_SCHEMA = "doc_id {}, lang string, score double, entropy double, rejected boolean"


def identify_languages(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """``doc_id``, ``lang``, ``score``, ``entropy`` and ``rejected`` for each row of ``docs``.

    Only the text counts.  ``score`` (0 to 1) is the weight of the best language among all; ``rejected``
    marks texts that fit even their best language worse than almost all of its training texts.  A text
    that is null or has no letter has language ``und`` and score 0, and so has every text if the models know no
    language.
    """
    held = Shared(docs.sparkSession, models)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda b: _predict(b, held.value), _SCHEMA.format(kind))
