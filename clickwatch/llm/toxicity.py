"""How toxic texts are, as a severity predicted by cumulative-link ordinal regression.

A text is the set of its words and of the five-byte pieces of its words, so that new forms of an
offensive stem are known too.  Of these features the model keeps those that occur in toxic texts so
often that chance would bring about less than one such feature.  One weight for each feature is shared by all thresholds between the
ordered grades: the chance of at least grade k is ``sigmoid(weights - threshold[k])``, and the expected
severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.arrays import LOWER, PUNCTUATION, U, blocks, span_hashes, text_bytes, word_spans
from clickwatch.llm.shared import Shared

#: Most labelled texts that a model is fitted on.
TRAINING_TEXTS = 20_000
PIECE = 5
#: Times that a telltale feature's share of toxic texts exceeds its share of the others.
RATIO = 10
#: Texts of a feature up to which features are told apart when possible tests are counted.
RARE = 100


def _text_features(column: pa.Array, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of some texts; only features in ``known`` (sorted) if given."""
    raw, offsets = text_bytes(column)
    raw = LOWER[raw]
    starts, ends, rows = word_spans(raw, offsets, PUNCTUATION)
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    _, first, which = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    pieces = np.maximum(ends - starts - PIECE + 1, 0)
    word = np.repeat(np.arange(len(starts)), pieces)
    at = starts[word] + np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    features = np.concatenate([span_hashes(raw, starts, ends, seed=1), span_hashes(raw, at, at + PIECE, seed=2)])
    word = np.concatenate([np.arange(len(starts)), word])
    if known is not None:
        place = np.minimum(np.searchsorted(known, features), max(len(known) - 1, 0))
        held = known[place] == features if len(known) else np.zeros(len(features), bool)
        features, word = place[held].astype(U), word[held]
    # Words of each feature, spread over the rows that hold the word.
    order = np.argsort(word, kind="stable")
    features, word = features[order], word[order]
    from_ = np.searchsorted(word, np.arange(len(starts) + 1))
    count = np.diff(from_)[which]
    pick = np.repeat(from_[which], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    pairs = np.unique(np.rec.fromarrays([np.repeat(row, count), features[pick]], names="row,feature"))
    return pairs.row, pairs.feature


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        row, feature = _text_features(block.column("text"), None)
        bad = (block.column("grade").to_numpy() > 0)[row]
        keys, which = np.unique(feature, return_inverse=True)
        yield pa.record_batch(
            {
                "feature": pa.array(keys.view(np.int64)),
                "toxic": pa.array(np.bincount(which, bad, len(keys)).astype(np.int64)),
                "clean": pa.array(np.bincount(which, ~bad, len(keys)).astype(np.int64)),
            }
        )


def _examples(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        row, feature = _text_features(block.column("text"), known)
        cuts = np.searchsorted(row, np.arange(len(block) + 1))
        yield pa.record_batch(
            {"grade": block.column("grade"), "features": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(feature.astype(np.int32)))}
        )


def _telltale(counted: DataFrame, bad: int, good: int) -> DataFrame:
    """Features that occur in toxic texts more often than chance allows, with their ``evidence``.

    If a feature of n texts were dealt by chance, k or more of them would be toxic with a chance of at most
    exp(-n d), where d is the divergence of k / n from the share of toxic texts.  This bound also holds
    for a few texts.  It must lie below one in the number of features tested; those so rare that they
    could not pass even if all their texts were toxic are not tested.
    """
    share = bad / (bad + good)
    n = F.col("toxic") + F.col("clean")
    sizes = dict(counted.groupBy(F.least(n, F.lit(RARE)).alias("n")).count().collect())
    tests = lambda least: sum(count for size, count in sizes.items() if size >= least)
    least = next((k for k in range(1, RARE) if -k * np.log(share) > np.log(max(tests(k), 1))), RARE)
    part = lambda k, expected: F.when(k > 0, k * F.log(k / (n * F.lit(expected)))).otherwise(0.0)
    evidence = part(F.col("toxic"), share) + part(F.col("clean"), 1 - share)
    above = F.col("toxic") * good > F.col("clean") * bad * RATIO
    return counted.withColumn("evidence", evidence).where(above & (F.col("evidence") > float(np.log(max(tests(least), 1)))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """Feature weights shared by the thresholds of all grades."""

    def __init__(self, features: np.ndarray):
        self.features, self.weights, self.thresholds = features, np.zeros(len(features)), np.array([np.inf])
        self.limit = np.inf  # severity from which a text counts as toxic

    def set_limit(self, severity: np.ndarray, toxic: np.ndarray, alarm: float = 3.0) -> None:
        """Put the limit where errors are fewest; a false alarm weighs ``alarm`` times a miss."""
        order = np.argsort(severity)
        severity, toxic = severity[order], toxic[order]
        errors = np.cumsum(toxic) + alarm * (np.sum(~toxic) - np.cumsum(~toxic))
        errors[:-1][severity[1:] == severity[:-1]] = np.inf
        below = int(errors.argmin())
        self.limit = float(np.sqrt(severity[below] * severity[min(below + 1, len(severity) - 1)]))

    def fit(self, row: np.ndarray, feature: np.ndarray, grade: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> None:
        """Maximum likelihood with a penalty on large weights, by gradient steps with momentum (Adam)."""
        top = int(grade.max(initial=0))
        if not top:
            return
        n = len(grade)
        reached = np.stack([grade >= k for k in range(1, top + 1)], axis=1).mean(0)
        start = -np.log(reached / np.maximum(1 - reached, 1 / n))
        # Thresholds stay in order: the first one, then the logarithm of each gap.
        values = np.concatenate([self.weights, start[:1], np.log(np.maximum(np.diff(start), 0.1))])
        slope, spread = np.zeros_like(values), np.zeros_like(values)
        size = len(self.weights)
        above = np.arange(top) + 1
        for step in range(1, steps + 1):
            weights, gaps = values[:size], np.exp(values[size + 1 :])
            cuts = values[size] + np.concatenate([[0], np.cumsum(gaps)])
            score = np.bincount(row, weights[feature], n)
            reach = np.column_stack([np.ones(n), _sigmoid(score[:, None] - cuts), np.zeros(n)])
            steep = reach * (1 - reach)
            chance = np.maximum(reach[np.arange(n), grade] - reach[np.arange(n), grade + 1], 1e-12)
            lower, upper = steep[np.arange(n), grade] / chance, steep[np.arange(n), grade + 1] / chance
            by_cut = ((grade[:, None] == above) * lower[:, None] - (grade[:, None] + 1 == above) * upper[:, None]).sum(0) / n
            by_weight = np.bincount(feature, (upper - lower)[row], size) / n + penalty * weights
            tail = np.cumsum(by_cut[::-1])[::-1]
            gradient = np.concatenate([by_weight, tail[:1], tail[1:] * gaps])
            slope = 0.9 * slope + 0.1 * gradient
            spread = 0.99 * spread + 0.01 * gradient**2
            values = values - 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        self.weights = values[:size]
        self.thresholds = values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1 :]))])

    def reach(self, column: pa.Array) -> np.ndarray:
        """The chance of at least grade 1, 2, ... for each text."""
        row, feature = _text_features(column, self.features)
        score = np.bincount(row, self.weights[feature.astype(np.int64)], len(column))
        return _sigmoid(score[:, None] - self.thresholds)


def _judge(batches: Iterator[pa.RecordBatch], model: OrdinalModel) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        reach = model.reach(block.column("text"))
        yield pa.record_batch(
            {
                "doc": block.column("doc"),
                "severity": pa.array(reach.sum(1)),
                "grade": pa.array((reach >= 0.5).sum(1), pa.int32()),
                "toxic": pa.array(reach.sum(1) > model.limit),
            }
        )


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> OrdinalModel:
    """Fit on up to ``texts`` labelled documents, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Since it knows no degrees, toxic documents with more
    than the median number of telltale features are taken as the graver of two toxic grades.  Rows
    without a label, id or text are left out.  Copies of a text with the same label count once, so that
    a much-copied text cannot pass its ordinary words off as toxic.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.least(F.greatest(F.col("toxic"), F.lit(0)), F.lit(1)).cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(texts)
    )
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy(F.sha2("text", 256).alias("copy"), "grade").agg(F.first("text").alias("text")).select("text", "grade").persist()
    sizes = dict(rows.groupBy("grade").count().collect())
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return OrdinalModel(np.zeros(0, U))
    counted = rows.mapInArrow(_count, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    known = np.array([r[0] for r in _telltale(counted, bad, good).select("feature").collect()], np.int64)
    counted.unpersist()
    model = OrdinalModel(np.sort(known.view(U)))
    examples = rows.mapInArrow(lambda b: _examples(b, model.features), "grade int, features array<int>").toArrow()
    rows.unpersist()
    held = [np.array(x, np.int64) for x in examples["features"].to_pylist()]
    sizes = np.array([len(x) for x in held])
    grade = examples["grade"].to_numpy().astype(np.int64)
    toxic = grade > 0
    grade[toxic & (sizes > np.median(sizes[toxic]))] = 2
    row, feature = np.repeat(np.arange(len(held)), sizes), np.concatenate(held)
    model.fit(row, feature, grade)
    score = np.bincount(row, model.weights[feature], len(grade))
    model.set_limit(_sigmoid(score[:, None] - model.thresholds).sum(1), toxic)
    return model


def judge_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc`` (the whole row of ``docs``), ``severity`` (expected grade), ``grade`` and ``toxic``.

    ``grade`` is the highest grade that the text reaches with a chance of at least one half; ``toxic`` is
    true above the severity that best parts toxic from clean training texts.  A null or empty text has
    no features and isn't toxic.  Without both kinds of labels nothing is.
    """
    held = Shared(docs.sparkSession, model)
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(lambda b: _judge(b, held.value), f"doc {kind}, severity double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` doesn't find toxic, unchanged."""
    return judge_toxicity(docs, learn_toxicity(docs, labels)).where("not toxic").select("doc.*")
