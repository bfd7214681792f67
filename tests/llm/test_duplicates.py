"""Repeated passages, SimHash groups and vector groups against brute-force versions on made-up rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from clickwatch.llm import vectors as vectors_module
from clickwatch.llm.repeats import _segments, remove_repeats
from clickwatch.llm.simhash import drop_near_duplicates, near_duplicates
from clickwatch.llm.vectors import near_duplicate_vectors


def groups(ids, linked):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def cut_by_hand(rows, window=50):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, ws in words.items():
        gone = [False] * len(ws)
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        out[i] = (len(ws), sum(gone), b" ".join(w for w, g in zip(ws, gone) if not g).decode())
    return out


def test_repeats_match_brute_force(make_docs):
    # Few different words make long runs and periodic texts likely.
    rng = random.Random(3)
    rows = []
    for i in range(200):
        letters = rng.choice(["ab", "abc", "a", "abcdefghijkl"])
        text = [rng.choice(letters) for _ in range(rng.randrange(1, 250))]
        if rows and rng.random() < 0.5:
            other = rng.choice(rows)[1].split(" ")
            at = rng.randrange(len(other))
            text[3:3] = other[at : at + rng.randrange(30, 150)]
        rows.append((i, " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \n "), (903, "é é " * 60), (904, "é é " * 60)]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(make_docs(rows)).collect()}
    assert got == cut_by_hand(rows)


@pytest.mark.parametrize("window", [1, 2, 50])
def test_repeats_in_runs_of_one_word(make_docs, window):
    # Runs longer and shorter than the window, shifted against each other, as in tables and rulers.
    rng = random.Random(5)
    rows = []
    for i in range(60):
        runs = [[rng.choice("abcdef")] * rng.choice([3, 12, 30, 70]) for _ in range(rng.randrange(1, 9))]
        rows.append((i, " ".join(sum(runs, []))))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(make_docs(rows), window).collect()}
    assert got == cut_by_hand(rows, window)


def test_runs_are_filed_in_few_segments():
    text = " ".join(word for word in "abcdefgh" for _ in range(60))
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    (found,) = _segments(iter([batch]), 50)
    assert sum(found["size"].to_pylist()) == 8 * 60 - 49
    assert found.num_rows < 20


def test_repeats_keep_other_columns_and_rows_without_id(make_docs):
    text = "\n".join(f"w{i}" for i in range(60))
    rows = remove_repeats(make_docs([(1, text), (2, text), (None, text), (1, text)]), rejoin=False).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert {r["kept_text"] for r in rows} == {text, ""}
    assert {tuple(r["rest"]) for r in rows} == {("x", None, "y")}
    assert remove_repeats(make_docs([])).collect() == []


def fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(make_docs):
    rng = random.Random(5)
    rows = [(0, None), (1, " "), (2, "One two"), (3, "one TWO"), (4, "É é é")]
    for i in range(5, 250):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(1, 200))]
        if i > 20 and rng.random() < 0.6:
            words = (rows[rng.randrange(5, 20)][1]).split()
            words[rng.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words)))
    prints = {i: fingerprint(t) for i, t in rows}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(prints, near)
    docs = make_docs(rows)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcd"]
    rows = [(1, texts[0], 5)] * 3 + [(1, texts[1], 5), (2, texts[1], 5), (None, texts[2], 5), (None, texts[2], 5), (None, texts[0], 5), (3, None, 5), (4, "", 5), (7, texts[3], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("text is null or doc_id is null or doc_id in (1, 7)").where(F.col("text").isNull() | (F.col("text") != texts[0]) | F.col("doc_id").isNotNull()).distinct().collect()))


def test_simhash_of_no_rows(make_docs):
    assert drop_near_duplicates(make_docs([])).collect() == []
    assert near_duplicates(make_docs([])).collect() == []


@pytest.mark.parametrize(("width", "block"), [(3, 1024), (40, 1024), (40, 5)])
def test_vector_groups_match_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(vectors_module, "BLOCK_ROWS", block)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(12, width))
    vectors = (base[rng.integers(0, 12, 400)] + 0.3 * rng.normal(size=(400, width))).astype(np.float32)
    vectors[50:90] = vectors[3]
    rows = [(i, [float(x) for x in v], i % 2 if i % 11 else None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * width, [float("nan")] * width, [None] * width, [float("inf")] * width, [1.0] * (width + 1), [2.0] * (width + 1)]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    usable = {i: np.array(v, float) for i, v, label in rows if label is not None and i < 1000}
    label = {i: la for i, _, la in rows}
    near = [
        (a, b)
        for a in usable
        for b in usable
        if a < b and label[a] == label[b] and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.93
    ]
    near.append((1006, 1007))
    count = {i: 0 for i, *_ in rows}
    for pair in near:
        for i in pair:
            count[i] += 1
    expected = groups(count, near)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (count[i], expected[i], expected[i] == i) for i in count}
    assert near_duplicate_vectors(table.limit(0)).collect() == []
