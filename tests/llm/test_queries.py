"""The queries of the package over whole tables with odd rows, against plain-Python versions of what they promise."""

import hashlib
import html
import json
import re
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from clickwatch.llm import queries
from clickwatch.llm.byte_bpe import PATTERN, read_ranks

from .test_audits_codes_urls import codes_by_hand, failures_by_hand
from .test_duplicates import cut_by_hand, fingerprint, groups

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def table(odd_dir):
    return lambda name: pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def docs(table):
    return [(r["doc_id"], r["text"]) for r in table("documents")]


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_repeated_passages(spark, odd_dir, docs):
    want = [(i, n, gone, sha(kept)) for i, (n, gone, kept) in cut_by_hand(docs).items()]
    assert rows_of(queries.repeated_passages(spark, odd_dir)) == sorted(want, key=str)


def test_simhash_groups(spark, odd_dir, docs):
    prints = {i: fingerprint(t) for i, t in docs}
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    near = [(ids[a], ids[b]) for a in range(len(ids)) for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 3) if a < b]
    found = groups(ids, near)
    assert rows_of(queries.simhash_groups(spark, odd_dir)) == sorted(((i, f"{prints[i]:016x}", found[i]) for i in ids), key=str)


def test_vector_groups(spark, odd_dir, table):
    rows = table("embeddings")
    usable = [r for r in rows if r["label"] is not None and r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"]) and any(r["embedding"])]
    matrix = np.array([r["embedding"] for r in usable], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    label = np.array([r["label"] for r in usable])
    near = [(usable[a]["vec_id"], usable[b]["vec_id"]) for a, b in zip(*np.nonzero((matrix @ matrix.T >= 0.93) & (label[:, None] == label))) if a != b]
    links = defaultdict(int)
    for a, _ in near:
        links[a] += 1
    found = groups([r["vec_id"] for r in rows], near)
    assert rows_of(queries.vector_groups(spark, odd_dir)) == sorted(((i, links[i], first, i == first) for i, first in found.items()), key=str)


def test_token_round_trip(spark, odd_dir, docs, ranks_path):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(read_ranks(ranks_path))}, special_tokens={})
    want = []
    for i, text in docs:
        ids = known.encode_ordinary(text or "")
        want.append((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text or "")))
    assert rows_of(queries.token_round_trip(spark, odd_dir)) == sorted(want, key=str)


def test_license_notices(spark, odd_dir, docs):
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = []
    for i, text in docs:
        words = WORD.findall(lower(text))
        found = [(at, label) for name, label in names.items() for at in range(len(words)) if tuple(words[at : at + len(name)]) == name]
        places = [at for at, _ in found]
        want.append((i, len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))))
    notices = queries.license_notices(spark, odd_dir)
    assert rows_of(notices, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(want, key=str)
    assert notices.where("score not between 0 and 1 or base_labels <> '' and size(array_except(split(base_labels, ','), split(labels, ','))) > 0").count() == 0


def test_benchmark_overlap(spark, odd_dir, docs, table):
    windows = defaultdict(set)
    for r in table("benchmark"):
        words = WORD.findall(lower(r["text"]))
        for at in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[at : at + 13])].add(r["item_id"])
    want = []
    for i, text in docs:
        words, hit, items = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                found = windows.get(tuple(words[at : at + size]))
                if found:
                    hit |= set(range(at, at + size))
                    items |= found
        names = sorted(str(x) for x in items if x is not None)
        want.append((i, len(words), len(hit), len(names), sha(",".join(names)), bool(hit) and 20 * len(hit) >= len(words)))
    assert rows_of(queries.benchmark_overlap(spark, odd_dir)) == sorted(want, key=str)


def test_toxic_documents(spark, odd_dir, docs, table):
    found = {r["doc_id"]: r["toxic"] for r in queries.toxic_documents(spark, odd_dir).collect()}
    labels = {r["doc_id"]: r["toxic"] for r in table("labels") if r["toxic"] is not None and r["doc_id"] in found}
    assert len(found) == len(docs)
    assert sum(found[i] for i, toxic in labels.items() if not toxic) <= 0.01 * len(labels)
    # Fifty toxic examples are few to learn from; what counts most is that clean documents are left alone.
    assert sum(found[i] for i, toxic in labels.items() if toxic) >= 0.6 * sum(labels.values())


def test_page_texts(spark, odd_dir, table):
    got = {r["page_id"]: (r["url"], r["text"], r["n_chars"]) for r in queries.page_texts(spark, odd_dir).collect()}
    pages = table("pages")
    assert len(got) == len(pages)
    for r in pages:
        # The pages of this table keep their text in one article without further markup than lines and emphasis.
        article = re.search(r"<article>(.*?)</article>", r["html"] or "", re.S)
        lines = re.sub(r"</?(?:b|i|a|em|strong)\b[^>]*>", "", re.sub(r"<br\s*/?>", " ", article[1] if article else ""))
        text = "\n".join(" ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", lines) if html.unescape(x).strip())
        assert got[r["page_id"]] == (r["url"], text, len(text))


def test_document_languages(spark, odd_dir, table):
    got = {r["doc_id"]: r for r in queries.document_languages(spark, odd_dir).collect()}
    rows = table("documents")
    assert len(got) == len(rows)
    known = [r for r in rows if r["lang"] is not None and any(c.isalpha() for c in r["text"] or "") and got[r["doc_id"]]["held_out"]]
    assert sum(got[r["doc_id"]]["lang_pred"] == r["lang"] for r in known) >= 0.95 * len(known) > 0
    for r in rows:
        row = got[r["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))


def test_filter_orders(spark, odd_dir, table):
    labels = [(r["doc_id"], r["quality"], r["toxic"]) for r in table("labels")]
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in table("documents")]
    first = {}
    for i, text, _ in sorted(rows):
        first.setdefault(text or "", i)
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    parts = defaultdict(list)
    for i, text, lang in rows:
        ((_, failed, _, _),) = failures_by_hand([(i, text, lang)], [])
        failed["copy"] = first[text or ""] < i
        parts[lang or ""].append((dict(zip("ABCDE", failed.values())), *marks.get(i, (False, False))))
    want = []
    for part, judged in parts.items():
        steps, share = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = judged
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if d[0][name]], [d for d in left if not d[0][name]]
                share[name] += len(gone)
                failing, alone = sum(d[0][name] for d in judged), sum(d[0][name] and sum(d[0].values()) == 1 for d in judged)
                steps.append((name, part, "".join(order), step, len(left), len(gone), failing - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone)))
        want += [(*s[1:], share[s[0]]) for s in steps]
    assert rows_of(queries.filter_orders(spark, odd_dir)) == sorted(want, key=str)


def test_vector_bytes(spark, odd_dir, table):
    rows = {r["vec_id"]: r for r in table("embeddings") if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    books, codes = codes_by_hand({i: r["embedding"] for i, r in rows.items()}, 16, 64)
    digest = sha(",".join(str(x) for book in books for entry in book for x in entry))
    by_label = defaultdict(int)
    for i, (_, error) in codes.items():
        by_label[rows[i]["label"]] += error
    want = [(i, code.hex(), error, by_label[rows[i]["label"]], digest) for i, (code, error) in codes.items()]
    assert rows_of(queries.vector_bytes(spark, odd_dir)) == sorted(want, key=str)


def test_url_verdicts(spark, odd_dir, table):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    got = {r["page_id"]: r for r in queries.url_verdicts(spark, odd_dir).collect()}
    pages = table("pages")
    assert len(got) == len(pages)
    for r in pages:
        after = (r["url"] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", after).groups()
        host = lower(host)
        fits = lambda rule: (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith(rule[rule.index("/") :])
        best = max(filter(fits, rules), key=len, default=None)
        row = got[r["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, best)
        assert row["verdict"] == rules[best] if best else row["verdict"] in ("allow", "block")


def test_pipeline(spark, odd_dir, table, ranks_path):
    """Stage by stage, what is kept and cut is what the stage's operator says about what came in."""
    import corpus_pipeline
    from clickwatch.config import stored

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.unionByName(docs.where("doc_id % 10 = 0"))  # wholly repeated rows
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), name)
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    kept = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert len({i for i, _ in kept}) == len(kept)
    assert all(gone == 0 for _, gone, _ in cut_by_hand(kept).values())
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in coded} == {i: t or "" for i, t in kept}
    assert json.dumps([name for name, _ in corpus_pipeline.STAGES]) == '["toxicity", "simhash_near_dedup", "substring_dedup", "decontamination", "byte_bpe"]'
