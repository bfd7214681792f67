"""Filter audits, vector codes and URL verdicts against brute-force versions on made-up rows."""

import math
import random
import re
from itertools import permutations

import numpy as np
import pytest

from clickwatch.llm.filter_audit import TEXT_FILTERS, audit_filters, count_failures, neighbour_swaps
from clickwatch.llm.url_rules import UrlRule, judge_urls
from clickwatch.llm.vector_codes import Codebook, encode_vectors, learn_codebooks


@pytest.mark.parametrize("size", range(1, 7))
def test_neighbour_swaps_visit_every_order(size):
    order = list(range(size))
    seen = {tuple(order)}
    for place in neighbour_swaps(size):
        order[place : place + 2] = order[place + 1], order[place]
        seen.add(tuple(order))
    assert len(seen) == math.factorial(size) == 1 + len(list(neighbour_swaps(size)))


def failures_by_hand(rows, labels):
    """(part, failed filters, good, bad) of each document."""
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield lang or "", {
            "few_words": len(words) < 100,
            "repetitive": 100 * len(set(words)) < 80 * len(words),
            "capitals": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "symbols": bool(re.search(r"[#$%&*|]", text)),
            "copy": any((t or "") == text and j < i for j, t, _ in rows if j is not None) if i is not None else False,
        }, any(d == i and q == 1 for d, q, _ in labels if i is not None), any(d == i and t == 1 for d, _, t in labels if i is not None)


def test_filter_audit_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "É" * 50, "A\x1cB c"]
    for _ in range(40):
        pool = [rng.choice(["w", "W", "é", "#"]) + str(i) for i in range(rng.choice([60, 150]))]
        texts.append(" ".join(rng.sample(pool, len(pool)) + rng.choices(pool, k=rng.randrange(80))))
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr", None])) for i in range(150)]
    rows += [rows[3], rows[3], (None, texts[7], "en"), (None, None, None), (5, texts[8], "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 3)] + [(None, 1, 1), (6, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, digest string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {
        (r["part"], tuple(r["filters"]), r["step"]): (r["filter"], r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["shapley"], *r["lost"])
        for r in audit_filters(count_failures(docs, marks), TEXT_FILTERS, kinds=("good", "bad")).collect()
    }
    judged = list(failures_by_hand(rows, labels))
    expected = {}
    for part in ("en", "fr", ""):
        mine = [(f, good, bad) for p, f, good, bad in judged if p == part]
        share = dict.fromkeys(TEXT_FILTERS, 0)
        for order in permutations(TEXT_FILTERS):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                share[name] += len(gone)
                failing = sum(f[name] for f, _, _ in mine)
                alone = sum(f[name] and sum(f.values()) == 1 for f, _, _ in mine)
                lost = sum(g for _, g, _ in gone), sum(b for _, _, b in gone)
                expected[part, order, step] = [name, len(left), len(gone), failing - len(gone), alone, None, *lost]
        for (p, _, _), row in expected.items():
            if p == part:
                row[5] = share[row[0]]
    assert got == {k: tuple(v) for k, v in expected.items()}
    assert len(got) == 3 * 120 * 5
    assert audit_filters(count_failures(docs.limit(0), marks), TEXT_FILTERS).collect() == []
    assert audit_filters(count_failures(docs, marks.limit(0)), TEXT_FILTERS).count() == len(got)


def test_nearest_entries_match_brute_force():
    rng = np.random.default_rng(3)
    for entries, spread in [(1, 9), (2, 2), (64, 3), (64, 400), (200, 40)]:
        book = Codebook(rng.integers(-spread, spread, (entries, 3)))
        parts = rng.integers(-2 * spread, 2 * spread, (500, 3))
        apart = ((parts[:, None] - book.entries[None]) ** 2).sum(2)
        found, error = book.nearest(parts)
        assert (found == apart.argmin(1)).all() and (error == apart.min(1)).all()


def codes_by_hand(vectors, positions, entries, rounds=2):
    numbers = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    size = len(next(iter(numbers.values()))) // positions
    cut = {i: [tuple(v[p * size : (p + 1) * size]) for p in range(positions)] for i, v in numbers.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(positions)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (apart(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = {}
            for parts in cut.values():
                near.setdefault(nearest(parts[p], book), []).append(parts[p])
            books[p] = [tuple(sum(x) // len(near[e]) for x in zip(*near[e])) if e in near else old for e, old in enumerate(book)]
    codes = {i: bytes(nearest(part, book) for part, book in zip(parts, books)) for i, parts in cut.items()}
    return books, {i: (c, sum(apart(part, book[e]) for part, book, e in zip(cut[i], books, c))) for i, c in codes.items()}


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {int(i): [float(x) for x in np.float32(rng.normal(size=8).round(1) / 4)] for i in rng.permutation(300)}
    vectors[7] = vectors[8] = vectors[200]
    odd = [None, [float("nan")] * 8, [None] * 8, [float("inf")] + [0.0] * 7]
    rows = [(i, v, i % 3 or None, "x") for i, v in vectors.items()] + [(-1 - i, v, 1, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    quantiser = learn_codebooks(table, positions=4, entries=16)
    books, expected = codes_by_hand(vectors, 4, 16)
    assert [[tuple(e) for e in book] for book in quantiser.entries.tolist()] == books
    coded = encode_vectors(table, quantiser).collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded} == expected


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    none = spark.createDataFrame([(1, None, 1)], schema)
    assert encode_vectors(none, learn_codebooks(none)).collect() == []
    # Shorter vectors end in zeros, and fewer rows than entries are enough.
    uneven = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1), (2, [], 1), (None, [1.0], None), (2, [1e30], 1)], schema)
    coded = encode_vectors(uneven, learn_codebooks(uneven, positions=2)).collect()
    assert sorted((r["vec_id"] or 0, r["error"]) for r in coded) == [(0, 0), (1, 0), (2, 0), (2, 0)]


def glob_fits(rule, host, path):
    """The same rule as regular expressions."""
    glob = lambda text, any_: "".join(any_ if c == "*" else re.escape(c) for c in text)
    end = "" if not rule.path.endswith("$") else r"\Z"
    return re.fullmatch(r"(?s:.*\.)?" + glob(rule.host, "(?s:.*)"), host) and re.match(glob(rule.path.removesuffix("$"), "(?s:.*)") + end, path)


def test_url_verdicts_match_regular_expressions(spark):
    rng = random.Random(2)
    piece = lambda letters, n: "".join(rng.choices(letters, k=rng.randrange(n)))
    rules = {UrlRule(rng.choice(["allow", "block"]), piece("ab.*", 6), piece("/ab*", 6) + rng.choice(["", "", "$"])) for _ in range(60)}
    common = {UrlRule("block", piece("ab.*", 3), piece("/ab", 4)) for _ in range(10)}
    urls = [None, "", "no scheme/a", "http://", "http://a", "http://A.b/B?/a#", "x://y://a.b/", "http://a.b#/a?", "http://é.a/é/" + "ab/" * 3000, "http://a\n.b/\n/a"]
    urls += [f"http://{piece('abAB.', 9)}{rng.choice(['', '/'])}{piece('/ab', 12)}{rng.choice(['', '?a/b', '#a/b'])}" for _ in range(800)]
    table = spark.createDataFrame(list(enumerate(urls)), "host long, url string")
    got = {r["row"]["host"]: (r["host"], r["path"], r["rule"], r["common_rule"], r["verdict"]) for r in judge_urls(table, tuple(rules), tuple(common)).collect()}
    best = lambda rules, host, path: min((r for r in rules if glob_fits(r, host, path)), key=lambda r: (-len(r.name), r.verdict != "allow", r.name), default=None)
    for i, url in enumerate(urls):
        after = (url or "").split("://", 1)[1:]
        host, path = re.match(r"([^/?#]*)([^?#]*)", after[0]).groups() if after else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        own, other = best(rules, host, path), best(common, host, path)
        decides = own or other
        assert got[i] == (host, path, own and own.name, None if own else other and other.name, decides.verdict if decides else "allow"), url
    assert judge_urls(table.limit(0), tuple(rules)).collect() == []
    assert {r["verdict"] for r in judge_urls(table, (), ()).collect()} == {"allow"}


def test_common_url_rules(spark):
    # Made-up addresses.
    urls = {
        "http://www.casino-win.example.com/en/1": "block",
        "http://cheap-pills.example.net/": "block",
        "http://a.example/user/login": "block",
        "http://a.example/user/login/again": "block",
        "http://a.example/cat.jpg?size=2": "block",
        "http://a.example/loginess/cat.jpg.html": "allow",
        "http://loads-more.example/": "allow",
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    judged = judge_urls(table.withColumn("id", table["url"])).collect()
    assert {r["row"]["id"]: r["verdict"] for r in judged} == urls
