"""Tokens, licences, benchmark passages, chats, pages, languages and toxicity on made-up rows."""

import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import tiktoken

from clickwatch.llm.byte_bpe import PATTERN, encode, read_ranks
from clickwatch.llm.chat_format import _format, format_chats, read_chats
from clickwatch.llm.decontaminate import drop_contaminated, find_benchmark_words
from clickwatch.llm.languages import identify_languages, learn_languages
from clickwatch.llm.licenses import find_licenses
from clickwatch.llm.main_text import Weights, extract_main_text, learn_weights, main_region, main_text
from clickwatch.llm.toxicity import drop_toxic, judge_toxicity, learn_toxicity

ODD = [None, "", "  ", "a" * 30_000, " " * 3000 + "x", "<|endoftext|>", "don't we'll", " é 漢字　x\x1c y"]


def test_tokens_match_tiktoken_and_decode_to_the_text(make_docs, ranks_path):
    rng = random.Random(2)
    letters = list(" \n\t\r  '  sdtremvl.aé漢1٣ 　\u0085\x1c​😀!?Ⅷ   ")
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    ranks = {t: i for i, t in enumerate(read_ranks(ranks_path))}
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = encode(make_docs(list(enumerate(texts))), ranks_path, decode=True).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text))
        assert (bytes(row["ids"]), row["n_tokens"], bytes(row["decoded"])) == (ids, len(ids) // 4, text.encode())


def test_licences(make_docs):
    texts = {
        "See the MIT License, or the mit-license; not permit license.": [("mit", 2), ("mit", 6)],
        "Licensed under the Apache License, Version 2.0.": [("apache", 3), ("apache-2.0", 3)],
        "GNU Lesser General Public\nLicense": [("gpl", 2), ("lgpl", 1)],
        "license mit": [],
        "Licensed under CC BY-NC 4.0.": [("cc-by-nc-4.0", 2)],
        "CC BY-NC-SA": [("cc-by-nc-sa", 0)],
        "Creative Commons Attribution-ShareAlike 3.0": [("cc-by-sa-3.0", 0)],
        "subject to the Mozilla Public License, version 1.1": [("mpl-1.1", 3)],
        "the terms of the Mozilla Public License, v. 2.0.": [("mpl-2.0", 4)],
        "GNU Lesser General Public License, version 2.1": [("gpl", 2), ("lgpl-2.1", 1)],
        "the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or": [("agpl-3.0", 2), ("gpl", 3)],
        "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version": [("gpl", 2), ("gpl-2.0", 1)],
        "GNU General Public License version 2 or version 3": [("gpl", 1), ("gpl-2.0", 0)],
        "all source and binary forms": [],
        "SPDX-License-Identifier: BSD-3-Clause": [("bsd-3-clause", 0)],
        "Boost Software License - Version 1.0": [("bsl-1.0", 0)],
        "This is free and unencumbered software released into the public domain.": [("unlicense", 0)],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": [("isc", 0)],
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that: 1. Redistributions of source code must retain this notice. "
        "2. Redistributions in binary form must reproduce the above copyright notice. 3. Neither the name of the author nor of the contributors may be used to endorse or promote products.": [("bsd-3-clause", 0)],
    }
    rows = {r["doc_id"]: r for r in find_licenses(make_docs(list(enumerate([*texts, *ODD])))).collect()}
    found = {t: sorted((f["label"], f["start"]) for f in rows[i]["found"]) for i, t in enumerate(texts)}
    assert found == texts
    assert all(rows[i]["found"] == [] for i in range(len(texts), len(texts) + len(ODD)))
    assert rows[1]["n_words"] == 8 and rows[len(texts)]["n_words"] == 0
    assert all(0 < f["score"] <= 1 for r in rows.values() for f in r["found"])
    assert find_licenses(make_docs([])).collect() == []


def test_licence_names_match_brute_force(make_docs):
    rng = random.Random(8)
    vocabulary = ["MIT", "license", "Apache", "general", "public", "gnu", "cc", "by", "nc", "v2", "version", "2", "0", "é"]
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(300)]
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for row in find_licenses(make_docs(list(enumerate(texts)))).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]]))
        want = sorted((label, i) for name, label in names.items() for i in range(len(words)) if tuple(words[i : i + len(name)]) == name)
        assert sorted((f["label"], f["start"]) for f in row["found"] if f["base"]) == want and row["n_words"] == len(words)


def test_benchmark_passages(spark, make_docs):
    item = " ".join(f"q{i}" for i in range(20))
    items = spark.createDataFrame([(7, item), (10, "Short one!"), (None, "nameless item"), (8, None), (9, "..."), (7, item)], "item_id long, text string")
    clean = " ".join(f"c{i}" for i in range(300))
    texts = ["x " + item.upper().replace(" ", ", ") + " y", "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11 q12", clean + " short one", "nameless item", clean, *ODD]
    docs = make_docs(list(enumerate(texts)))
    rows = {r["doc_id"]: r for r in find_benchmark_words(docs, items).collect()}
    assert (rows[0]["hit_words"], rows[0]["items"], rows[0]["contaminated"]) == (list(range(1, 21)), ["7"], True)
    assert (rows[1]["hit_words"], rows[1]["contaminated"]) == ([], False)
    assert (rows[2]["hit_words"], rows[2]["items"], rows[2]["contaminated"]) == ([300, 301], ["10"], False)
    assert (rows[3]["hit_words"], rows[3]["items"], rows[3]["contaminated"]) == ([0, 1], [], True)
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(len(texts)) if i not in (0, 3)]
    assert drop_contaminated(docs, items.limit(0)).count() == len(texts)


def test_benchmark_words_match_brute_force(spark, make_docs):
    rng = random.Random(9)
    some = lambda n: "".join(rng.choice(["a", "B", "c1", "é"]) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randrange(n)))
    items = [(i % 25, some(14)) for i in range(30)] + [(None, some(9)), (40, None)]
    texts = [some(60) for _ in range(120)]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = cut(text)
        for i in range(max(1, len(words) - 5) if words else 0):
            windows.setdefault(tuple(words[i : i + 6]), set()).add(item)
    docs = [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, texts[5])]
    want = []
    for i, text in docs:
        words, hit, found = cut(text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {str(n) for n in names if n is not None}
        want.append((i, len(words), sorted(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark_words(make_docs(docs), table, size=6).select("doc_id", "n_words", "hit_words", "items", "contaminated").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))


def test_chats_read_back(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [
        ("a\nb\\n", "x"),
        ("assistant", "<\\s><s></s>[\\INST][INST] [/INST]\\[<<s><\\INST]"),
        (None, None),
        ("assistant", ""),
        ("assistant", "é漢</s>\n<s>user\nq"),
    ]
    rows = [(c, i, r, t) for c in (1, 2) for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    read = read_chats(format_chats(table)).collect()
    assert sorted(r["conv_id"] for r in read) == [1, 2]
    for row in read:
        assert [tuple(t) for t in row["turns"]] == [(r or "", t or "") for r, t in turns]
        assert row["loss_text"] == "".join(t or "" for r, t in turns if r == "assistant")
    assert read_chats(format_chats(table.limit(0))).collect() == []


def test_turns_without_an_id_are_a_conversation(spark):
    # Made-up turns; the batches are small, so that conversations go on from one to the next.
    rows = [(c, i, "assistant" if i % 2 else "user", f"{c} says {i}") for c in (None, 1, 2) for i in range(7)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        read = read_chats(format_chats(table)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["conv_id"]: [t["text"] for t in r["turns"]] for r in read} == {c: [f"{c} says {i}" for i in range(7)] for c in (None, 1, 2)}


def test_many_long_turns_need_little_memory():
    batch = pa.record_batch({"conv_id": [i // 20 for i in range(2000)], "turn": [0] * 2000, "role": ["user"] * 2000, "text": ["ab " * 33_000] * 2000})
    tracemalloc.start()
    size = sum(sum(map(len, out.column("formatted").to_pylist())) for out in _format(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size > 2000 * 99_000 and peak < 60e6


def test_main_region_is_the_best_of_all():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.randrange(-5, 6) for _ in range(rng.randrange(12))]
        start, end = main_region(scores)
        best = max([0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))])
        assert sum(scores[start:end]) == best


def test_main_text_of_pages(spark):
    # Made-up pages: the main text stands between things that are not part of it.
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy many fine things now</div>'
        "<article><h1>Big  news</h1><p>One &amp; <b>two</b>\n three<p>Four<script>var x='</p>'</script></p>"
        '<aside>See also</aside><p>Five six seven eight</p></article><div class="comments"><p>First comment here</p></div><footer>&copy; me</footer></body></html>'
    )
    other = page.replace("article>", "div>")
    table = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", other), (5, "u", "<p>")], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(table, learn_weights(table)).collect()}
    main = "Big news\nOne & two three\nFour\nFive six seven eight"
    assert texts == {1: main, 2: "", 3: "", 4: main, 5: ""}


def test_asides_never_hold_the_main_text():
    # Made-up pages whose frame or article has a class of an aside, or that stand in a form.
    text = "<h1>Big news</h1><p>One two three four</p>"
    pages = [
        f'<body class="no-sidebar"><article>{text}</article></body>',
        f'<article class="category-social">{text}</article>',
        f'<main><article id="cookies">{text}</article></main>',
        f'<div class="with sidebar"><nav><a>Home</a></nav><main>{text}</main></div>',
        f"<body><form><label>Find</label><div>{text}</div><button>Go</button></form></body>",
        f'<article>{text}</article><div class="comments"><article>First comment here</article></div>',
        f'<article>{text}<article class="comment">First comment here</article></article>',
    ]
    assert [main_text(p, Weights([])) for p in pages] == ["Big news\nOne two three four"] * len(pages)


def test_what_belongs_to_the_text_stays():
    # Made-up pages.
    text = "<p>One two three four five six seven</p>"
    pages = {
        f'<article><h2 id="related-work">Related work</h2>{text}<h3 class="social">Social security</h3><p id="cookies">Cookies</p></article>': "Related work\nOne two three four five six seven\nSocial security\nCookies",
        f'<article>{text}<section id="related-work"><h2>Related <i>work</i></h2><p>More</p></section></article>': "One two three four five six seven\nRelated work\nMore",
        f'<article>{text}<section id="related"><h2>Read on</h2><p>More</p></section></article>': "One two three four five six seven",
        f'<article>{text}<form action="/">Sign up for our weekly letter<input name="a"></form><p>End</p></article>': "One two three four five six seven\nEnd",
        f"<article><p title=it's>First</p>{text}<p title='a>b' id=x data-id=\"ads\">Last</p></article>": "First\nOne two three four five six seven\nLast",
        f'<div class="xyz">Trending now in your town</div><div>{text}</div><div class="q7">All rights kept</div>': "One two three four five six seven",
        f'<div class="xyz"><p>Trending now</p></div><article>{text}</article><div><p>All rights kept and more words than the text has</p></div>': "One two three four five six seven",
        f"<html><head><title>T</title><body>{text}": "One two three four five six seven",
    }
    assert {p: main_text(p, Weights([])) for p in pages} == pages


def test_broken_pages_take_linear_time():
    text = "<p>One two</p>"
    pages = [
        lambda n: "<a " * n,
        lambda n: "<a b='" * n + "'",
        lambda n: "<div>" * n + "</p>" * n + text,
        lambda n: "<article>" * n + text,
        lambda n: "<!--" * n,
        lambda n: '<h1 id="ads">a' * n,
        lambda n: "<form>" * n + text,
        lambda n: "<div id='ads'><h1>a</h1>" * n,
        lambda n: "<script" * n,
        lambda n: "<a " + "class =" * n,
        lambda n: "<a class" + " " * n,
    ]
    for page in pages:
        start = time.process_time()
        main_text(page(20_000), Weights([]))
        assert time.process_time() - start < 3, page(1)  # quadratic time would be minutes


def test_main_text_keeps_lists_and_what_surrounds_asides(spark):
    # Made-up pages: lists stand only in the menus of the pages that the weights are learned from.
    items = lambda n: "<ul>" + "".join(f'<li><a href="/{i}">item{i}</a></li>' for i in range(n)) + "</ul>"
    menu = f"<nav>{items(12)}</nav>"
    known = f"<body>{menu}<article><h1>News</h1><p>One two three four five six</p></article><footer>{items(3)}</footer></body>"
    weights = learn_weights(spark.createDataFrame([(i, "u", known) for i in range(50)], "page_id long, url string, html string"))
    listed = "\n".join(f"item{i}" for i in range(12))
    page = "<body>" + menu + "<article><h1>Big news</h1><p>One two</p>{}<p>The end</p></article></body>"
    assert main_text(page.format(items(12)), weights) == f"Big news\nOne two\n{listed}\nThe end"
    assert main_text(page.format(menu), weights) == "Big news\nOne two\nThe end"
    assert main_text(f"<body>{menu}<article><p>One two three</p>{items(12)}</article></body>", weights) == f"One two three\n{listed}"


def test_languages_of_held_out_texts(spark, small_dir, make_docs):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null")
    models = learn_languages(docs.where("doc_id % 4 <> 2"))
    rows = identify_languages(docs.where("doc_id % 4 = 2"), models).withColumnRenamed("lang", "found").join(docs, "doc_id").collect()
    right = sum(r["found"] == r["lang"] for r in rows)
    assert len(rows) > 20 and right >= 0.95 * len(rows)
    odd = identify_languages(make_docs(list(enumerate([None, "", "12 !", " "]))), models).collect()
    assert {(r["lang"], r["score"], r["rejected"]) for r in odd} == {("und", 0.0, True)}


def test_languages_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, None, "Some text"), (2, None, None), (3, "en", "12")], "doc_id long, lang string, text string")
    for known in (docs, docs.limit(0)):
        found = identify_languages(docs, learn_languages(known)).collect()
        assert sorted((r["doc_id"], r["lang"], r["score"]) for r in found) == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert identify_languages(docs.limit(0), learn_languages(docs)).collect() == []


def test_rare_languages_keep_their_letters_beside_a_large_one(spark):
    rng = random.Random(7)
    # Made-up texts: over a million different n-grams of one language, each seen more often than those of the other.
    large = " ".join("".join(map(chr, rng.choices(range(0x4E00, 0x9FA5), k=4))) for _ in range(260_000))
    rows = [(1, "large", large), (2, "large", large), (3, "rare", "nopq qrst")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = identify_languages(docs.where("doc_id = 3"), learn_languages(docs)).collect()
    assert [r["lang"] for r in found] == ["rare"]


def test_rejection_limits_of_languages_that_come_last(spark):
    rng = random.Random(6)
    # Made-up languages of different letters, one after the other and more texts than limits are set on.
    letters = {"aa": "abcdefg", "bb": "nopqrst"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(8))
    rows = [(i, lang, text(lang)) for i, lang in enumerate(["aa"] * 2500 + ["bb"] * 50)]
    models = learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string").coalesce(1))
    assert models.langs == ["aa", "bb"] and all(models.limits < float("inf"))


def test_rejection_limits_count_every_text(spark):
    rng = random.Random(8)
    # Made-up texts of one language, some with rare letters.
    rows = [(i, "aa", " ".join("".join(rng.choices("abcdefgxyz", [9] * 7 + [1] * 3, k=4)) for _ in range(8))) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    models = learn_languages(docs)
    entropy = [round(r["entropy"], 4) for r in identify_languages(docs, models).collect()]
    assert abs(models.limits[0] - np.quantile(entropy, 0.995)) < 1e-9


def test_toxic_texts(spark, make_docs):
    rng = random.Random(4)
    # Made-up insults, so that the test needs no real ones.
    insults = ["grumblefik", "snarkwort", "blorptoad"]
    rows, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(400)}" for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            for word in rng.sample(insults, rng.randrange(1, 4)):
                words[rng.randrange(40)] = word
        rows.append((i, " ".join(words)))
        if i < 500:
            labels.append((i, int(toxic)))
    rows += [(1000 + i, t) for i, t in enumerate(ODD)]
    docs = make_docs(rows)
    labels = spark.createDataFrame([*labels, (None, 1), (5, None), (10**6, 1)], "doc_id long, toxic int")
    judged = {r["doc"]["doc_id"]: r for r in judge_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert len(judged) == len(rows)
    for i, text in rows:
        assert judged[i]["toxic"] == bool(text and re.search("|".join(insults), text))
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 120
    assert drop_toxic(docs, labels.limit(0)).count() == len(rows)


def test_toxicity_of_texts_that_begin_alike(spark, make_docs):
    rng = random.Random(5)
    header = "Posted on the public message board of the town, open to all readers: "
    # Made-up insults; each stands in six of twelve toxic texts.
    words = lambda i: [f"w{rng.randrange(400)}" for _ in range(30)] + [("grumblefik", "snarkwort")[i % 2] if i < 12 else "fine"]
    rows = [(i, header + " ".join(words(i))) for i in range(72)]
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(72)], "doc_id long, toxic int")
    kept = drop_toxic(make_docs(rows), labels)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(12, 72))
