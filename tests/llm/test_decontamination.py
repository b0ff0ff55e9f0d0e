"""Benchmark overlap against a brute-force search over small invented texts."""

import random
import re

from flowsieve.llm import decontamination
from flowsieve.llm.decontamination import benchmark_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(doc, items, window=13):
    doc, hit, found = words(doc), set(), set()
    for item, text in items:
        text = words(text)
        n = min(window, len(text))
        grams = {tuple(text[i : i + n]) for i in range(len(text) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1 if n else 0):
            if tuple(doc[i : i + n]) in grams:
                hit.update(range(i, i + n))
                found.add(item)
    return len(doc), len(hit), sorted(map(str, found))


def test_matches_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["the", "of", "Ünder", "a", "x1", "net-work", "b", "c"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 13, 14, 12, 7, 30, 25, 3])]
    items += [(8, items[0][1]), (9, None), (10, " .,"), (3, "one more text under a used id " * 4)]
    docs = []
    for i in range(60):
        piece = words(rng.choice(items)[1])
        cut = rng.randrange(0, 9)
        docs.append((i, f"{text(rng.randrange(30))}. {' '.join(piece[cut : cut + rng.randrange(8, 40)])}, {text(rng.randrange(30))}"))
    docs += [(60, None), (61, ""), (62, "?!"), (63, "the " * 400), (5, docs[5][1])]
    out = benchmark_overlap(spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item string, n_hit long"),
                            spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, doc_id string"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in out.collect())
    assert got == sorted((i, *brute_force(t, items)) for i, t in docs)
    assert sum(n for _, _, n, _ in got) > 100


def test_a_sentence_that_all_items_share_meets_each_document_once(spark, monkeypatch):
    shared = "read the passage below and then choose the one best answer to the question"
    items = [(i, f"task {i} item{i} {shared} q{i} because{i}") for i in range(60)] + [(60, "something else entirely " * 5)]
    docs = [(i, f"page {i} of{i} {shared} w{i} then{i}" if i % 3 else f"page {i} " * 9) for i in range(60)]
    spans, find = [], decontamination._shared_spans
    monkeypatch.setattr(decontamination, "_shared_spans", lambda *a: spans.append(find(*a)) or spans[0])
    out = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, out.collect())) == [(i, *brute_force(t, items)) for i, t in docs]
    assert 40 <= spans[0].count() <= 40 * 8


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, none).collect()] == [(1, 3, 0, [])]
    assert benchmark_overlap(docs.limit(0), none).count() == 0
