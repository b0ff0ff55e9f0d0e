"""Ranked search against a plain score of every document for every item."""

import math
import random
import re

from flowsieve.llm import lexical_search as ls


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, items, top):
    """Each item's best documents, scored one by one."""
    held = [(doc, words(text)) for doc, text in docs]
    n_docs, n_words = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for item, text in items:
        scores = []
        for doc, found in held:
            score = 0
            for term in set(words(text)) & set(found):
                df, tf = sum(term in w for _, w in held), found.count(term)
                m = 10 + 90 * len(found) * n_docs // n_words
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1) if score]
    return out


def ranked(spark, docs, items, top=10, doc_type="long"):
    docs = spark.createDataFrame([(*d, "mine") for d in docs], f"doc_id {doc_type}, text string, score string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, ls.rank_documents(docs, items, top).collect()), key=str)


def test_equals_scoring_every_document(spark, monkeypatch):
    """Common and rare words, many copies, ties, nulls, repeated ids, and buckets of few documents."""
    monkeypatch.setattr(ls, "BUCKET_IMPACTS", 40)
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "日本", "ÀB"]
    text = lambda n: " ".join(vocabulary[int(len(vocabulary) * draw.random() ** 3)] for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(150)]
    docs += [(1000 - i, docs[7][1].upper()) for i in range(40)] + [(3, "w59"), (None, "w59 w58"), (None, "w59 w58"), (5000, None), (5001, " .,-")]
    items = [(i, text(draw.choice([1, 8, 30]))) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "unheard"), (23, "w59"), (20, "w58")]
    assert ranked(spark, docs, items) == sorted(plain_ranking(docs, items, 10), key=str)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "ab cde  F.\x00é".encode() * 50
    whole = ls.count_words(text)
    monkeypatch.setattr(ls, "PIECE_BYTES", 3)
    assert ls.count_words(text) == whole and whole.total() == 50 * 4 - 49


def test_blocks_of_items_text_ids_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ls, "QUERY_BYTES", 1)
    docs, items = [("b", "x y"), ("a", "x y"), ("c", "z")], [(1, "x"), (2, "z x")]
    assert ranked(spark, docs, items, 2, "string") == plain_ranking(docs, items, 2)
    assert ranked(spark, [], items) == ranked(spark, [(1, "x")], []) == []
