"""Fingerprints and their neighbours against plain Python."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flowsieve.llm.fingerprints import add_fingerprints, count_near, likeness
from flowsieve.llm.words import find_words, mix


def test_count_near_matches_all_pairs(spark):
    rng = random.Random(8)
    prints = []
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(5):
            prints.append(x - (1 << 63))
            for p in rng.sample(range(64), rng.randrange(0, 5)):
                x ^= 1 << p
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.fingerprint: r.n_near for r in count_near(table.limit(150), table).collect()}
    near = lambda a: sum(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for b in prints)
    assert got == {p: near(p) for p in prints[:150]}


def fingerprint(text):
    """Every pair of neighbouring words votes on each bit, one by one."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    h = [int(find_words(pa.array([w])).hashes()[0]) for w in words]
    length = [len(w.encode()) for w in words]
    if len(words) == 1:
        h, length = h + [0], length + [0]
    votes = [(int(mix(np.array([(a * 3 + b) % (1 << 64)], np.uint64))[0]), min(m + n, 24)) for a, b, m, n in zip(h, h[1:], length, length[1:])]
    total = sum(w for _, w in votes)
    bits = sum(1 << b for b in range(64) if 2 * sum(w for t, w in votes if t >> b & 1) > total)
    return bits - (bits >> 63 << 64)


def test_fingerprints_match_plain_votes(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["The", "of", "Über", "a", "extraordinarily-long-compound-word", "x1", "é😀"]) for _ in range(n)) for n in (1, 2, 3, 9, 40, 300)]
    rows = [(f"doc-{i}", t, "x", i) for i, t in enumerate([*texts, texts[4], None, "", " \t "])]
    # A text id, a column that clashes with the result's, and one with a dot in its name.
    docs = spark.createDataFrame(rows, "doc_id string, text string, fingerprint string, `a.b` int")
    found = add_fingerprints(docs)
    assert found.columns == ["doc_id", "a.b", "fingerprint"]
    assert sorted(map(tuple, found.collect())) == sorted((i, n, fingerprint(t)) for i, t, _, n in rows)
    assert add_fingerprints(docs.limit(0)).count() == 0
    two = add_fingerprints(docs, {"doc_id": "of_id", "text": "of_text"}).collect()
    assert sorted((r["a.b"], r.of_id, r.of_text) for r in two) == [(n, fingerprint(i), fingerprint(t)) for i, t, _, n in rows]


def test_edited_texts_stay_alike(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).where("length(text) > 200")
    half = F.concat(F.expr("left(text, length(text) div 2)"), F.reverse(F.expr("right(text, length(text) div 2)")))
    found = add_fingerprints(docs.select("text", half.alias("edited"), F.reverse("text").alias("other")), {"text": "a", "edited": "b", "other": "c"})
    mean = found.agg(F.avg(likeness("a", "b")).alias("edited"), F.avg(likeness("a", "c")).alias("other")).first()
    assert mean.edited > mean.other + 0.1
