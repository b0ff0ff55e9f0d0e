"""Removed strings against a count of every string of the corpus."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from flowsieve.llm.repeated_text import remove_repeated_strings, string_hashes


def brute_force(texts, length):
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = True
        yield bytes(b for b, g in zip(t, gone) if not g), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_hashes_follow_content():
    data = np.random.default_rng(1).integers(0, 3, 500).astype(np.uint8)
    for length in (1, 2, 7, 32, 200):
        found = string_hashes(data, length)
        strings = [data[i : i + length].tobytes() for i in range(len(data) - length + 1)]
        assert len(found) == len(strings) and len(set(zip(found.tolist(), strings))) == len(set(strings)) == len(set(found.tolist()))


@pytest.mark.parametrize("length", [20, 200])
def test_matches_brute_force(spark, length):
    rng = random.Random(length)
    prose = lambda n: "".join(rng.choice("ab é\n") for _ in range(n))
    shared = [prose(rng.randrange(length // 2, 3 * length)) for _ in range(5)]
    texts = [prose(rng.randrange(3 * length)) + rng.choice(shared)[rng.randrange(9) :] + prose(rng.randrange(length)) + rng.choice(shared) for _ in range(50)]
    texts += [None, "", "x" * (3 * length), shared[0], texts[3], texts[3][:-1] + "!", "y" * length, "z" * (length + 1)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)] + [(4, texts[4], "k")], "doc_id long, text string, kept string")
    want = sorted((i, *w) for i, w in zip([*range(len(texts)), 4], brute_force([*texts, texts[4]], length)))
    for options in ({}, {"block_bytes": 150}):  # the second hashes most texts in parts
        assert sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_strings(docs, length=length, **options).collect()) == want


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = docs.collect()
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_strings(docs).collect()}
    assert got == {r.doc_id: w for r, w in zip(rows, brute_force([r.text for r in rows], 200))}
    assert remove_repeated_strings(docs.limit(0)).count() == 0
