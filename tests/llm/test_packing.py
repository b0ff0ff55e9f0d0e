"""Packed pieces cover every token once, and cuts are as good as exhaustive search."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowsieve.llm import packing
from flowsieve.llm.packing import choose_cuts, pack_documents


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_cuts_cost_as_little_as_any():
    rng = random.Random(6)
    for _ in range(200):
        places = np.cumsum([rng.randrange(1, 9) for _ in range(30)]).tolist()
        penalties = [rng.randrange(6) for _ in places]
        best = {0: 0}
        for place, penalty in zip(places, penalties):
            best[place] = min(c + 12 - (place - p) + penalty for p, c in best.items() if place - p <= 12)
        cuts = choose_cuts(places, penalties, 12)
        at = dict(zip(places, penalties))
        cost = sum(12 - (b - a) + at[b] for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == places[-1] and cost == best[places[-1]]


def test_every_token_lies_in_one_piece(spark, data_root, rank_file):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    tokenizer = Tokenizer.from_file(rank_file.replace(".tiktoken", ".json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    rows = pack_documents(docs, rank_file).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert pieces.keys() == ids.keys()
    for i, own in pieces.items():
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids[i]) and r.length > 0
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[i][r.start : at].tobytes())
        assert at == len(ids[i])
    filled = 0
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
        filled += at
    assert filled > 0.985 * 1024 * len(sequences)


def test_long_texts_tokenise_alike_in_parts(monkeypatch, rank_file):
    monkeypatch.setattr(packing, "LONG_TEXT", 40)
    encoding, _ = packing.load_tokenizer(rank_file)
    rng = random.Random(7)
    for _ in range(50):
        text = "".join(rng.choice(["word", " ", "\n", "\n\n", "é.", "12", " \n", "x\ny", "<|endoftext|>"]) for _ in range(200))
        assert packing.encode(encoding, text).tolist() == [*encoding.encode(text, allowed_special="all"), 0]


def test_odd_rows(spark, rank_file):
    rows = [(1, None, 5), (1, "", 5), (2, "a" * 20000, 5), (None, "b", 5)]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), rank_file)
    assert sum(r.length for r in out.where("doc_id = 1").collect()) == 2
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), rank_file).count() == 0
