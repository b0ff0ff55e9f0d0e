"""The backoff model's counts, sums and gain over plain word frequencies."""

import math
import os
import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import ngram_model
from flowsieve.llm.ngram_model import discounts, score_documents


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_base_scores_match_plain_counts(spark):
    texts = ["a b a b C", "a  b\tc d", None, "", "x " * 5000, "a b", "new words a"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    training = F.col("doc_id") < 6
    got = {r.doc_id: r for r in score_documents(docs, training).collect()}
    counts = Counter(t for text in texts[:6] for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score < 0


class PlainModel:
    """The same model with dictionaries, one text after another."""

    def __init__(self, texts, order):
        self.order = order
        self.runs = [Counter(r for text in texts for r in self.runs_of(text, n)) for n in range(1, order + 1)]
        self.factors = [discounts(Counter(c.values())) for c in self.runs]
        self.total = sum(self.runs[0].values()) + 0.1 * (len(self.runs[0]) + 1)

    def runs_of(self, text, n):
        run = [None, *tokens(text)]
        return [tuple(run[i - n + 1 : i + 1]) for i in range(max(1, n - 1), len(run))]

    def kept(self, run):
        n, factors = self.runs[len(run) - 1][run], self.factors[len(run) - 1]
        return n * (factors[n - 1] if 0 < n <= len(factors) else 1)

    def chance(self, context, word):
        if not context:
            return (self.runs[0][word,] + 0.1) / self.total
        among = self.runs[len(context) - 1][context] + 1
        if self.runs[len(context)][*context, word]:
            return self.kept((*context, word)) / among
        seen = [r[-1] for r, n in self.runs[len(context)].items() if r[:-1] == context and n]
        left = 1 - sum(self.kept((*context, w)) for w in seen) / among
        return self.chance(context[1:], word) * left / (1 - sum(self.chance(context[1:], w) for w in seen))

    def score(self, text):
        run = [None, *tokens(text)]
        return sum(math.log10(self.chance(tuple(run[max(0, i - self.order + 1) : i]), run[i])) for i in range(1, len(run)))


@pytest.mark.parametrize("order, block_bytes", [(3, 1), (3, 100), (3, 1 << 24), (2, 100), (4, 100)])
def test_scores_match_a_plain_model_whose_chances_add_up_to_one(spark, monkeypatch, order, block_bytes):
    draw = random.Random(3)
    texts = [" ".join(draw.choice("aaaabbbccdefgh") * draw.randint(1, 2) for _ in range(draw.randint(0, 30))) for _ in range(60)]
    texts += [None, "", "never seen words", "a never a", "the " * 3000, texts[0], texts[0]]
    training = [i % 4 != 0 for i in range(len(texts))]
    model = PlainModel([t for t, known in zip(texts, training) if known], order)
    words = [w for w, in model.runs[0]] + ["unknown"]
    for context in [*list(model.runs[order - 2])[:50], ("unknown",) * (order - 1)]:
        if order == 2 or context[-1] is not None:
            assert sum(model.chance(context, w) for w in words) == pytest.approx(1, abs=1e-9)
    monkeypatch.setattr(ngram_model, "_pack", partial(ngram_model._pack, size=block_bytes))
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id string, text string").repartition(3)
    got = {int(r.doc_id): r.score for r in score_documents(docs, F.col("doc_id").cast("int") % 4 != 0, order=order).collect()}
    assert got == {i: pytest.approx(model.score(t), rel=1e-9) for i, t in enumerate(texts)}


def test_held_out_texts_gain_from_context(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = score_documents(docs, F.col("doc_id") % 10 != 0)
    assert found.count() == docs.count()
    sums = found.where("not training").agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert sums.model > sums.base


def test_stored_tables_stay_near_the_size_of_the_texts(spark, data_root, monkeypatch, tmp_path):
    """Blocks of a task share most contexts, so each must not store its own figures for them."""
    monkeypatch.setattr(ngram_model, "new_run_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(ngram_model, "_pack", partial(ngram_model._pack, size=1 << 17))
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    score_documents(docs, F.col("doc_id") % 10 != 0)
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert stored < 1.1 * docs.agg(F.sum(F.octet_length("text"))).first()[0]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row, = score_documents(docs, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
