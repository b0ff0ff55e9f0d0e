"""The stages together, on documents made up for the test."""

import os
import random

import corpus_pipeline


def test_stages_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).first()
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choice("aeionrst") for _ in range(5)) for _ in range(60))
    first = prose()
    rows = [(1, first), (2, first), (3, first.replace(" ", "  ")), (4, "12 %% 34"), (5, None), (6, items.text), (7, prose() + " mail a@b.example now"), (8, prose())]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 6, 7, 8], [1, 6, 7, 8], [1, 7, 8], [1, 7, 8]]
    texts = {r.doc_id: r for r in docs.collect()}
    assert texts[7].text.endswith(" mail [email] now") and texts[7].n_chars == len(texts[7].text) and texts[1].text == first
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, folder).collect()} == {1, 7, 8}


def test_repeated_and_missing_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    item = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).first().text
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choice("aeionrst") for _ in range(5)) for _ in range(60))
    twice, clean, other, nameless, copied = (prose() for _ in range(5))
    mail = " mail a@b.example now"
    rows = [(1, twice + mail), (1, twice + mail), (1, twice + mail), (2, "12 34"), (2, clean), (3, item), (3, other + mail), (3, prose() + mail),
            (None, "56 78"), (None, item), (None, nameless + mail), (None, nameless + mail), (None, copied), (9, copied)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    masked = " mail [email] now"
    want = [(1, twice + masked), (2, clean), (3, other + masked), (3, rows[7][1].replace(mail, masked)), (None, nameless + masked), (9, copied)]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(want, key=str)


def test_columns_of_any_name_stay(spark, data_root):
    rng = random.Random(6)
    texts = {i: " ".join("".join(rng.choice("aeionrst") for _ in range(5)) for _ in range(60)) for i in range(4)}
    rows = [(i, t + " mail a@b.example now", "en", f"spans {i}", i, "k", "c") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, spans string, _row_key long, key string, component_id string")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        assert docs.columns == columns
    assert sorted(map(tuple, docs.collect())) == [(i, t + " mail [email] now", *r[2:]) for (i, t), r in zip(texts.items(), rows)]


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None), (2, "12 34", None), (3, None, "en"), (4, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_whole_run(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert out.count() > 0 and "sequence_id" in out.columns
