"""Cross-parsing against plain string search, and accuracy on documents held out."""

import os
import random

from pyspark.sql import functions as F

from flowsieve.llm.language_id import SEGMENT_BYTES, count_phrases, fit, identify_languages, sample_languages


def phrases(text, sample):
    n = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        n, at = n + 1, end
    return n


def test_phrases_are_longest_matches():
    rng = random.Random(9)
    word = lambda letters, n: bytes(rng.choice(letters) for _ in range(n))
    samples = {"x": word(b"aab c", 400), "y": word(b"abbd ", 300)}
    texts = [word(b"abcde ", rng.randrange(SEGMENT_BYTES)) for _ in range(40)] + [b"", b"zz"]
    got = count_phrases(fit(samples), texts)
    for i, name in enumerate("xy"):
        assert got[i].tolist() == [phrases(t, samples[name]) for t in texts]
    long = word(b"abc ", 3 * SEGMENT_BYTES + 5)
    cut = [long[i : i + SEGMENT_BYTES] for i in range(0, len(long), SEGMENT_BYTES)]
    assert count_phrases(fit(samples), [long])[0, 0] == sum(phrases(p, samples["x"]) for p in cut)


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 5 == 0
    found = identify_languages(docs.where(held_out), sample_languages(docs.where(~held_out)))
    right = found.join(docs, "doc_id").where("n_chars > 40").agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "12 !?", "a"), (4, "Ωmega", "a"), (5, "the cat", None)], "doc_id long, text string, score string")
    samples = {"en": b"the cat sat on the mat", "fr": b"le chat est sur le tapis", "none": b""}
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, samples).collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] in ("en", "fr") and got[5] == "en"
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}
    empty = docs.limit(0).withColumn("lang", F.lit("en"))
    assert sample_languages(empty) == {} and identify_languages(empty, samples).count() == 0
