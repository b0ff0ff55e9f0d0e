"""Secrets and personal data against Python's own regular expressions.

All credentials, addresses and numbers here are made up for the tests.
"""

import os
import random
import re

from pyspark.sql import functions as F

from flowsieve.llm import personal_data
from flowsieve.llm.credentials import find_secrets
from flowsieve.llm.personal_data import find_personal_data, mask_spans
from flowsieve.llm.spans import last_words

A = re.ASCII
SECRETS = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", A | re.I, lambda m: len(m[2]) >= 12),
    ("access", r"AKIA[A-Z0-9]+", A, lambda m: len(m[0]) >= 18),
    ("hex", r"[0-9a-f]+", A, lambda m: len(m[0]) >= 16),
]


def luhn(text):
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0


def count(m):
    return sum(c.isdigit() for c in m[0])


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", A, lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", A, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", A, lambda m: 12 <= count(m) <= 19 and luhn(m[0])),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", A, lambda m: 9 <= count(m) <= 15),
]


def brute_force(text, patterns):
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p, flags, keep) in enumerate(patterns)
             for m in re.finditer(p, text or "", flags) if keep(m)]
    counts = [sum(s[1] == i for s in spans) for i in range(len(patterns))]
    return counts, ",".join(s[2] for s in sorted(spans))


def odd_texts():
    rng = random.Random(4)
    parts = ["password = ", "TOKEN:'", "apikey=\"", "Secret==", "AKIA", "AKIAAKIA", "a@b", "x.y+z@ex-1.co.uk", "_c@d.org", "1.2.3.4", ".5.6.7",
             "300.1.1.1", "0012.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "5", "+1 (555) 010-9999", "+44 20 ", "0f3a" * 5, "Q7" * 9,
             " ", "\n", "é😀", ".", "-", "deadbeefdeadbeef", "token = password: hunter2hunter2", "0" * 15]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(400)] + [
        None, "", "9" * 50000, "a" * 50000, "1.2.3.4 " * 3000, "a@b.c" * 3000]


def test_secrets_match_python(spark):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, f"s{i % 7}", "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, base string")
    for r in find_secrets(rows).collect():
        assert ([r.n_assign, r.n_access, r.n_hex], r.base) == brute_force(texts[r.doc_id], SECRETS)
        assert set(r.base.split(",")) - {""} <= set(r["all"].split(","))


def test_personal_data_matches_python(spark):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    for r in find_personal_data(rows).collect():
        assert ([r.n_email, r.n_ip, r.n_card, r.n_phone], r.base) == brute_force(texts[r.doc_id], PERSONAL)
        assert set(r.base.split(",")) - {""} <= set(r["all"].split(","))


def test_texts_are_searched_once_for_each_pattern(spark, monkeypatch):
    plans, materialize = [], personal_data.materialize

    def planned(df, *where):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, *where)

    monkeypatch.setattr(personal_data, "materialize", planned)
    find_personal_data(spark.range(1).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")))
    assert plans[0].count("regexp_extract_all(") == 5


def test_last_words_start_at_the_space_before_them(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "bc", "é😀", "7.", " ", "  ", "\n", "\t", "\u00a0"]) for _ in range(rng.randrange(12))) for _ in range(300)]
    texts += ["a" * 50000, " " * 50000, "😀a" * 20000 + " b c ", "a b " * 20000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", last_words(F.col("text")).alias("end"))
    for r in rows.collect():
        m = re.search(r"\s\S+\s+\S+\s*\Z", r.text[-50:], A)
        assert r.end == (m[0] if m else r.text)


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    secrets, personal = find_secrets(docs).collect(), find_personal_data(docs).collect()
    assert len(secrets) == len(personal) == len(texts)
    for r in secrets:
        assert ([r.n_assign, r.n_access, r.n_hex], r.base) == brute_force(texts[r.doc_id], SECRETS)
    for r in personal:
        assert ([r.n_email, r.n_ip, r.n_card, r.n_phone], r.base) == brute_force(texts[r.doc_id], PERSONAL)


def test_ownership_separates_examples_from_live_values(spark):
    live, example = "Zx8Qm2Lp0Vt7Rw4Yk9Bs", "Hq3Nd6Fj1Gc5Xv8Tz2Mk"
    rows = [(1, f"use {live} here", "a"), (2, f"again {live}", "a"), (3, f"like {example}", "a"), (4, f"like {example}", "b"), (5, f"token={example}", None)]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[1]["all"] == "owned:4:24" and got[2]["all"] == "owned:6:26" and got[1].n_live == 1
    assert got[3]["all"] == got[4]["all"] == "" and got[3].n_copied == 1
    assert got[5]["all"] == got[5].base == "assign:0:26" and got[5].n_copied == 1


def test_copies_in_many_repositories_of_one_owner_are_examples(spark):
    few, many = "Zx8Qm2Lp0Vt7Rw4Yk9Bs", "Hq3Nd6Fj1Gc5Xv8Tz2Mk"
    rows = [(i, few if i < 10 else many, "a") for i in range(21)] + [(0, few, "a")]
    got = [(r.doc_id, r["all"], r.n_live, r.n_copied) for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    assert sorted(got) == [(0, "owned:0:20", 1, 0)] + [(i, "owned:0:20", 1, 0) if i < 10 else (i, "", 0, 1) for i in range(21)]


def test_long_tokens_are_judged_whole(spark):
    late_digit, late_variety = "Qwertyuiop" * 8 + "7", "z7" * 3000 + "BcDeFgHiJk"
    rows = [(1, late_digit, "a"), (2, f"see {late_variety}", "a"), (3, "a7BcDeFgH" * 3, "a"), (4, "Qwertyuiop" * 8, "a")]
    got = {r.doc_id: r["all"] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {1: "owned:0:81", 2: "owned:4:6014", 3: "", 4: ""}


def test_contexts_reveal_unknown_identifiers(spark):
    rows = [(i, f"please write to u{i}@mail.example or call") for i in range(6)]
    rows += [(10, "please write to staff#0042 today"), (11, "the year was 1999 then"), (12, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(docs)
    got = {r.doc_id: r["all"] for r in found.collect()}
    assert got[10] == "revealed:16:26" and got[11] == "" and got[12] == "" and got[0] == "email:16:31"
    masked = {r.doc_id: r.text for r in mask_spans(docs, found).collect()}
    assert masked[10] == "please write to [revealed] today" and masked[0] == "please write to [email] or call"
    assert masked[11] == rows[7][1] and masked[12] is None


def test_contexts_are_the_two_words_before_whatever_they_hold(spark):
    """Digits in these words and great length neither hide an identifier nor mix up two contexts."""
    long = "x" * 80
    rows = [(i, f"please write2 to{i % 2} u{i}@mail.example or call") for i in range(8)]
    rows += [(10 + i, f"a{long} is v{i}@mail.example or so") for i in range(4)]
    rows += [(20, "please write2 to1 staff#0042 today"), (21, f"a{long} is staff#0043"), (22, f"b{long} is staff#0044"), (23, "write to1 staff#0045")]
    got = {r.doc_id: r["all"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[20] == "revealed:18:28" and got[21] == "revealed:85:95" and got[22] == got[23] == ""


def test_punctuation_and_spaces_in_known_values_cost_no_trust(spark):
    cards = [next(c for c in (f"{4000 + i} 1111 1111 111{d}" for d in range(10)) if luhn(c)) for i in range(6)]
    rows = [(i, f"please write to u{i}@mail.example, or call") for i in range(6)]
    rows += [(10 + i, f"paid by card number {c} today") for i, c in enumerate(cards)]
    rows += [(20, "please write to staff#0042 today"), (21, "paid by card number ZX-77 today")]
    got = {r.doc_id: r["all"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[20] == "revealed:16:26" and got[21] == "revealed:20:25"
    assert got[0] == "email:16:31" and got[10] == "card:20:39"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert find_secrets(docs).count() == find_personal_data(docs).count() == 0
