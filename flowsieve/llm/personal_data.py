"""Find personal data by fixed patterns, and more of it by the words that introduce it.

E-mail and IP addresses, payment cards and phone numbers are found by their form and are the
seeds. The words before a seed are a *context*. Contexts and the identifier-like tokens that
follow them form a graph: a context is as trustworthy as the share of its tokens that are
known, a token as trustworthy as its contexts together. Scoring the two in turn, over a few
rounds, tells contexts that reliably introduce identifiers, and these reveal identifiers of
forms that no pattern knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.spans import last_words, matches, outside_base, places, spans_per_row, words_before
from flowsieve.session import materialize, new_run_dir

# Possessive, and only from where a run of characters starts: linear in the text's length.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A token with a digit in it.
IDENTIFIER = r"(?<!\S)(?=[^\s0-9]*+[0-9])\S++"
KINDS = ["email", "ip", "card", "phone"]
PATTERNS = dict(zip([*KINDS, "revealed"], [EMAIL, IP, CARD, PHONE, IDENTIFIER]))

ROUNDS = 3
# Distinct known identifiers that a context must introduce before it reveals others.
SUPPORT = 3
CONFIDENCE = 0.5


def unused_name(name: str, docs: DataFrame) -> str:
    """``name``, with as many ``_`` behind it as it takes to differ from all columns."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda x, i: F.when(
        i % 2 == 1, doubled(F.ascii(x) - 48)).otherwise(F.ascii(x) - 48))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    low_parts = F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(F.col(kind) == "ip", low_parts)
            .when(F.col(kind) == "card", F.when(count.between(12, 19), _luhn(digits)).otherwise(False))
            .when(F.col(kind) == "phone", count.between(9, 15))
            .otherwise(True))


def _may_match(kind: str, text: str) -> Column:
    """Whether a text has a character that every match of the kind's pattern has; far cheaper to tell than a match."""
    sign = {"email": "@", "phone": "+"}.get(kind)
    return F.contains(text, F.lit(sign)) if sign else F.col(text).rlike("[0-9]")


def trusted_contexts(edges: DataFrame, seeds: DataFrame, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Contexts that reliably introduce identifiers, from ``edges(context, value)``.

    ``seeds(value)`` are known to be identifiers. Each round scores a context by the share of
    its distinct values that are known, then a value by the chance that one of its trusted
    contexts is right; values of half a chance or more join the known ones. A context needs
    ``SUPPORT`` known values. Contexts and values may have any number of edges.
    """
    edges = materialize(edges.distinct(), f"{folder}/edges")
    scores = seeds.distinct().withColumn("score", F.lit(1.0))
    for step in range(rounds):
        contexts = materialize(
            edges.join(scores, "value", "left").groupBy("context").agg(
                F.count("score").alias("known"), (F.sum(F.coalesce("score", F.lit(0.0))) / F.count("*")).alias("confidence"))
            .where((F.col("known") >= SUPPORT) & (F.col("confidence") >= CONFIDENCE)), f"{folder}/contexts-{step}")
        revealed = edges.join(contexts, "context").groupBy("value").agg(
            (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))))).alias("score"))
        scores = seeds.distinct().withColumn("score", F.lit(1.0)).unionByName(revealed).groupBy("value").agg(F.max("score").alias("score"))
    return contexts.select("context", "confidence")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Personal data of each document, with identifiers that their contexts reveal.

    Returns one row per row of ``docs``: its id; ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, the matches of the fixed patterns; ``base``, their spans as
    ``kind:start:end`` in code points; and ``all``, the same with ``revealed`` spans. A null
    text is empty, and repeated documents or ids keep a row each. Other columns are not read.
    """
    run = new_run_dir(docs.sparkSession, "personal_data")
    none = F.array().cast("array<struct<kind:string,rank:int,number:int,value:string,skipped:int,before:string>>")
    # Values get columns of their own, as each is used several times and would be searched for as often.
    values = {k: F.when(_may_match(k, "text"), F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(k) for k, p in PATTERNS.items()}
    found = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .select("row", "id", "text", *values.values())
        .select("row", "id", F.concat(*(F.coalesce(matches("text", k, i, p, last_words, F.col(k)), none) for i, (k, p) in enumerate(PATTERNS.items()))).alias("found")),
        f"{run}/found")
    first, second = words_before()
    spans = materialize(
        places(found.where(F.size("found") > 0).select("row", F.explode("found").alias("m")).select("row", "m.*"))
        .withColumn("context", F.when(second != "", F.lower(F.concat_ws(" ", first, second))))
        .where(_valid("kind", "value")).withColumn("base", F.col("kind") != "revealed").withColumn("free", outside_base())
        .select("row", "kind", "rank", "start", "end", "base", "free", "value", "context"),
        f"{run}/spans")
    known = spans.where("base")
    # A token that shares characters with a pattern's span is that span's own value, with
    # punctuation or in part: neither an unknown value of its context nor news.
    contexts = trusted_contexts(
        spans.where("(base or free) and context is not null").select("context", "value"), known.select("value"), run)
    revealed = spans.where("free and not base").join(contexts, "context", "left_semi")
    columns = ["row", "kind", "rank", "start", "end", "base"]
    per_row = spans_per_row(known.select(*columns).unionByName(revealed.select(*columns)), KINDS)
    return found.select("row", F.col("id").alias(doc_id)).join(per_row, "row", "left").select(
        doc_id, *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.coalesce("base", F.lit("")).alias("base"), F.coalesce("all", F.lit("")).alias("all"))


def _mask(text: str | None, spans: str | None) -> str | None:
    if not spans:
        return text
    at, parts = 0, []
    for kind, start, end in (s.split(":") for s in spans.split(",")):
        start, end = max(at, int(start)), int(end)
        if start < end:
            parts += [text[at:start], f"[{kind}]"]
            at = end
    return "".join([*parts, text[at:]])


def mask_spans(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with each span of ``found.all`` in ``text`` replaced by its kind in brackets.

    Ids must be unique; documents without a row in ``found`` stay as they are, and so do all
    other columns, whatever their names.
    """
    spans = unused_name("spans", docs)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(_mask, batch.column("text").to_pylist(), batch.column(spans).to_pylist())
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield batch.drop_columns([spans])

    wanted = found.where("`all` != ''").select(doc_id, F.col("all").alias(spans))
    return docs.join(wanted, doc_id, "left").select(*docs.columns, spans).mapInArrow(mask, schema)
