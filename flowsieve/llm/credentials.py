"""Find secrets in documents and tell live ones from examples by who holds them.

Fixed patterns find assignments of passwords and tokens, access keys and long hexadecimal
strings. Any other long token of mixed characters is a candidate. Over the whole corpus the
hashes of all these values are counted by distinct repository and owner: a value that one
owner alone holds, in few repositories, looks live; one that several owners or many
repositories carry is a copied example.
Everything runs as SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.spans import matches, outside_base, places, spans_per_row
from flowsieve.session import materialize, new_run_dir

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The whole run of characters is one match, so the least length can stand in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}+"
HEXADECIMAL = r"[0-9a-f]{16,}+"
ASSIGNED_LENGTH = 12
# A token of 20 or more credential characters, at least one of them a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
# All characters that a value of any pattern can have.
CHARACTERS = string.ascii_letters + string.digits + "+/_.=-"
KINDS = ["assign", "access", "hex"]
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your[-_]?|xxxx|0000|1234"
# A value held by more owners than this is a copied example.
LIVE_OWNERS = 1
# So is one in more repositories than this, even of one owner: nobody spreads a live key that far.
LIVE_REPOSITORIES = 10


def looks_random(value: Column) -> Column:
    """Ten or more different characters, digits and letters, and no placeholder word."""
    # Searched for one by one, so that a value of megabytes is not taken apart.
    letters = F.aggregate(F.split(F.lit(" ".join(CHARACTERS)), " "), F.lit(0), lambda n, c: n + F.contains(value, c).cast("int"))
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(PLACEHOLDER) & (letters >= 10)


def ownership(values: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each ``hash``; ``values`` has (hash, repository, owner).

    Counted in steps, so a value that a third of all rows carry is summed up early.
    """
    pairs = values.groupBy("hash", "owner", "repository").count()
    owners = pairs.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Secrets of each document, with those that only their corpus-wide ownership gives away.

    Returns one row per row of ``docs``: its id; ``n_assign``, ``n_access`` and ``n_hex``, the
    matches of the fixed patterns; ``base``, their spans as ``kind:start:end`` in code points;
    ``all``, the same with ``owned`` spans, random-looking tokens outside them that look
    live; ``n_live`` and ``n_copied``, the random-looking values of the document that look live
    (one owner, at most ``LIVE_REPOSITORIES`` repositories) and that are copied examples. A null text is empty, a null repository or owner
    counts as one of its own, and repeated documents keep a row each. Other columns are not read.
    """
    run = new_run_dir(docs.sparkSession, "secrets")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), text.alias("text"))
    patterns = zip([*KINDS, "owned"], [ASSIGNMENT, ACCESS_KEY, HEXADECIMAL, CANDIDATE])
    none = F.array().cast("array<struct<kind:string,rank:int,number:int,value:string,skipped:int,before:string>>")
    found = materialize(scanned.select(
        "row", "id", "repository", "owner",
        F.concat(*(F.coalesce(matches("text", kind, i, p), none) for i, (kind, p) in enumerate(patterns))).alias("found")),
        f"{run}/found")

    spans = places(found.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("m"))
                   .select("row", "repository", "owner", "m.*"))
    assigned = F.regexp_extract("value", ASSIGNMENT, 1)
    spans = spans.withColumn("value", F.when(F.col("kind") == "assign", assigned).otherwise(F.col("value")))
    spans = spans.where((F.col("kind") != "assign") | (F.length("value") >= ASSIGNED_LENGTH)).withColumn("base", F.col("kind") != "owned")
    # A candidate that touches a span of the fixed patterns is that span's own value.
    spans = materialize(
        spans.withColumn("free", outside_base()).where("base or free").select(
            "row", "repository", "owner", "kind", "rank", "start", "end", "base",
            F.when(looks_random(F.col("value")), F.sha2("value", 256)).alias("hash")).where("base or hash is not null"),
        f"{run}/spans")

    held = ownership(spans.where("hash is not null").select("hash", "repository", "owner"))
    random = spans.where("hash is not null").join(held, "hash")
    judged = random.withColumn("live", (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)).drop("owners", "repositories").unionByName(
        spans.where("hash is null").withColumn("live", F.lit(None).cast("boolean")))
    kept = judged.where("base or live")
    per_row = spans_per_row(kept, KINDS).join(
        judged.groupBy("row").agg(F.count(F.when(F.col("live"), 1)).alias("n_live"), F.count(F.when(~F.col("live"), 1)).alias("n_copied")),
        "row", "full")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.select("row", F.col("id").alias(doc_id)).join(per_row, "row", "left").select(
        doc_id, *(count(f"n_{k}") for k in KINDS), F.coalesce("base", F.lit("")).alias("base"),
        F.coalesce("all", F.lit("")).alias("all"), count("n_live"), count("n_copied"))
