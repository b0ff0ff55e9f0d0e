"""Near-duplicate documents by SimHash fingerprints that meet half-way.

A fingerprint's bits are majority votes of its word shingles' hashes. To find all pairs
within ``radius`` bits, every fingerprint emits the variants that lie within half the radius
of it; two fingerprints within the radius always emit a common one. Rows meet on the variant
alone, so no pairs are formed: all fingerprints at a variant are linked to one that is close
enough to it to be within the radius of each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.components import connected_components
from flowsieve.llm.words import blocks, find_words
from flowsieve.session import materialize, new_run_dir

SHINGLE_WORDS = 3
RADIUS_BITS = 3
HASH_SEED = 42


def shingle_fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text over its ``shingle``-word shingles' XXH64 hashes."""
    words = find_words(texts)
    text, start, end = words.text, words.start.tolist(), words.end.tolist()
    out = np.zeros(len(texts), np.uint64)
    first = words.first().tolist()
    for row, (a, b) in enumerate(zip(first, first[1:])):
        if a == b:
            continue
        last = min(a + shingle, b) - 1
        n = b - last
        hashes = np.fromiter((xxhash.xxh64_intdigest(text[i:j], HASH_SEED) for i, j in zip(start[a : a + n], end[last:b])), np.uint64, n)
        votes = np.zeros(64, np.int64)
        for i in range(0, n, 1 << 16):
            votes += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        out[row] = np.packbits(2 * votes > n).view(np.uint64)[0]
    return out


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        prints = pa.array(shingle_fingerprints(block.column("text"), shingle).view(np.int64))
        yield pa.RecordBatch.from_arrays([block.column("id"), prints], names=["id", "fingerprint"])


def variant_masks(bits: int, radius: int) -> tuple[list[int], list[int], int]:
    """Bit masks whose exclusive-or with a word gives the variants it emits.

    One list for words with an even number of set bits, one for odd; any two words within
    ``radius`` share a variant. The masks of at most ``radius // 2`` bits come first; their
    number is the third value. An odd radius needs masks of one bit more on one side of each
    pair. The words of such a pair differ in parity, and more than half of their differing
    bits lie in the same half of the word, so even words cover the lower half and odd words
    the upper half.
    """
    def masks(places, size):
        return [sum(1 << p for p in c) for c in combinations(places, size)]

    inner = [m for size in range(radius // 2 + 1) for m in masks(range(bits), size)]
    if radius % 2 == 0:
        return inner, inner, len(inner)
    outer = radius // 2 + 1
    return inner + masks(range(bits // 2), outer), inner + masks(range(bits // 2, bits), outer), len(inner)


def _variants(word: str, bits: int, radius: int):
    """(place, variant) pairs of a column, as an array; and how many places are inner ones."""
    even, odd, inner = variant_masks(bits, radius)
    signed = lambda masks: F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks))
    masks = F.when(F.bit_count(word) % 2 == 0, signed(even)).otherwise(signed(odd))
    return masks, inner


def _maybe_near(prints: DataFrame, radius: int) -> DataFrame:
    """Leave out fingerprints that cannot have another within ``radius``.

    Of two fingerprints within the radius, one half differs in at most ``radius // 2`` bits,
    so the halves, far fewer variants each, already meet.
    """
    halves = prints.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("half")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fingerprint", 32).alias("half")))).alias("h")).select("fingerprint", "h.*")
    masks, _ = _variants("half", 32, radius // 2)
    halves = halves.select("fingerprint", "side", "half", F.explode(masks).alias("mask")).select(
        "fingerprint", "side", F.col("half").bitwiseXOR(F.col("mask")).alias("half"))
    shared = halves.groupBy("side", "half").agg(F.count("*").alias("n")).where("n > 1").select("side", "half")
    # Spark guesses an exploded table's size from what it was before; never broadcast one.
    return halves.join(shared.hint("merge"), ["side", "half"]).select("fingerprint").distinct()


def near_fingerprints(prints: DataFrame, radius: int, folder: str) -> DataFrame:
    """Edges (u, v) between distinct fingerprints; within ``radius`` of each other each.

    Two fingerprints within the radius are always connected, though maybe through a third.
    """
    masks, inner = _variants("fingerprint", 64, radius)
    near = materialize(_maybe_near(prints, radius), f"{folder}/near")
    variants = near.select("fingerprint", F.posexplode(masks).alias("place", "mask")).select(
        "fingerprint", "place", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    centres = variants.where(F.col("place") < inner).groupBy("variant").agg(F.min("fingerprint").alias("v"))
    return variants.join(centres.hint("merge"), "variant").where("fingerprint != v").select(F.col("fingerprint").alias("u"), "v")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", shingle: int = SHINGLE_WORDS, radius: int = RADIUS_BITS) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates that it belongs to.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (a signed long) and
    ``component_id``, the smallest id that links of ``radius`` or fewer differing bits reach.
    Texts are split at ASCII white space after lower-casing A-Z; a text with fewer words than
    a shingle has one shingle, and a null or blank one has fingerprint zero, which links like
    any other. A document without an id gets the group's smallest id, null if none has one.
    Other columns are not read.
    """
    run = new_run_dir(docs.sparkSession, "near_duplicates")
    id_type = docs.schema[doc_id].dataType.simpleString()
    prints = materialize(
        docs.select(F.col(doc_id).alias("id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(lambda rows: _fingerprint_rows(rows, shingle), f"id {id_type}, fingerprint long"),
        f"{run}/fingerprints",
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), f"{run}/distinct")
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), radius, run), f"{run}/components")
    # Most fingerprints are alone; only those with a neighbour have a row in groups.
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = materialize(named.join(smallest, "component").select("fingerprint", "component_id"), f"{run}/groups")
    return prints.join(named, "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")
