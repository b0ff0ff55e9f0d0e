"""Find passages of benchmark items in training documents by winnowed fingerprints.

A *window* is ``window`` consecutive words of an item; an item with fewer words is one window
of its own length. Of every window the smallest hash of its word n-grams is kept, on both
sides, so a document that repeats a window always shares a kept n-gram with the item. The
documents' n-grams that some item has are extended to the windows around them, and a window
that is an item's, word by word, marks its words as contaminated.

Many items may share a passage, such as an instruction, and so may many documents. Documents
therefore meet each distinct window once, not once an item; windows with the same items share
one list of them, and so do documents with the same lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.words import ALPHANUMERIC, Words, blocks, find_words, mix
from flowsieve.session import materialize, new_run_dir

WINDOW_WORDS = 13
GRAM_WORDS = 7
# The bitmap of item n-grams that every task gets has 2**24 bits (2 MB) whatever the items' number.
BITMAP_BITS = 24

_GRAM = "struct<need:int,hash:bigint,at:bigint,seed:string,before:array<string>,after:array<string>>"
_GRAM_ARROW = pa.struct([
    ("need", pa.int32()), ("hash", pa.int64()), ("at", pa.int64()), ("seed", pa.string()),
    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string())),
])


def _gram_hashes(words: Words, sizes: set[int]) -> dict[int, np.ndarray]:
    """For each size the hash of the words' n-gram that starts at each word."""
    h, sums, out = words.hashes(), None, {}
    for i in range(max(sizes, default=0)):
        shifted = np.roll(h, -i) * np.uint64(2 * i + 0x9E3779B97F4A7C15)
        sums = shifted if sums is None else mix(sums) + shifted
        if i + 1 in sizes:
            out[i + 1] = mix(sums)
    return out


def _winnowed(h: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, need: int, size: int) -> np.ndarray:
    """Which n-grams at ``at`` are the smallest of some window inside ``first`` to ``last``."""
    span = need - size + 1
    kept = np.zeros(len(at), bool)
    for back in range(span):
        window = at - back
        inside = (window >= first) & (window + need <= last)
        smallest = np.minimum.reduce([h[np.clip(window + i, 0, len(h) - 1)] for i in range(span)])
        kept |= inside & (h[at] == smallest)
    return kept


def _grams(words: Words, h: np.ndarray, at: np.ndarray, need: int, size: int) -> list[tuple[int, dict]]:
    """(row, n-gram with the words around it) for the winnowed n-grams among ``at``."""
    bounds = words.first()
    row = np.searchsorted(bounds, at, "right") - 1
    kept = _winnowed(h, at, bounds[row], bounds[row + 1], need, size)
    around = need - size
    out = []
    for i, r in zip(at[kept].tolist(), row[kept].tolist()):
        first, last = int(bounds[r]), int(bounds[r + 1])
        low, high = max(first, i - around), min(last, i + size + around)
        text = words.text[words.start[low] : words.end[high - 1]].decode("utf-8", "replace").split(" ")
        out.append((r, {
            "need": need, "hash": int(h[i].astype(np.int64)), "at": i - first,
            "seed": " ".join(text[i - low : i - low + size]),
            "before": text[: i - low][::-1], "after": text[i - low + size :],
        }))
    return out


def _with_grams(batches: Iterator[pa.RecordBatch], window: int, size: int, short: list[int] | None, bitmap: np.ndarray | None):
    """Replace ``text`` by its number of words and its winnowed n-grams.

    Without a bitmap the texts are items: each has n-grams for its own window length. With
    one they are documents: n-grams for every window length, where the bitmap has them.
    """
    for block in blocks(batches):
        words = find_words(block.column("text"), ALPHANUMERIC)
        grams: list[list[dict]] = [[] for _ in range(block.num_rows)]
        lengths = {window, *(short if bitmap is not None else words.per_row[words.per_row < window].tolist())} - {0}
        sizes = {n: size if n == window else n for n in lengths}
        h = _gram_hashes(words, set(sizes.values()))
        for need, n in sizes.items() if len(words.start) else ():
            if bitmap is None:
                fits = words.per_row >= window if need == window else words.per_row == need
                at = np.flatnonzero(np.repeat(fits, words.per_row))
            else:
                slot = h[n] >> np.uint64(64 - BITMAP_BITS)
                at = np.flatnonzero((bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
            for row, gram in _grams(words, h[n], at, need, n):
                grams[row].append(gram)
        kept = [i for i, name in enumerate(block.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(block.column(i) for i in kept), pa.array(words.per_row, pa.int64()), pa.array(grams, pa.list_(_GRAM_ARROW))],
            names=[*(block.schema.names[i] for i in kept), "n_words", "grams"],
        )


def _windows(grams: DataFrame) -> DataFrame:
    """Every window that holds the n-gram of a row: its words, and how many of them come before the n-gram."""
    around = F.col("need") - F.size(F.split("seed", " "))
    lefts = F.sequence(F.greatest(F.lit(0), around - F.size("after")), F.least(around, F.size("before")))
    return grams.withColumn("left", F.explode(lefts)).withColumn("words", F.concat_ws(
        " ", F.reverse(F.slice("before", 1, F.col("left"))), "seed", F.slice("after", 1, around - F.col("left")))).drop("before", "after")


def _shared_spans(grams: DataFrame, item_grams: DataFrame, windows: DataFrame) -> DataFrame:
    """Where documents (``row``) have words of the items' windows: at most one span for each of their n-grams."""
    shared = grams.join(item_grams.select("need", "hash", "seed").distinct(), ["need", "hash", "seed"], "left_semi")
    # The windows around one n-gram overlap, so they cover a single span.
    return _windows(shared).join(windows.select("need", "words", "list"), ["need", "words"]).groupBy("row", "need", "at").agg(
        (F.col("at") - F.max("left")).alias("start"), (F.col("at") - F.min("left") + F.col("need")).alias("end"),
        F.collect_set("list").alias("lists"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                      window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """How many words of each document lie in passages shared with benchmark items.

    Returns one row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside any
    shared window) and ``item_ids`` (distinct ids of the items that share one, as strings,
    sorted). Other columns of either side are not read. A null or wordless text has no words
    and no hits, a wordless item matches nothing, an item without an id counts under the empty
    string, and repeated documents or ids each keep a row of their own.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "benchmark_overlap")
    sides = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("text"))
    item_grams = materialize(
        sides.mapInArrow(lambda rows: _with_grams(rows, window, gram, None, None), f"item string, n_words long, grams array<{_GRAM}>")
        .select("item", F.explode("grams").alias("g")).select("item", "g.*").drop("at").distinct(),
        f"{run}/items",
    )
    short = [r.need for r in item_grams.where(F.col("need") < window).select("need").distinct().collect()]
    slot = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    bits = item_grams.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits")).collect()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for r in bits:
        bitmap[r.word] = r.bits
    bitmap = bitmap.view(np.uint64)

    id_type = docs.schema[doc_id].dataType.simpleString()
    found = materialize(
        docs.select(F.col(doc_id).alias("id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(lambda rows: _with_grams(rows, window, gram, short, bitmap), f"id {id_type}, n_words long, grams array<{_GRAM}>")
        .withColumn("row", F.monotonically_increasing_id()),
        f"{run}/documents",
    )
    # Windows with the same items share one list, known by its digest.
    windows = _windows(item_grams).groupBy("need", "words").agg(F.array_sort(F.collect_set("item")).alias("items"))
    windows = materialize(windows.withColumn("list", F.sha2(F.to_json("items"), 256)), f"{run}/windows")
    lists = windows.groupBy("list").agg(F.first("items").alias("items"))

    spans = _shared_spans(found.where(F.size("grams") > 0).select("row", F.explode("grams").alias("g")).select("row", "g.*"), item_grams, windows)
    # Spans in order of their start: each adds what reaches beyond the ones before it.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda acc, x: F.struct(
            (acc.n + F.greatest(F.lit(0), x.end - F.greatest(x.start, acc.reach))).alias("n"),
            F.greatest(acc.reach, x.end).alias("reach")),
        lambda acc: acc.n,
    )
    hits = materialize(spans.groupBy("row").agg(
        covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("lists")))).alias("lists")), f"{run}/hits")
    item_ids = hits.select("lists").distinct().select("lists", F.explode("lists").alias("list")).join(lists, "list").groupBy("lists").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
    return found.select("row", F.col("id").alias(doc_id), "n_words").join(hits.join(item_ids, "lists"), "row", "left").select(
        doc_id, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated(n_words="n_words", n_hit="n_hit"):
    """A twentieth of the words or more, and at least one, come from the benchmark."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
