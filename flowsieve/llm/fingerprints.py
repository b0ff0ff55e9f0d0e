"""Document fingerprints whose differing bits tell how much two texts differ.

SimHash over weighted terms: each pair of neighbouring words votes with its weight for or
against every bit. Fingerprints within a chosen number of bits are found through permuted
block tables: the bits are cut into blocks, and each table keys on another choice of blocks,
so that any two close fingerprints agree on all blocks of at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsieve.llm.words import blocks, find_words, mix

RADIUS_BITS = 3
TABLE_BLOCKS = 6
# A pair of words weighs as much as it is long in bytes, up to this.
MOST_WEIGHT = 24


def term_fingerprints(texts: pa.Array) -> np.ndarray:
    """The 64-bit fingerprint of each text; zero for one without words."""
    words = find_words(texts)
    h, length = words.hashes(), words.end - words.start
    first = words.first().tolist()
    out = np.zeros(len(texts), np.uint64)
    for row, (a, b) in enumerate(zip(first, first[1:])):
        if a == b:
            continue
        votes, total = np.zeros(64), 0.0
        last = max(b - 1, a + 1)  # a single word pairs with nothing
        for i in range(a, last, 1 << 16):
            j = min(i + (1 << 16), last)
            following = h[i + 1 : min(j + 1, b)] if b - a > 1 else np.zeros(1, np.uint64)
            terms = mix(h[i:j] * np.uint64(3) + following)
            weight = length[i:j].astype(np.float32)
            weight[: len(following)] += length[i + 1 : i + 1 + len(following)][: len(weight)] if b - a > 1 else 0
            weight = np.minimum(weight, MOST_WEIGHT)
            votes += weight @ np.unpackbits(terms.view(np.uint8)).reshape(-1, 64).astype(np.float32)
            total += float(weight.sum())
        out[row] = np.packbits(2 * votes > total).view(np.uint64)[0]
    return out


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of bits, 0 to 1, in which two fingerprints agree."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def add_fingerprints(docs: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Put each text column's fingerprint, a signed long, in its place.

    ``names`` says what the fingerprint of each text column is called; the default is
    ``fingerprint`` for ``text``. All other columns stay as they are, except that a fingerprint
    takes the place of a column of its own name. A null text is empty, and an empty one has
    fingerprint zero.
    """
    names = names or {"text": "fingerprint"}
    kept = [c for c in docs.columns if c not in names and c not in names.values()]
    # Columns go by place, so that no name can clash.
    rows = docs.select(*(F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(kept)),
                       *(F.col(f"`{c}`").cast("string").alias(f"text{i}") for i, c in enumerate(names)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text0"):
            prints = [pa.array(term_fingerprints(c).view(np.int64)) for c in block.columns[len(kept):]]
            yield pa.RecordBatch.from_arrays([*block.columns[: len(kept)], *prints], names=block.schema.names)

    schema = T.StructType([*rows.schema.fields[: len(kept)], *(T.StructField(f"text{i}", T.LongType()) for i in range(len(names)))])
    return rows.mapInArrow(add, schema).toDF(*kept, *names.values())


def table_masks(radius: int = RADIUS_BITS, n_blocks: int = TABLE_BLOCKS) -> list[int]:
    """The bits that each block table keys on: every choice of ``n_blocks - radius`` blocks."""
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = (sum(c) for c in combinations(parts, n_blocks - radius))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def count_near(queries: DataFrame, prints: DataFrame, radius: int = RADIUS_BITS) -> DataFrame:
    """How many rows of ``prints`` lie within ``radius`` bits of each fingerprint in ``queries``.

    Both have a ``fingerprint`` column. Returns (fingerprint, n_near), exact, for each distinct
    fingerprint asked for that has any. Equal fingerprints are counted before they are
    compared, and a pair that meets in several tables counts in the first alone.
    """
    masks = table_masks(radius)
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias("table", "key")
    asked = queries.select("fingerprint").distinct().select("fingerprint", keys)
    index = prints.groupBy("fingerprint").agg(F.count("*").alias("n")).select("fingerprint", "n", keys).withColumnRenamed("fingerprint", "other")
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    first = F.coalesce(*(F.when(differing.bitwiseAND(F.lit(m).cast("long")) == 0, i) for i, m in enumerate(masks)))
    met = index.join(asked.hint("merge"), ["table", "key"]).where((F.bit_count(differing) <= radius) & (first == F.col("table")))
    return met.groupBy("fingerprint").agg(F.sum("n").alias("n_near"))
