"""Exact ranked search: the best documents for each query text by a whole-number relevance score.

A document is a vector of impacts, one for each query term that it holds; a query is a vector
of term weights; the score is their inner product. Most documents are ruled out before they
are scored:

* Vectors come longest first, in buckets. By Cauchy-Schwarz no score exceeds the product of
  both lengths, so behind some length a query needs no more documents.
* Inside a bucket the query's heaviest terms are summed up first. What the others can add is
  at most the product of the lengths that are left.

Survivors are scored again from their whole vectors in 64-bit integers, so results are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsieve.llm.words import ALPHANUMERIC, blocks
from flowsieve.session import materialize, new_run_dir

# Queries are searched in blocks with this much text, so that their terms fit every worker.
QUERY_BYTES = 4 << 20
# Words are counted in pieces of a text of this size, so a very long text needs no more memory.
PIECE_BYTES = 4 << 20
# Impacts looked at together.
BUCKET_IMPACTS = 1 << 20
# The heaviest terms are those without which a query has at most this share of its length.
LIGHT_SHARE = 0.3
# Bounds are computed in doubles; this much is added so that rounding rules nothing out.
SLACK = 1 + 1e-9


def count_words(text: bytes | None) -> Counter:
    """How often each word occurs; words are digits, letters and everything beyond ASCII, A-Z in lower case."""
    text = (text or b"").translate(ALPHANUMERIC)
    counts, at = Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


def _query_blocks(queries: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row.text or "")
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, all its words ``n``, and number and count of each of ``terms`` that it has."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.LongType()))])
    number = {term: i for i, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            n, found, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = count_words(text.as_py())
                held = words.keys() & number.keys()
                n.append(words.total())
                found.append([number[w] for w in held])
                counts.append([words[w] for w in held])
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, schema)


class _Query:
    """A query's terms, heaviest first, and its best documents so far as (-score, id is null, id)."""

    def __init__(self, terms: list[int], weights: np.ndarray, top: int):
        self.terms = np.array(sorted(terms, key=lambda t: (-weights[t], t)), np.int64)
        self.weights = weights[self.terms]
        squares = self.weights.astype(float) ** 2
        # left[i] is the length of the query without its first i terms.
        left = np.sqrt(np.append(np.cumsum(squares[::-1])[::-1], 0.0))
        self.length = left[0]
        self.heavy = int(np.argmax(left <= LIGHT_SHARE * left[0]))
        self.light_length = left[self.heavy]
        self.top, self.best = top, []

    def least(self) -> int:
        """The lowest score that may still count."""
        return -self.best[-1][0] if len(self.best) == self.top else 1


class _Bucket:
    """Documents in order of falling length, with their impacts by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        self.ids = batch.column("doc_id")
        self.lengths = batch.column("length").to_numpy()
        self.sizes = batch.column("terms").value_lengths().to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = batch.column("terms").flatten().to_numpy()
        self.impacts = batch.column("impacts").flatten().to_numpy()
        by_term = np.argsort(self.terms, kind="stable")
        self.first = np.searchsorted(self.terms[by_term], np.arange(n_terms + 1))
        self.docs_by_term = np.repeat(np.arange(len(self.sizes)), self.sizes)[by_term]
        self.impacts_by_term = self.impacts[by_term]

    def survivors(self, query: _Query) -> np.ndarray:
        """Documents that no bound rules out."""
        least = query.least()
        n = int(np.searchsorted(-self.lengths, -least / (query.length * SLACK), "right")) if query.length else 0
        if not n:
            return np.empty(0, np.int64)
        score, left = np.zeros(n, np.int64), self.lengths[:n] ** 2
        for term, weight in zip(query.terms[:query.heavy], query.weights):
            docs = self.docs_by_term[self.first[term]:self.first[term + 1]]
            docs = docs[:np.searchsorted(docs, n)]
            impacts = self.impacts_by_term[self.first[term]:][:len(docs)]
            score[docs] += weight * impacts
            left[docs] -= impacts.astype(float) ** 2
        if n >= query.top:  # no score is below its first part
            least = max(least, np.partition(score, n - query.top)[n - query.top])
        # Squares lose their last digits when they are subtracted from a sum.
        left = np.maximum(left, 0) + 1e-9 * self.lengths[:n] ** 2
        return np.flatnonzero((score + query.light_length * np.sqrt(left)) * SLACK >= least)

    def scores(self, docs: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """The exact scores of some documents."""
        sizes = self.sizes[docs]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[docs] - (ends - sizes), sizes)
        return np.add.reduceat(weight_of[self.terms[places]] * self.impacts[places], ends - sizes)


def _buckets(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[_Bucket]:
    for batch in batches:
        ends = np.cumsum(batch.column("terms").value_lengths().to_numpy(), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + BUCKET_IMPACTS, "right")))
            yield _Bucket(batch.slice(first, last - first), n_terms)
            first = last


def _search(vectors: DataFrame, queries: list[list[int]], weights: np.ndarray, top: int) -> DataFrame:
    """The best documents of each partition for every query (by its number); vectors must come longest first."""
    schema = T.StructType([T.StructField("query", T.IntegerType()), vectors.schema["doc_id"], T.StructField("score", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [_Query(terms, weights, top) for terms in queries]
        weight_of, bucket = np.zeros_like(weights), None
        for bucket in _buckets(batches, len(weights)):
            for query in asked:
                docs = bucket.survivors(query)
                if not len(docs):
                    continue
                weight_of[query.terms] = query.weights
                scores = bucket.scores(docs, weight_of)
                weight_of[query.terms] = 0
                good = scores >= query.least()
                if good.sum() > top:
                    good &= scores >= np.partition(scores, -top)[-top]
                ids = bucket.ids.take(pa.array(docs[good])).to_pylist()
                new = [(-int(s), i is None, i) for s, i in zip(scores[good], ids)]
                query.best = heapq.nsmallest(top, query.best + new)
        if bucket is not None:
            rows = [(number, best[2], -best[0]) for number, query in enumerate(asked) for best in query.best]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], bucket.ids.type),
                                   pa.array([r[2] for r in rows], pa.int64())], ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, schema)


def _rank_block(docs: DataFrame, block: list[Row], item_id: T.StructField, top: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    words = [count_words((row.text or "").encode()).keys() for row in block]
    terms = sorted(set().union(*words))
    number = {term: i for i, term in enumerate(terms)}
    counted = materialize(_term_counts(docs, terms), f"{folder}/counts")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    held = np.zeros(len(terms), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    # A document's length in words, in hundredths of the mean one, counts for nine tenths.
    vectors = counted.where(F.size("terms") > 0).withColumn("m", F.expr(f"10 + (90 * n * {total.docs}L) div {max(total.words, 1)}L"))
    vectors = vectors.withColumn("impacts", F.expr("transform(counts, tf -> (1000000000L * tf) div (1000L * tf + 8L * m))"))
    vectors = vectors.withColumn("length", F.expr("sqrt(aggregate(impacts, 0D, (sum, x) -> sum + double(x) * double(x)))"))
    longest_first = vectors.select("doc_id", "terms", "impacts", "length").sortWithinPartitions(F.desc("length"))
    found = _search(longest_first, [[number[w] for w in some] for some in words], weights, top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], T.StructType([T.StructField("query", T.IntegerType()), item_id]))
    return materialize(ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score"), f"{folder}/ranked")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are not read. Only scores above 0 count, so an item without words, or whose words no
    document has, gets no rows. Equal scores rank by ``doc_id``, null last. Repeated rows are
    documents and items of their own. Null texts have no words.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    folder = new_run_dir(docs.sparkSession, "rank_documents")
    ranked = [_rank_block(docs, block, items.schema["item_id"], top, f"{folder}/{i}") for i, block in enumerate(_query_blocks(items))]
    if ranked:
        return reduce(DataFrame.union, ranked)
    schema = T.StructType([items.schema["item_id"]]).add("rank", "integer").add(docs.schema["doc_id"]).add("score", "long")
    return docs.sparkSession.createDataFrame([], schema)
