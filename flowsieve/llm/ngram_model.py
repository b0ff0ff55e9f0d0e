"""A Katz backoff language model over words, learned from the whole corpus and applied to it.

A text is its words and one end; the first word follows the end of a text before it. The chance
of a word after the two words before it is its discounted count there in the training texts; the
small counts are discounted by Good and Turing's estimate. What the discounts free in a context is
left to the words never seen there, in proportion to their chance after one word less, and so on
down to plain frequencies. The weight of each such step makes the chances of a context add up to
one exactly.

The corpus holds nearly as many different runs of words as words, so runs never travel one by one.
Texts are packed in blocks of a few megabytes. A block asks once for the count of each of its
runs, in arrays of sorted hashes cut at fixed points; equal hashes of all blocks meet in one
group, which answers every block in the order it asked. The answers are kept in a table for each
length. A word that is in every text is thus asked for once a block, and no group grows with how
common a word is. Runs of three follow when pairs are known: a run is no more frequent than the
two shorter ones in it, and where one of these occurs once, its block knows the answer without asking.
What blocks know of the weight of a context meets in parts in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.words import blocks, find_words, mix
from flowsieve.session import materialize, new_run_dir

# Every byte of a block takes about thirty more while its runs are counted.
BLOCK_BYTES = 2 << 20
# Counts up to this are discounted.
SMALL_COUNTS = 5
# What every word, and the unknown one, has on top of its count.
ADDED = 0.1
END = 1
# A task adds up what its blocks report until it holds this many contexts.
REPORTS = 1 << 20
# The longest runs that are counted: a word and the two before it.
ORDER = 3


def _pack(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """One row a block, with its texts compressed and their other columns as lists; the first text's number names it."""
    for block in blocks(batches, size=size):
        lists = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(c)) for c in ("row", "id", "training")]
        yield pa.RecordBatch.from_arrays([block.column("row").slice(0, 1), *lists, pa.array([_compress(block.select(["text"]))], pa.binary())],
                                         names=["block", "row", "id", "training", "text"])


def _compress(texts: pa.RecordBatch) -> bytes:
    """A column of texts as bytes, since blocks are stored and then shuffled whenever answers meet them."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, texts.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write_batch(texts)
    return out.getvalue().to_pybytes()


class Distinct:
    """The distinct values of an array in order, where each has an example, and each element's place among them."""

    def __init__(self, values: np.ndarray):
        # Sorting the upper bits with the places behind them is several times as fast as argsort.
        places = np.uint64((1 << len(values).bit_length()) - 1)
        order = (np.sort(values & ~places | np.arange(len(values), dtype=np.uint64)) & places).astype(np.int64)
        ordered = values[order]
        if (ordered[1:] < ordered[:-1]).any():  # different values with equal upper bits
            order = np.argsort(values)
            ordered = values[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[: len(values)]
        self.values, self.example = ordered[new], order[new].astype(np.int32)
        self.place = np.empty(len(values), np.int32)
        self.place[order] = np.cumsum(new, dtype=np.int32) - 1


class Runs:
    """The distinct runs of one length in a block.

    ``end`` has the last token of each occurrence and ``at`` the run that ends at each token.
    ``count`` (in all training texts), ``tested`` (whether any other text has it) and ``speaks``
    (whether this block is the one to report it) are known once ``learn`` has the answers.
    """

    def __init__(self, token: np.ndarray, position: np.ndarray, training: np.ndarray, shorter: Runs | None):
        if shorter is None:
            self.length, self.end, hashes = 1, np.arange(len(token), dtype=np.int32), token
        else:
            # Runs start at the end of the text before theirs, at the earliest. As every text ends
            # in the end token, the block's last token can stand before its first.
            self.length = shorter.length + 1
            self.end = np.flatnonzero(position >= self.length - 2).astype(np.int32)
            hashes = mix(token[self.end] ^ mix(shorter.found.values[shorter.at[self.end - 1]]))
        self.found = Distinct(hashes)
        self.at = np.zeros(len(token), np.int32)
        self.at[self.end] = self.found.place
        self.last = self.end[self.found.example]
        own = np.bincount(self.found.place, training[self.end], len(self.found.values)).astype(np.uint32)
        tested = np.bincount(self.found.place, ~training[self.end], len(own)) > 0
        self.own = own * np.uint32(2) + tested
        self.asked = np.ones(len(own), bool)
        if self.length > 2:  # words and pairs are asked for together
            parts = shorter.at[self.last - 1], shorter.at[self.last]
            most = np.minimum(*(shorter.count[p] for p in parts))
            self.asked = (most > 1) | ((most == 1) & shorter.tested[parts[0]] & shorter.tested[parts[1]])

    def learn(self, answers: list[bytes]) -> None:
        answer = self.own.astype(np.int64) * 2 + 1
        answer[self.asked] = np.concatenate([_from_bytes(a, np.int64) for a in answers])
        self.count, self.tested, self.speaks = answer >> 2, answer & 2 > 0, answer & 1 > 0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each token, its text and its position there."""
    words = find_words(texts)
    n = words.per_row + 1
    token = np.insert(words.hashes(), words.first()[1:], np.uint64(END))
    return token, np.repeat(np.arange(len(texts), dtype=np.int32), n), (np.arange(len(token)) - np.repeat(np.cumsum(n) - n, n)).astype(np.int32)


def _runs(batch: pa.RecordBatch, i: int, order: int) -> tuple[np.ndarray, Iterator[Runs]]:
    """The text of each token of block ``i``, and its runs of each length up to ``order``; those with answers have learned them."""
    token, text, position = _tokens(pa.ipc.open_stream(batch.column("text")[i].as_buffer()).read_next_batch().column(0))
    training = batch.column("training")[i].values.to_numpy(zero_copy_only=False).astype(bool)[text]
    answers = {length: [] for length in range(1, order + 1)}
    if "answers" in batch.schema.names:
        for a in batch.column("answers")[i].as_py():
            answers[a["length"]].append(a["answer"])

    def runs() -> Iterator[Runs]:
        found = None
        for length in answers:
            found = Runs(token, position, training, found)
            if answers[length]:
                found.learn(answers[length])
            yield found

    return text, runs()


def _to_bytes(values: np.ndarray) -> bytes:
    """Integers as bytes, all lowest bytes first, so that what is zero lies together and compresses."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T.copy().view(kind)[:, 0]


def _parts(hashes: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """Where each of ``2 ** bits`` parts lies in sorted hashes, but for empty ones."""
    part = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    return [(int(part[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:])]


def _pack_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes as their differences, which are small."""
    return _to_bytes(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_hashes(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(_from_bytes(a, np.uint64), dtype=np.uint64) for a in column.to_pylist()]


def _ask(lengths: tuple[int, ...], bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's distinct runs of these lengths, in ``2 ** bits`` parts by hash, with their counts in its training texts.

    The lowest bit of a count tells whether another text has the run. ``alone`` is the number of
    training runs that need no answer, since they occur once.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column("block").to_pylist()):
                rows = []
                for runs in islice(_runs(batch, i, lengths[-1])[1], lengths[0] - 1, None):
                    values, own = runs.found.values[runs.asked], runs.own[runs.asked]
                    rows += [(block, runs.length, part, _pack_hashes(values[at]), _to_bytes(own[at]), 0) for part, at in _parts(values, bits)]
                    # An empty question lets a block without others report, too.
                    rows.append((block, runs.length, block % (1 << bits), b"", b"", int((runs.own[~runs.asked] > 1).sum())))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["block", "length", "part", "asked", "n", "alone"])

    return ask


def _answer(group: pa.Table) -> pa.Table:
    """The count of every hash of a part over all blocks, for each block in the order it asked.

    The two lowest bits of an answer tell whether a text outside the training has the run, and
    one of the blocks that asked to speak for it. The first row also says how many runs and
    distinct ones there are, and how many have each small count.
    """
    asked = _unpack_hashes(group.column("asked"))
    n = np.concatenate([_from_bytes(a, np.uint32) for a in group.column("n").to_pylist()])
    found = Distinct(np.concatenate(asked))
    total = np.bincount(found.place, n >> 1, len(found.values)).astype(np.int64)
    tested = np.bincount(found.place, n & 1, len(found.values)) > 0
    answer = (total * 4 + tested * 2)[found.place]
    answer[found.example] += 1
    ends = np.cumsum([len(a) for a in asked])
    small = np.bincount(np.minimum(total, SMALL_COUNTS + 2), minlength=SMALL_COUNTS + 3)[1:-1]
    alone = sum(group.column("alone").to_pylist())
    summary = [[int(total.sum()) + alone, int((total > 0).sum()) + alone, int(small[0]) + alone, *small[1:].tolist()]] + [None] * (len(asked) - 1)
    return pa.table({"block": group.column("block"), "length": group.column("length"), "part": group.column("part"),
                     "answer": pa.array([_to_bytes(a) for a in np.split(answer, ends[:-1])], pa.binary()), "summary": pa.array(summary, pa.list_(pa.int64()))})


def discounts(types: dict[int, int]) -> list[float]:
    """The factor for counts 1 to ``SMALL_COUNTS``, from how many runs have each count.

    Where the corpus is too small for Good and Turing's estimate to lie between 0 and 1, half
    an occurrence is taken off instead.
    """
    n = lambda r: types.get(r, 0)
    beyond = (SMALL_COUNTS + 1) * n(SMALL_COUNTS + 1) / n(1) if n(1) else 1
    out = []
    for r in range(1, SMALL_COUNTS + 1):
        turing = (r + 1) * n(r + 1) / (r * n(r)) if n(r) else 0
        factor = (turing - beyond) / (1 - beyond) if beyond < 1 else 0
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return out


def _score(tokens: int, distinct: int, factors: list[list[float]], bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's sums, but for the weights of the contexts that it backs off from, which are listed.

    ``factors`` has the discounts of each length from two on. Further rows hold, in ``2 ** bits``
    parts by hash, what the runs that a block speaks for add to each context: the occurrences that
    discounts free, and the chance that the words seen there have after one word less. Only
    contexts in texts outside the training are reported, since no other text backs off.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = []
        for batch in batches:
            for i in range(batch.num_rows):
                text, longer = _runs(batch, i, len(factors) + 1)
                words = next(longer)
                n_tokens = np.bincount(text)
                sums = lambda values: np.bincount(text, values)
                chance = ((words.count + ADDED) / (tokens + ADDED * (distinct + 1)))[words.at]
                known, base_score, off = sums(words.count[words.at] > 0), sums(np.log10(chance)), []
                shorter = words
                del words
                for runs, discount in zip(longer, factors):
                    kept = np.array([0.0, *discount, 1.0])[np.minimum(runs.count, SMALL_COUNTS + 1)] * runs.count
                    own = np.flatnonzero(runs.speaks & (runs.count > 0) & shorter.tested[shorter.at[runs.last - 1]])
                    if len(own):
                        of = shorter.at[runs.last[own] - 1]
                        contexts = np.flatnonzero(np.bincount(of))
                        figures = (runs.count - kept)[own], chance[runs.last[own]]
                        reports.append((shorter.found.values[contexts], *(np.bincount(of, values)[contexts] for values in figures)))

                    # One occurrence a context is set aside, so that there is always something left for unseen words.
                    context, kept = shorter.at[runs.end - 1], kept[runs.found.place]
                    chance[runs.end] = np.where(kept > 0, kept, chance[runs.end]) / (shorter.count[context] + 1)
                    missed = (kept == 0) & (shorter.count[context] > 0)
                    off.append((text[runs.end[missed]], shorter.found.values[context[missed]]))
                    shorter = runs

                of_text, contexts = (np.concatenate(c) for c in zip(*off))
                ends = np.append(0, np.cumsum(np.bincount(of_text, minlength=len(n_tokens)))).astype(np.int32)
                yield _rows(len(n_tokens), row=batch.column("row")[i].values, n_tokens=n_tokens, n_known=known.astype(np.int64),
                            base_score=base_score, partial=sums(np.log10(chance)),
                            backed_off=pa.ListArray.from_arrays(ends, pa.array(contexts[np.argsort(of_text, kind="stable")].view(np.int64))))
                if sum(len(hashes) for hashes, _, _ in reports) > REPORTS:
                    yield _report(reports, bits)
                    reports = []
        if reports:
            yield _report(reports, bits)

    return score


def _add_up(reports: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct contexts of all reports in order, with the sums of both figures."""
    hashes, freed, covered = (np.concatenate(c) for c in zip(*reports))
    found = Distinct(hashes)
    return found.values, *(np.bincount(found.place, values, len(found.values)) for values in (freed, covered))


def _report(reports: list[tuple[np.ndarray, np.ndarray, np.ndarray]], bits: int) -> pa.RecordBatch:
    """What several blocks report, in one row for each part."""
    hashes, freed, covered = _add_up(reports)
    parts, places = zip(*_parts(hashes, bits))
    return _rows(len(parts), part=parts, contexts=[_pack_hashes(hashes[at]) for at in places],
                 freed=[freed[at].tobytes() for at in places], covered=[covered[at].tobytes() for at in places])


SCORED = pa.schema([("row", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("partial", pa.float64()),
                    ("backed_off", pa.list_(pa.int64())), ("part", pa.int64()), ("contexts", pa.binary()), ("freed", pa.binary()), ("covered", pa.binary())])


SCORED_TYPES = ("row long, n_tokens long, n_known long, base_score double, partial double, backed_off array<long>, "
                "part long, contexts binary, freed binary, covered binary")


def _rows(n: int, **columns) -> pa.RecordBatch:
    """Rows of ``SCORED``, null in the columns not given."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in SCORED], schema=SCORED)


def _weigh(group: pa.Table) -> pa.Table:
    """The logarithm of the weight of each context of a part, from what all blocks report."""
    figures = ([np.frombuffer(a) for a in group.column(c).to_pylist()] for c in ("freed", "covered"))
    hashes, freed, covered = _add_up(list(zip(_unpack_hashes(group.column("contexts")), *figures)))
    return pa.table({"context": hashes.view(np.int64), "weight": np.log10((freed + 1) / (1 - covered))})


# Each query's shuffle files go when it ends, as later steps read only the tables written here;
# and a worker gets a few blocks at a time, not thousands.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
            "spark.sql.parquet.compression.codec": "zstd"}


@contextmanager
def _settings(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def score_documents(docs: DataFrame, training: Column, doc_id: str = "doc_id", order: int = ORDER) -> DataFrame:
    """The logarithm of every text's probability, under a model of the texts where ``training`` holds.

    The model looks at ``order`` words at a time, two or more. Returns one row per row of
    ``docs``: its id, ``training``, ``n_tokens`` (words, split at ASCII white space after
    lower-casing A-Z, and the end), ``n_known`` (those in training texts), ``train_tokens``,
    ``base_score`` (word frequencies alone) and ``score``. A null text is empty, where
    ``training`` is null it is false, and repeated documents count each time.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "ngram_model")
    with _settings(spark):
        rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                           F.col("text").cast("string").alias("text"))
        id_type = rows.schema["id"].dataType.simpleString()
        packed = materialize(
            rows.mapInArrow(_pack, f"block long, row array<long>, id array<{id_type}>, training array<boolean>, text binary"), f"{folder}/blocks")
        # A quarter as many parts as blocks: a part then holds at most as many hashes as four blocks, at any size.
        bits = math.ceil(math.log2(max(packed.count() / 4, 1)))
        texts = informed = packed.select("block", "row", "training", "text")
        counts, summaries = [], {}
        for lengths in [(1, 2), *((n,) for n in range(3, order + 1))]:
            asked = informed.drop("row").mapInArrow(_ask(lengths, bits), "block long, length long, part long, asked binary, n binary, alone long")
            counts.append(materialize(
                asked.groupBy("length", "part").applyInArrow(_answer, "block long, length long, part long, answer binary, summary array<long>"),
                f"{folder}/counts/{lengths[-1]}"))
            summaries |= {r.length: r[1:] for r in counts[-1].where("summary is not null").groupBy("length").agg(
                *[F.sum(F.col("summary")[i]) for i in range(SMALL_COUNTS + 3)]).collect()}
            answers = reduce(DataFrame.union, counts).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "part", "answer"))).alias("answers"))
            # Hashing the answers, which are smaller, spares sorting the texts.
            informed = texts.join(answers.hint("shuffle_hash"), "block")
        tokens, distinct = summaries.get(1, (0, 0))[:2]
        factors = [discounts(dict(enumerate(summaries.get(n, ())[2:], 1))) for n in range(2, order + 1)]
        scored = materialize(informed.mapInArrow(_score(tokens, distinct, factors, bits), SCORED_TYPES), f"{folder}/scored")
        reports = scored.where("part is not null").select("part", "contexts", "freed", "covered")
        weights = materialize(reports.groupBy("part").applyInArrow(_weigh, "context long, weight double"), f"{folder}/weights")

    backed_off = scored.where("row is not null").select("row", F.explode("backed_off").alias("context")).join(weights, "context").groupBy("row").agg(
        F.sum("weight").alias("weight"))
    ids = packed.select(F.explode(F.arrays_zip("row", "id", "training")).alias("text")).select("text.*")
    return ids.join(scored.where("row is not null"), "row").join(backed_off, "row", "left").select(
        F.col("id").alias(doc_id), "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("partial") + F.coalesce("weight", F.lit(0.0))).alias("score"))
