"""Remove long byte strings that occur more than once anywhere in a corpus.

Every string of ``LENGTH`` bytes is assigned to an *anchor*: of all shorter strings in it, the
one with the smallest hash. Neighbouring strings mostly share their anchor and form a stretch.
Equal strings have equal anchors at the same place, so only stretches that meet on an anchor
can share any. These are refined in steps: by the whole stretch, which settles all exact
copies at once; where stretches of one anchor differ, by groups of a few strings and the bytes
that all of a group have in common; and only where such groups differ, string by string. All
steps count hashes, so no group of rows is ever gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.words import blocks, mix
from flowsieve.session import materialize, new_run_dir

LENGTH = 200
ANCHOR_LENGTH = 100
# Neighbouring strings that are compared together before each is compared alone.
GROUP = 8
# Places in a block take this many bits of a sort key, hashes the rest.
PLACE_BITS = 30
# Every byte takes about a hundred more while it is hashed, so longer texts are hashed in parts.
BLOCK_BYTES = 1 << 20

_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place; strings of doubling lengths are combined."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    power, size, doubled, out, done = np.uint64(0x5851F42D4C957F2D), 1, _CODES[data], None, 0
    while True:
        if length & size:
            part = doubled[done : done + len(data) - length + 1]
            out = part.copy() if out is None else out * power + part
            done += size
        size *= 2
        if size > length:
            return mix(out)
        doubled = doubled[: -size // 2] * power + doubled[size // 2 :]
        power = np.uint64(int(power) ** 2 % (1 << 64))


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` keys from each place."""
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = width - size
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def _parts(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[tuple[pa.Array, int, list[bytes]]]:
    """(rows, offset, texts) with about ``size`` bytes of text each.

    A longer text comes in parts, each with its ``offset``. They overlap, so that every string of
    ``length`` bytes is whole in exactly one.
    """
    for block in blocks(batches, size=size):
        texts = block.column("text").cast(pa.binary()).to_pylist()
        for offset in range(0, max(1, len(texts[0]) - length + 1), size) if len(texts) == 1 else [0]:
            yield block.column("row"), offset, [texts[0][offset : offset + size + length - 1]] if len(texts) == 1 else texts


def _stretches(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[pa.RecordBatch]:
    """(row, start, n, at, key, digest): the strings from ``start`` to ``start + n - 1`` share the anchor at ``at``."""
    anchor_length = min(ANCHOR_LENGTH, length // 2)
    for rows, offset, texts in _parts(batches, length, size):
        sizes = np.array([len(t) for t in texts], np.int64)
        first = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(texts), np.uint8)
        whole, short = string_hashes(data, length), string_hashes(data, anchor_length)
        if not len(whole):
            continue
        place = np.arange(len(short), dtype=np.uint64)
        keys = (short >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place
        anchor = (_smallest(keys, length - anchor_length + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        inside = np.zeros(len(data) + 1, np.int8)
        long = sizes >= length
        np.add.at(inside, first[long], 1)
        np.add.at(inside, (first + sizes - length + 1)[long], -1)
        strings = np.flatnonzero(np.cumsum(inside[:-1]))
        begins = np.flatnonzero(np.diff(anchor[strings], prepend=-1))
        n = np.diff(begins, append=len(strings))
        start = strings[begins]
        text = np.searchsorted(first + sizes, start, "right")
        # Its first and last string together cover all of a stretch.
        digest = mix(whole[start] * np.uint64(3) + whole[start + n - 1]) + n.astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [rows.take(pa.array(text)), pa.array((start - first[text] + offset).astype(np.int32)), pa.array(n.astype(np.int32)),
             pa.array((anchor[start] - first[text] + offset).astype(np.int32)), pa.array(short[anchor[start]].view(np.int64)), pa.array(digest.view(np.int64))],
            names=["row", "start", "n", "at", "key", "digest"])


def _groups(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[pa.RecordBatch]:
    """(row, start, n, key, digest, hashes) of each group of strings in the stretches listed with each text.

    Groups are cut at fixed distances from the anchor, so equal strings are in groups with the
    same common bytes, whose hash is the ``key``; ``hashes`` has one for each string.
    """
    def batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        row, start, n, key, digest, whole = (np.concatenate(c) for c in zip(*found))
        hashes = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(whole))
        return pa.RecordBatch.from_arrays(
            [pa.array(row), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(key), pa.array(digest), hashes],
            names=["row", "start", "n", "key", "digest", "hashes"])

    for block in blocks(batches, size=size):
        found, strings = [], 0
        texts = block.column("text").cast(pa.binary())
        for row, text, wanted in zip(block.column("row").to_pylist(), texts, block.column("wanted")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for s, count, at in zip(*_columns(wanted, "start", "n", "at")):
                stretch = data[s : s + count + length - 1]
                whole, common = string_hashes(stretch, length), string_hashes(stretch, length - GROUP + 1)
                before = at - s - np.arange(count)
                begins = np.flatnonzero(np.diff(before // GROUP, prepend=-1))
                n = np.diff(begins, append=count)
                key = common[at - s - before[begins] // GROUP * GROUP]
                digest = mix(whole[begins] * np.uint64(3) + whole[begins + n - 1]) + n.astype(np.uint64)
                found.append((np.full(len(n), row), s + begins, n, key.view(np.int64), digest.view(np.int64), whole.view(np.int64)))
                strings += count
                if strings >= size:
                    yield batch(found)
                    found, strings = [], 0
        if found:
            yield batch(found)


def _columns(structs: pa.ListScalar, *names: str) -> list[np.ndarray]:
    """The named fields of a list of structs, without an object for each of these."""
    return [np.empty(0, np.int64) if structs.values is None else structs.values.field(c).to_numpy().astype(np.int64) for c in names]


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bytes without the listed spans, and how many there were."""
    for block in blocks(batches):
        kept, removed, runs = [], [], []
        for text, spans in zip(block.column("text").cast(pa.binary()), block.column("spans")):
            data = text.as_buffer()
            start, end = _columns(spans, "start", "end")
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate(end[order])
            begins = np.flatnonzero(start > np.append(-1, end[:-1])) if len(start) else np.empty(0, np.int64)
            gone_from, gone_to = start[begins], end[np.append(begins[1:], len(end)) - 1] if len(begins) else begins
            kept.append(b"".join(data[a:b] for a, b in zip(np.append(0, gone_to), np.append(gone_from, len(data)))))
            removed.append(len(data) - len(kept[-1]))
            runs.append(len(begins))
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=["id", "kept", "n_removed", "n_spans"])


def _meeting(pieces: DataFrame, folder: str) -> DataFrame:
    """The pieces whose key another one has too."""
    keys = materialize(pieces.groupBy("key").count().where("count > 1").select("key"), f"{folder}/keys")
    return materialize(pieces.join(keys, "key", "left_semi"), f"{folder}/meeting")


def _contested(kinds: DataFrame) -> DataFrame:
    """The keys of ``kinds(key, digest, copies)`` where different pieces meet and one is without a copy."""
    return kinds.groupBy("key").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).where("n > 1 and fewest = 1").select("key")


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", length: int = LENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every text without the bytes that lie in a repeated string of ``length`` bytes.

    A string is repeated if it also starts anywhere else, in the same or another row of
    ``docs``; all its occurrences go, overlapping ones too, judged on the texts as they came.
    Returns one row per row of ``docs``: its id, ``kept`` (the remaining UTF-8 bytes),
    ``n_removed`` and ``n_spans``, the longest removed runs. A null text is empty. Repeated
    rows repeat each other's text. Other columns are not read. Tasks hash ``block_bytes`` of text
    at a time, however long a text is.
    """
    folder = new_run_dir(docs.sparkSession, "repeated_text")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows of equal id and text may share a name, since they lose the same spans.
    named = docs.select(F.xxhash64(F.col(doc_id).cast("string"), text).alias("row"), F.col(doc_id).alias("id"), text.alias("text"))
    end = (F.col("start") + F.col("n") + (length - 1)).alias("end")
    stretches = _meeting(
        named.select("row", "text").mapInArrow(lambda rows: _stretches(rows, length, block_bytes), "row long, start int, n int, at int, key long, digest long"),
        f"{folder}/stretches")
    kinds = materialize(
        stretches.groupBy("key", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "n", "at")).alias("first")),
        f"{folder}/kinds")
    copied = stretches.join(kinds.where("copies > 1"), ["key", "digest"], "left_semi").select("row", "start", end)

    # Where different stretches meet, one of each kind is looked at more closely.
    wanted = materialize(
        kinds.join(_contested(kinds), "key", "left_semi").select("first.*").groupBy("row").agg(F.collect_list(F.struct("start", "n", "at")).alias("wanted")),
        f"{folder}/wanted")
    groups = _meeting(
        materialize(named.select("row", "text").join(wanted, "row").mapInArrow(
            lambda rows: _groups(rows, length, block_bytes), "row long, start int, n int, key long, digest long, hashes array<long>"), f"{folder}/all_groups"),
        f"{folder}/groups")
    kinds = materialize(groups.groupBy("key", "digest").agg(F.count("*").alias("copies")), f"{folder}/group_kinds")
    alike = groups.join(kinds.where("copies > 1"), ["key", "digest"], "left_semi").select("row", "start", end)
    strings = materialize(
        groups.join(_contested(kinds), "key", "left_semi").select("row", "start", F.posexplode("hashes").alias("i", "hash")).select(
            "row", (F.col("start") + F.col("i")).alias("start"), "hash"), f"{folder}/strings")
    repeated = strings.groupBy("hash").count().where("count > 1")
    single = strings.join(repeated, "hash", "left_semi").select("row", "start", (F.col("start") + length).alias("end"))

    spans = materialize(copied.union(alike).union(single).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")), f"{folder}/spans")
    kind = docs.schema[doc_id].dataType.simpleString()
    return named.join(spans, "row", "left").select("id", "text", "spans").mapInArrow(
        _without_spans, f"id {kind}, kept binary, n_removed long, n_spans long").withColumnRenamed("id", doc_id)
