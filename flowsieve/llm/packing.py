"""Pack tokenised documents into training sequences of a fixed length, in order.

Documents are laid end to end, and the stream is cut into sequences. Where to cut is chosen by
dynamic programming over all places where a document or sentence ends, and a coarse grid of
others: the least sum of padding and of penalties for cutting inside a document or sentence.
The best previous cut for each place is the head of a monotone queue, so a stream takes time
in proportion to its length.
"""

from __future__ import annotations

import base64
import functools
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.words import blocks

SEQUENCE_TOKENS = 1024
DOCUMENT_END = 0
# What a cut costs, in tokens of padding: at the end of a sentence, and inside one.
SENTENCE_PENALTY = 1
TRUNCATION_PENALTY = 16
# Inside sentences, cuts are considered at every so many tokens of the stream.
GRID_TOKENS = 32
LONG_TEXT = 1 << 20

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@functools.lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, and which of its tokens end a sentence or line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
    ends = np.zeros(len(ranks) + 1, bool)
    ends[[rank for token, rank in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
    return encoding, ends


def _parts(text: str) -> Iterator[str]:
    """A long text in pieces that tokenise alike: cut behind single line breaks within text."""
    first = 0
    while len(text) - first > LONG_TEXT:
        cut = text.find("\n", first + LONG_TEXT)
        while 0 < cut < len(text) - 1 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = text.find("\n", cut + 1)
        if not 0 < cut < len(text) - 1:
            break
        yield text[first : cut + 1]
        first = cut + 1
    yield text[first:]


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of a text and of the document's end."""
    parts = [np.array(encoding.encode(p, allowed_special="all"), np.uint32) for p in _parts(text or "")]
    return np.concatenate([*parts, np.array([DOCUMENT_END], np.uint32)])


def choose_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """Cuts at some of ``places`` that leave no more than ``length`` between them, at least cost.

    ``places`` rise, at most ``length`` apart; the last is always cut. Every sequence costs its
    padding to ``length`` and the penalty of the place where it ends.
    """
    cost, previous = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0, -1)])  # (cost so far + place, place, index), the least first
    for j, (place, penalty) in enumerate(zip(places, penalties)):
        while place - queue[0][1] > length:
            queue.popleft()
        best, _, previous[j] = queue[0]
        best += length - place + penalty
        cost[j] = best
        best += place
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, place, j))
    cuts, j = [], len(places) - 1
    while j >= 0:
        cuts.append(places[j])
        j = previous[j]
    return cuts[::-1]


def _pack(batches: Iterator[pa.RecordBatch], path: str, length: int) -> Iterator[pa.RecordBatch]:
    encoding, sentence_ends = load_tokenizer(path)
    sequence = TaskContext.get().partitionId() << 33
    waiting: list[tuple] = []  # (id, start, ids, tokens of the document) behind the last cut

    def packed(pieces: list[tuple], last: bool) -> pa.RecordBatch:
        nonlocal sequence, waiting
        ids = np.concatenate([p[2] for p in pieces])
        ends = np.cumsum([len(p[2]) for p in pieces])
        penalty = np.full(len(ids) + 1, -1)
        penalty[GRID_TOKENS::GRID_TOKENS] = TRUNCATION_PENALTY
        penalty[np.flatnonzero(sentence_ends[ids]) + 1] = SENTENCE_PENALTY
        penalty[ends] = 0
        places = np.flatnonzero(penalty >= 0)
        cuts = choose_cuts(places.tolist(), penalty[places].tolist(), length)
        if not last:
            cuts.pop()  # the last sequence can still be filled
        rows, at, cut = [], 0, 0
        waiting = []
        for (doc, start, own, total), end in zip(pieces, ends.tolist()):
            first = at
            while at < end:
                begins = cuts[cut - 1] if cut else 0
                stop = min(end, cuts[cut]) if cut < len(cuts) else end
                piece = own[at - first : stop - first]
                if cut < len(cuts):
                    rows.append((doc, start + at - first, stop - at, zlib.crc32(piece.astype("<u4").tobytes()), total, sequence, at - begins))
                    if stop == cuts[cut]:
                        cut, sequence = cut + 1, sequence + 1
                else:
                    waiting.append((doc, start + at - first, piece, total))
                at = stop
        columns = list(zip(*rows)) or [()] * 7
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])],
            names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    id_type = pa.int64()
    for block in blocks(batches):
        id_type = block.column("id").type
        docs = zip(block.column("id").to_pylist(), block.column("text").to_pylist())
        pieces = [(doc, 0, ids, len(ids)) for doc, ids in ((doc, encode(encoding, text)) for doc, text in docs)]
        yield packed(waiting + pieces, last=False)
    if waiting:
        yield packed(waiting, last=True)


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every token of every document lies in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a rank file that every executor can open. Each document's
    tokens end with id 0. Returns one row per piece of a document: its id, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` of its ids as little-endian 32-bit
    numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence, which has no
    gaps. Each partition of ``docs`` is packed by itself in its own order, with no shuffle; its
    last sequence may be short. A null text is an empty one, repeated documents are packed each
    time, and other columns are not read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda rows: _pack(rows, tokenizer, length),
        f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", doc_id)
