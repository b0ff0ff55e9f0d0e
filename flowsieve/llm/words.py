"""Words of Arrow text columns as NumPy arrays, whole texts at a time.

Tasks see a partition as Arrow record batches. These helpers cut a batch into blocks of a
few megabytes of text, so a task's memory follows its longest text and not the size of the
batch, and give every word of a block a place and a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def _separate(is_word) -> bytes:
    """A byte table that lower-cases A-Z and makes every byte outside words a space."""
    lower = [b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256)]
    return bytes(b if is_word(b) else 0x20 for b in lower)


# Words of digits, letters and everything beyond ASCII.
ALPHANUMERIC = _separate(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
# Words of everything but ASCII white space.
NOT_SPACE = _separate(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """The words of a block: ``text[start:end]`` of each, and how many each row has.

    ``text`` holds all words in lower case (A-Z only), with one space between them.
    """

    text: bytes
    start: np.ndarray
    end: np.ndarray
    per_row: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.per_row)), self.per_row)

    def first(self) -> np.ndarray:
        """The place of each row's first word, and behind the last row the number of words."""
        return np.concatenate([[0], np.cumsum(self.per_row)])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from its bytes in steps of eight."""
        length = self.end - self.start
        padded = np.frombuffer(self.text + bytes(8), np.uint8)
        eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        h = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        left = np.arange(len(h))
        at = 0
        while len(left):
            rest = length[left] - at
            unused = np.uint64(8) * (8 - np.minimum(rest, 8)).astype(np.uint64)
            h[left] = mix(h[left] ^ (eights[self.start[left] + at] << unused))
            at += 8
            left = left[rest > 8]
        return h


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text; a longer text is alone in its own."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first] - lengths[first]
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def find_words(texts: pa.Array, table: bytes = NOT_SPACE) -> Words:
    """Every word of every text; null has none."""
    found, per_row = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        words = (text or b"").translate(table).split()
        found.append(b" ".join(words))
        per_row.append(len(words))
    text = b" ".join(x for x in found if x)
    end = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20), len(text)) if text else np.empty(0, np.int64)
    return Words(text, np.concatenate([end[:0], [0] * bool(text), end[:-1] + 1]).astype(np.int64), end, np.array(per_row, np.int64))
