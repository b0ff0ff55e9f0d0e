"""Language identification by cross-parsing: how few phrases of a language spell a text.

For each language a suffix automaton is built from a sample of labelled text. It accepts
exactly the sample's substrings, so walking a text through it finds the longest match from any
point. Cutting a text greedily into such matches gives its phrases in that language; the
language that needs the fewest, weighed by the information in a phrase, wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.words import blocks

# The classifier is fitted on a sample: so many letters and so many documents a language at most.
SAMPLE_BYTES = 30_000
SAMPLE_DOCUMENTS = 300
UNKNOWN = "und"
SEGMENT_BYTES = 512

# Everything but letters and bytes beyond ASCII separates words.
_LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else b + 0x20 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


class Model(NamedTuple):
    """All languages' automata, with room for the steps that exist and hardly any more.

    A state's step for a symbol lies at ``base[state] + symbol``, if ``owner`` there is the
    state. Every state's base is chosen so that its steps fall between those of others. The
    last state has no way on.
    """

    languages: list[str]
    symbols: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Each state's next one, or -1."""
        at = self.base[state] + symbol
        return np.where(self.owner[at] == state, self.target[at], -1)


def letters(text: str | None) -> bytes:
    """A text's words with one space between them."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(_LETTERS).split())


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of each state of the smallest automaton of a text's substrings."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = state
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[p] + 1 != length[q]:
                clone = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = clone
                    p = link[p]
                link[q] = clone
                q = clone
            link[state] = q
        last = state
    return steps


@functools.lru_cache(maxsize=1)
def _fitted(samples: tuple[tuple[str, bytes], ...]) -> Model:
    """Each worker process builds the tables once; only the samples travel."""
    return fit(dict(samples))


def _packed(steps: list[list[tuple[int, int]]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``owner`` and ``target`` of one automaton, given each state's symbols and next states."""
    size = sum(map(len, steps))
    used = bytearray(2 * size + 2 * width)
    base, first = np.zeros(len(steps), np.int32), width
    # States with several steps look for a place where all of them fit ...
    for state in sorted((s for s, some in enumerate(steps) if len(some) > 1), key=lambda s: -len(steps[s])):
        at = first
        while any(used[at + symbol] for symbol, _ in steps[state]):
            at += 1
            if at + width > len(used):
                used.extend(bytes(len(used)))
        for symbol, _ in steps[state]:
            used[at + symbol] = 1
        base[state] = at
        if at > first + 50:  # it is crowded there
            first = at
    # ... and those with one take what is left.
    single = [s for s, some in enumerate(steps) if len(some) == 1]
    free = np.flatnonzero(np.frombuffer(used, np.uint8)[width:] == 0)[:len(single)] + width
    if len(free) < len(single):
        free = np.append(free, len(used) + np.arange(len(single) - len(free)))
    base[single] = free - np.array([steps[s][0][0] for s in single], np.int64)
    end = int(base.max(initial=0)) + width
    owner, target = np.full(end, -1, np.int32), np.zeros(end, np.int32)
    for state, some in enumerate(steps):
        for symbol, following in some:
            owner[base[state] + symbol], target[base[state] + symbol] = state, following
    return base, owner, target


def fit(samples: dict[str, bytes]) -> Model:
    """A model of the languages that have any text."""
    samples = {k: v for k, v in sorted(samples.items()) if v}
    used = sorted(set(b"".join(samples.values())))
    symbols = np.zeros(256, np.int64)  # symbol 0 stands for bytes that no sample has
    symbols[used] = np.arange(1, len(used) + 1)
    bases, owners, targets, roots, states, places = [], [], [], [], 0, 0
    for text in samples.values():
        base, owner, target = _packed([[(int(symbols[c]), s) for c, s in some.items()] for some in suffix_automaton(text)], len(used) + 1)
        bases.append(base.astype(np.int64) + places)
        owners.append(np.where(owner < 0, -1, owner + states))
        targets.append(target + states)
        roots.append(states)
        states, places = states + len(base), places + len(owner)
    bases.append(np.array([places]))
    owners.append(np.full(len(used) + 1, -1))
    targets.append(np.zeros(len(used) + 1, np.int64))
    join = lambda parts: np.concatenate(parts).astype(np.int32)
    return Model(list(samples), symbols, join(bases), join(owners), join(targets), np.array(roots, np.int64),
                 np.log2([len(t) + 1 for t in samples.values()]))


def count_phrases(model: Model, texts: list[bytes]) -> np.ndarray:
    """Phrases that each language (rows) needs for each text (columns).

    Texts are walked in segments, all at once, one byte a step; a segment begins a phrase.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    parts = -(-lengths // SEGMENT_BYTES)
    owner = np.repeat(np.arange(len(texts)), parts)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT_BYTES
    start = np.repeat(np.cumsum(lengths) - lengths, parts) + within
    size = np.minimum(SEGMENT_BYTES, lengths[owner] - within)
    order = np.argsort(-size, kind="stable")
    owner, start, size = owner[order], start[order], size[order]
    roots = model.roots[:, None]
    stuck = len(model.base) - 1
    state = np.full((len(roots), len(owner)), stuck)
    phrases = np.zeros(state.shape, np.int64)
    for step in range(int(size[0]) if len(size) else 0):
        active = int(np.searchsorted(-size, -step, "left"))
        symbol = model.symbols[data[start[:active] + step]]
        following = model.follow(state[:, :active], symbol)
        ended = following < 0
        phrases[:, :active] += ended
        again = model.follow(roots, symbol)  # the byte begins the next phrase
        state[:, :active] = np.where(ended, np.where(again < 0, stuck, again), following)
    out = np.zeros((len(model.languages), len(texts)))
    for i, row in enumerate(phrases):
        out[i] = np.bincount(owner, row, len(texts))
    return out


def _predict(batches: Iterator[pa.RecordBatch], samples: tuple[tuple[str, bytes], ...]) -> Iterator[pa.RecordBatch]:
    model = _fitted(samples)
    for block in blocks(batches):
        cleaned = [letters(t) for t in block.column("text").to_pylist()]
        known = block.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
        names, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
        if model.languages:
            cost = count_phrases(model, cleaned) * model.bits[:, None]
            best = cost.argmin(0)
            # Even odds with the runner-up give 0, a language without rival 1.
            ordered = np.sort(cost, 0)
            rival = ordered[1] if len(ordered) > 1 else np.full(len(known), np.inf)
            names[known] = np.array(model.languages, object)[best[known]]
            scores[known] = 1 - ordered[0][known] / np.maximum(rival[known], 1)
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))], names=["id", "lang_pred", "score"])


def sample_languages(labelled: DataFrame, doc_id: str = "doc_id", language: str = "lang") -> dict[str, bytes]:
    """Letters of each language from about ``SAMPLE_DOCUMENTS`` documents, chosen by a hash of their id.

    No more than ``SAMPLE_BYTES`` a language are kept, whatever the table's size.
    """
    known = labelled.where(F.col(language).isNotNull() & F.col("text").isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not counts:
        return {}
    share = F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(1_000_000)) / 1_000_000
    # Half as many again as wanted, since a hash may leave out a few too many.
    chosen = F.lit(False)
    for name, n in counts.items():
        chosen = chosen | ((F.col(language) == name) & (share < min(1.0, 1.5 * SAMPLE_DOCUMENTS / n)))
    # A document's part of the sample is bounded, too, so that no single one fills it.
    rows = known.where(chosen).select(F.col(language).alias("name"), F.lower(F.left("text", F.lit(SAMPLE_BYTES // 20))).alias("text"), share.alias("at"))
    texts: dict[str, bytes] = {}
    for r in sorted(rows.collect(), key=lambda r: (r.name, r.at, r.text)):
        have = texts.get(r.name, b"")
        if len(have) < SAMPLE_BYTES:
            texts[r.name] = (have + b" " + letters(r.text))[:SAMPLE_BYTES]
    return texts


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, samples: dict[str, bytes], doc_id: str = "doc_id") -> DataFrame:
    """The language of every text: one of ``samples``, or ``und`` for one without a letter.

    Returns one row per row of ``docs``: its id, ``lang_pred`` and ``score``, 0 to 1, how much
    cheaper the language spells the text than the next best one. Only the text is looked at,
    the whole of it. With no samples every language is ``und``.
    """
    learned = tuple(sorted(samples.items()))
    kind = docs.schema[doc_id].dataType.simpleString()
    text = F.col("text").cast("string")
    return docs.select(F.col(doc_id).alias("id"), F.lower(text).alias("text"), has_letter(text).alias("has_letter")).mapInArrow(
        lambda rows: _predict(rows, learned), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id)
