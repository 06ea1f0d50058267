"""Words of many texts at once, as positions and 64-bit hashes.

Works on the bytes of an Arrow string array, so a task cuts and hashes millions
of words without a Python object for each. Words of up to LONG bytes are hashed by
a polynomial. Longer ones get a BLAKE2 digest each, because repetitive long words can
share a polynomial's value whatever its base.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once, and the size of the slices that jobs work on. A task needs some
# fifty times as much memory.
BLOCK = 1_000_000
LONG = 64

_RNG = np.random.Generator(np.random.PCG64(20_011))
_LETTERS = _RNG.integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low:high + 1] = True
    return out


# ASCII white space, and the same with ASCII punctuation.
SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
SPACE_OR_MARK = SPACE | byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK + 1), _powers(_INVERSE, BLOCK + 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole value."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


class Words(NamedTuple):
    """`texts`: bytes of all texts; word i is texts[start[i]:end[i]]; the words of
    text t are first[t] to first[t + 1]."""

    texts: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end and the bounds between them; null: empty."""
    if array.null_count:
        array = pc.fill_null(array, "")
    array = array.cast(pa.large_string())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def cut_words(array: pa.Array, breaks: np.ndarray = SPACE) -> Words:
    """Cut every text at the bytes marked in `breaks`."""
    texts, bounds = text_bytes(array)
    inside = np.zeros(len(texts) + 2, bool)
    np.logical_not(breaks[texts], out=inside[1:-1])
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    at = bounds[:-1][np.diff(bounds) > 0]
    starts[at] = inside[1:-1][at]
    at = bounds[1:][np.diff(bounds) > 0] - 1
    ends[at] = inside[1:-1][at]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(texts, bounds, start, end, np.searchsorted(start, bounds))


def span_hashes(texts: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and don't overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, low + BLOCK, "right")))
        if j > i + 1 or end[i] - low <= LONG:
            block = texts[low:int(end[j - 1])]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_LETTERS[block] * _UP[:len(block)], dtype=np.uint64, out=sums[1:])
            s, e = start[i:j] - low, end[i:j] - low
            out[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    for k in np.flatnonzero(end - start > LONG).tolist():
        out[k] = int.from_bytes(blake2b(texts[start[k]:end[k]], digest_size=8).digest(), "little")
    return mixed(out)


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` values in a row; empty if there are fewer."""
    n = max(0, len(h) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + h[k:k + n]
    return mixed(out)


def slices(batch: pa.RecordBatch, column: str, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about `size` bytes of text, one row at least."""
    column = batch.column(column)
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    upto, low = np.cumsum(lengths, dtype=np.int64), 0
    while low < batch.num_rows:
        before = upto[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(upto, before + size, "right")))
        yield batch.slice(low, high - low)
        low = high


class WordMemo:
    """Rows of numbers for words, each word worked out once until `limit` are held;
    then the memo starts afresh, so its memory stays bounded."""

    def __init__(self, table: Callable[[list[str]], np.ndarray], limit: int = 600_000) -> None:
        self.table, self.limit = table, limit
        self.width = table([]).shape[1]
        self._reset()

    def _reset(self) -> None:
        self.keys, self.rows = pd.Index([], dtype=np.uint64), np.zeros((0, self.width))

    def sums(self, words: Words) -> np.ndarray:
        """For each text the sum of its words' rows."""
        if len(self.keys) > self.limit:
            self._reset()
        codes, keys = pd.factorize(span_hashes(words.texts, words.start, words.end))
        slots = self.keys.get_indexer(keys)
        new = np.flatnonzero(slots < 0)
        if len(new):
            at = np.empty(len(keys), np.int64)
            at[codes] = np.arange(len(codes))
            raw = words.texts.tobytes()
            spans = zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())
            slots[new] = len(self.keys) + np.arange(len(new))
            self.rows = np.concatenate([self.rows, self.table([raw[s:e].decode() for s, e in spans])])
            self.keys = self.keys.append(pd.Index(keys[new]))
        slots = slots[codes]
        upto = np.zeros((len(slots) + 1, self.width))
        for column in range(self.width):
            np.cumsum(self.rows[slots, column], out=upto[1:, column])
        return upto[words.first[1:]] - upto[words.first[:-1]]
