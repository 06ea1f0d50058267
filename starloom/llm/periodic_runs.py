"""Stretches of a text that repeat with a period: the same word, line or passage again and again.

A run is a stretch of words in which words `period` apart are equal, with the smallest
such period, that no neighbouring word extends. It counts if it holds its period
EXPONENT times and has LEAST words.

A run that holds its period q four times has four multiples of q among its word numbers,
all with the same word. So for each q only these grid points are looked at, n/q of them
in a text of n words. Where four in a row agree, the run's true ends are found by asking
how far the text agrees with itself q words on, to the right and to the left.

These questions are answered by a grammar of the text. It is made by recompression:
blocks of one symbol become one symbol with a count, then pairs of neighbours become one
symbol, and so on in turns until no symbol is left twice. Equal stretches are cut alike
but for their ends, so two places are compared by climbing while their symbols agree and
descending where they differ, with a few steps on each level.

Texts are cut at ASCII white space. Null and empty texts have no words and no runs.
Rows that are equal are judged each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, cut_words, slices

LEAST = 6
EXPONENT = 4

_RNG = np.random.Generator(np.random.PCG64(97))
_COINS = _RNG.integers(0, 2, 1 << 16).astype(bool)


class Level(NamedTuple):
    """`symbols` of one level. Symbol y of the next level starts at child[y] here, and
    place x here lies in symbol parent[x] there; both have one more entry for the end."""

    symbols: np.ndarray
    blocks: bool
    child: np.ndarray
    parent: np.ndarray


def _level(symbols: np.ndarray, blocks: bool, starts: np.ndarray) -> Level:
    """The level whose next one has a symbol for each True in `starts`."""
    parent = np.append(np.cumsum(starts) - 1, starts.sum())
    return Level(symbols, blocks, np.append(np.flatnonzero(starts), len(symbols)), parent)


def grammar(symbols: np.ndarray) -> list[Level]:
    """Levels from `symbols` (numbers from 0) up to one where every symbol stands once.
    The first and the last symbol must stand nowhere else."""
    levels = []
    kinds = int(symbols.max()) + 1
    while kinds < len(symbols):
        starts = np.append(True, symbols[1:] != symbols[:-1])
        if not starts.all():
            levels.append(_level(symbols, True, starts))
            counts = np.diff(levels[-1].child)
            codes, keys = pd.factorize(symbols[starts] * (int(counts.max()) + 1) + counts)
            symbols, kinds = codes.astype(np.int64), len(keys)
        # A pair is a symbol with coin 0 before one with coin 1; of some tosses, the best is taken.
        best = None
        for toss in range(4):
            coin = _COINS[(np.arange(kinds) * 40_503 + toss * 9_973 + (np.arange(kinds) >> 16) * 77_573 + len(levels) * 131) & 0xFFFF][symbols]
            second = np.append(False, ~coin[:-1] & coin[1:])
            if best is None or second.sum() > best.sum():
                best = second
        if not best.any():
            continue
        levels.append(_level(symbols, False, ~best))
        right = np.append(np.where(best[1:], symbols[1:] + 1, 0), 0)[~best]
        codes, keys = pd.factorize(symbols[~best] * (kinds + 1) + right)
        symbols, kinds = codes.astype(np.int64), len(keys)
    top = np.ones(len(symbols), bool)
    return [*levels, _level(symbols, False, top)]


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from the places a and b on (step 1), or before them (step -1)."""
    first, a, b = a, a.copy(), b.copy()
    back = step < 0
    reached = np.full(len(a), len(levels) - 1)
    active = np.arange(len(a))

    def move(level: Level, which: np.ndarray) -> np.ndarray:
        """Step over equal symbols at `which` places; returns those that stepped."""
        x, y = a[which] - back, b[which] - back
        same = level.symbols[x] == level.symbols[y]
        which, x, y = which[same], x[same], y[same]
        if not level.blocks:
            far = 1
        elif back:
            far = np.minimum(x + 1 - level.child[level.parent[x]], y + 1 - level.child[level.parent[y]])
        else:
            far = np.minimum(level.child[level.parent[x] + 1] - x, level.child[level.parent[y] + 1] - y)
        a[which] += step * far
        b[which] += step * far
        return which

    for k, level in enumerate(levels[:-1]):
        def inside(which: np.ndarray) -> np.ndarray:
            """Those of which a place doesn't lie between two symbols of the next level."""
            return which[(level.child[level.parent[a[which]]] != a[which]) | (level.child[level.parent[b[which]]] != b[which])]

        rest = inside(active)
        for _ in range(1 if level.blocks else 2):
            if len(rest):
                moved = move(level, rest)
                reached[np.setdiff1d(rest, moved, assume_unique=True)] = k
                rest = inside(moved)
        reached[rest] = k
        active = active[reached[active] > k]
        a[active], b[active] = level.parent[a[active]], level.parent[b[active]]
    for k in range(len(levels) - 2, -1, -1):
        level, which = levels[k], np.flatnonzero(reached > k)
        a[which], b[which] = level.child[a[which]], level.child[b[which]]
        move(level, which)
    return (a - first) * step


def _candidates(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places i and periods q where the words i, i + q, i + 2q and i + 3q of one text agree and
    i is a multiple of q, counted over all texts that are long enough."""
    ends = np.repeat(first[1:], np.diff(first))
    sizes = np.diff(first)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    low = 1
    while low * EXPONENT <= sizes.max(initial=0):
        long = np.flatnonzero(sizes >= max(LEAST, EXPONENT * low))
        # A symbol of its own ends every text, so that no agreement crosses from one to the next.
        where = np.concatenate([np.append(np.arange(first[t], first[t + 1]), -1 - t) for t in long]) if len(long) else np.zeros(0, np.int64)
        words = np.where(where >= 0, codes[where], where)
        for q in range(low, min(2 * low, int(sizes.max()) // EXPONENT + 1)):
            grid = words[::q]
            same = grid[1:] == grid[:-1]
            at = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * q if len(same) > 2 else same[:0].nonzero()[0]
            at = at[where[at] + (EXPONENT - 1) * q < ends[where[at]]]  # the others lie in several texts
            if len(at):
                places.append(where[at])
                periods.append(np.full(len(at), q))
        low *= 2
    return np.concatenate(places), np.concatenate(periods)


def runs(codes: np.ndarray, first: np.ndarray) -> pd.DataFrame:
    """text, start, length and period of every run, in this order, where text t has the words
    codes[first[t]:first[t + 1]]."""
    at, period = _candidates(codes, first)
    text = np.searchsorted(first, at, "right") - 1
    # A run of one word holds those of its multiples, so only the first place of it is needed.
    single = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]))) if len(codes) else codes
    block = np.searchsorted(single, at, "right")
    alone = (block == np.searchsorted(single, at + 3 * period, "right"))
    new = (period == 1) & np.append(True, (block[1:] != block[:-1]) | (period[:-1] != 1))[:len(at)]
    at, period, text = (x[~alone | new] for x in (at, period, text))
    if not len(at):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("text", "start", "length", "period")})
    # The grammar is of the texts with candidates only, each between two symbols of its own.
    held, slot = np.unique(text, return_inverse=True)
    sizes = np.diff(first)[held]
    begin = np.cumsum(sizes + 1) - sizes
    where = np.repeat(first[held] - begin, sizes) + np.delete(np.arange(sizes.sum() + len(held) + 1), np.append(begin - 1, sizes.sum() + len(held)))
    names, _ = pd.factorize(codes[where])
    symbols = np.zeros(len(where) + len(held) + 1, np.int64)
    marks = np.append(begin - 1, len(symbols) - 1)
    symbols[np.setdiff1d(np.arange(len(symbols)), marks, assume_unique=True)] = names
    symbols[marks] = names.max() + 1 + np.arange(len(marks))
    levels = grammar(symbols)
    a = at - first[text] + begin[slot]
    before = agreement(levels, a, a + period, -1)
    length = period + before + agreement(levels, a, a + period, 1)
    found = pd.DataFrame({"text": text, "start": at - first[text] - before, "length": length, "period": period})
    found = found[length >= np.maximum(LEAST, EXPONENT * period)]
    # The same stretch also has every multiple of its period.
    found = found.sort_values(["text", "start", "length", "period"]).drop_duplicates(["text", "start", "length"])
    return found.sort_values(["text", "start", "period"], ignore_index=True)


def _word_codes(w: Words) -> np.ndarray:
    """A number for each word; equal words have equal numbers and others don't."""
    inside = np.zeros(len(w.texts) + 1, np.int8)
    inside[w.start] = 1
    inside[w.end] -= 1
    letters = w.texts[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(w.end - w.start)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(w.start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _joined(w: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    texts = np.append(w.texts, np.uint8(0x20))
    edges = np.zeros(len(texts) + 1, np.int8)
    edges[w.start[kept]] = 1
    edges[w.end[kept]] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    word = np.flatnonzero(kept)
    text = np.searchsorted(w.first, word, "right")
    spaces = w.end[word[:-1][text[1:] == text[:-1]]]
    texts[spaces], stays[spaces] = 0x20, True
    offsets = np.concatenate([[0], np.cumsum(stays)])[w.bounds].astype(np.int64)
    joined = pa.LargeStringArray.from_buffers(len(w.bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(texts[:-1][stays[:-1]]))
    return joined.cast(pa.string())


def _most_repeated(found: pd.DataFrame) -> list[int]:
    """For each text the row of the run that holds its period most often; ties go to the
    earlier start, then to the smaller period. Lengths and periods are compared exactly."""
    best: dict[int, int] = {}
    lengths, periods = found["length"].tolist(), found["period"].tolist()
    for row, text in enumerate(found["text"].tolist()):
        top = best.setdefault(text, row)
        if lengths[row] * periods[top] > lengths[top] * periods[row]:
            best[text] = row
    return list(best.values())


_RUN = "struct<start:bigint,length:bigint,period:bigint>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """`runs` of every text (by start, then period), the `strongest` of them, and the
    `collapsed` text, which keeps a run's first period and drops the rest of it.

    Takes and returns doc_id for each row of `docs` (doc_id, text). A text without runs has an
    empty list, no strongest run, and its words joined by one space.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = cut_words(part.column("text"))
                found = runs(_word_codes(w), w.first)
                text, start, length, period = (found[c].to_numpy() for c in found.columns)
                drops = np.zeros(len(w.start) + 1, np.int64)
                np.add.at(drops, w.first[text] + start + period, 1)
                np.add.at(drops, w.first[text] + start + length, -1)
                spans = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(_RUN_TYPE))
                offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                strongest = np.full(part.num_rows, -1)
                rows = _most_repeated(found)
                strongest[text[rows]] = rows
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), spans),
                     spans.take(pa.array(strongest, mask=strongest < 0)), _joined(w, np.cumsum(drops[:-1]) == 0)],
                    ["doc_id", "runs", "strongest", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, f"doc_id long, runs array<{_RUN}>, strongest {_RUN}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, its strongest run with the thousandths of how
    often it holds its period, and checksums of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
                                                   r["period"].cast("string"), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
