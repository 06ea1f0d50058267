"""Passages that documents share, word for word or with some words changed.

Runs of SEED words (k-mers) are hashed, and the least hash of each SPREAD
neighbours is a seed, so any SEED + SPREAD - 1 words in common share one. A seed
that several documents have points from each of them to the first, so a passage
that a third of all documents share gives one match for each, not one for each
pair. The matches of two documents are chained in order: a Fenwick tree finds,
for each match, the best chain that it can extend at a cost for the gap. Each
chain is then aligned word by word and extended at both ends, and stands if
SIMILAR of its words agree. Its parts may come from several earlier documents: a
passage is a run of parts that together have LEAST words.

Words are lower-cased and marks don't count. The first document is the one with
the least doc_id; it keeps the passage. Null and empty texts share nothing. Rows
that are equal count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .groups import sent_if_few
from .words import SPACE_OR_MARK, Words, cut_words, mixed, slices, span_hashes, window_hashes

SEED = 8
SPREAD = 16              # a power of two
LEAST = 50
SIMILAR = 0.8
PART = 16                # least words that a passage takes from one earlier document
SLACK = 2                # words that may lie between two parts

GAP_COST = 0.2           # of each word between two matches, in either document
LONGEST_GAP = 40         # words between two matches of one passage
DROP = 8                 # an extension ends when it has lost so much from its best score
SHIFT = 4                # words put in or left out that an extension can follow

_PLACE = 24              # bits of a position while the least hash of neighbours is found


def plain_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words without marks, their hashes, and 31 bits of each text's own hash."""
    w = cut_words(pc.utf8_lower(pc.fill_null(texts, "")), SPACE_OR_MARK)
    hashes = span_hashes(w.texts, w.start, w.end)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.arange(len(hashes)).astype(np.uint64)
                           - np.repeat(w.first[:-1], np.diff(w.first)).astype(np.uint64)), dtype=np.uint64)])
    return w, hashes, (mixed(sums[w.first[1:]] - sums[w.first[:-1]]) >> np.uint64(33)).astype(np.int64)


def seeds(first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, owner and position in its text of each seed."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = window_hashes(hashes, SEED)
    whole = owner[:len(windows)] == owner[SEED - 1:]
    chosen = []
    for low in range(0, len(windows), 1 << _PLACE):  # more than one turn only for a very long text
        part = windows[low:low + (1 << _PLACE)]
        least = part >> np.uint64(_PLACE) << np.uint64(_PLACE) | np.arange(len(part)).astype(np.uint64)
        least[~whole[low:low + len(part)]] = np.uint64(2**64 - 1)
        step = 1
        while step < SPREAD:
            np.minimum(least[:-step], least[step:], out=least[:-step])
            step *= 2
        at = np.unique((least & np.uint64((1 << _PLACE) - 1)).astype(np.int64)[least != 2**64 - 1]) + low
        chosen.append(at)
    at = np.concatenate(chosen) if chosen else np.zeros(0, np.int64)
    # Words that repeat at once would give the same seed again and again.
    stretch = (owner[at] * len(windows) + (at - first[owner[at]]) // LONGEST_GAP).astype(np.uint64)
    at = at[~pd.Series(windows[at] ^ mixed(stretch)).duplicated().to_numpy()]
    return windows[at], owner[at], at - first[owner[at]]


def best_chains(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """Chains of matches (a[i], b[i]), sorted by a, that rise in both documents."""
    if len(a) > 1 and not (np.diff(b) == np.diff(a)).all():
        rank = np.unique(b, return_inverse=True)[1] + 1
        tree: list[tuple[float, int]] = [(-np.inf, -1)] * (int(rank.max()) + 1)
        total, before = np.zeros(len(a)), np.full(len(a), -1)
        place = (a + b) * GAP_COST
        todo: list[int] = []
        for i in range(len(a)):
            if todo and a[todo[0]] < a[i]:  # only matches that start earlier can come before
                for j in todo:
                    r, value = int(rank[j]), (total[j] + place[j], j)
                    while r < len(tree):
                        tree[r] = max(tree[r], value)
                        r += r & -r
                todo = []
            best, r = (-np.inf, -1), int(rank[i]) - 1
            while r:
                best = max(best, tree[r])
                r -= r & -r
            gain = best[0] - place[i]
            total[i] = SEED + max(0.0, gain)
            if gain > 0:
                before[i] = best[1]
            todo.append(i)
        free = np.ones(len(a), bool)
        chains = []
        for i in np.argsort(-total, kind="stable"):
            chain = []
            while i >= 0 and free[i]:
                free[i] = False
                chain.append(i)
                i = before[i]
            if chain:
                chains.append(np.array(chain[::-1]))
    else:
        chains = [np.arange(len(a))]
    for chain in chains:
        wide = np.maximum(np.diff(a[chain]), np.diff(b[chain])) > LONGEST_GAP + SEED
        yield from np.split(chain, np.flatnonzero(wide) + 1)


def _extent(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far two runs of words agree from their start, in each of them, and how many words
    do. Up to SHIFT more words may have been put in than left out, or the other way round."""
    n = min(len(a), len(b))
    other = np.flatnonzero(a[:n] != b[:n])
    lead = int(other[0]) if len(other) else n
    x, y = a[lead:].tolist(), b[lead:].tolist()
    none = (-np.inf, 0)
    # Score and words that agree, for i words of x and i + k - SHIFT words of y.
    row = [(-2 * (k - SHIFT), 0) if SHIFT <= k <= SHIFT + len(y) else none for k in range(2 * SHIFT + 1)]
    best, end = (0, 0), (0, 0)
    for i, word in enumerate(x, 1):
        new: list[tuple[float, int]] = []
        for k, (score, agree) in enumerate(row):
            j, cell = i + k - SHIFT, none
            if 0 <= j <= len(y):
                if j:
                    cell = (score + 1, agree + 1) if word == y[j - 1] else (score - 2, agree)
                if k and new[-1][0] - 2 > cell[0]:
                    cell = (new[-1][0] - 2, new[-1][1])
                if k < 2 * SHIFT and row[k + 1][0] - 2 > cell[0]:
                    cell = (row[k + 1][0] - 2, row[k + 1][1])
                if cell[0] > best[0]:
                    best, end = cell, (i, j)
            new.append(cell)
        row = new
        if max(row)[0] < best[0] - DROP:
            break
    return lead + end[0], lead + end[1], lead + best[1]


def align(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> tuple[int, int, int, int, int]:
    """Start and end in both runs of words of the passage around a chain of matches,
    and how many of its words agree."""
    before, first_before, agree = _extent(a[:at_a[0]][::-1], b[:at_b[0]][::-1])
    after, first_after, more = _extent(a[at_a[-1]:], b[at_b[-1]:])
    agree += more
    for i in range(len(at_a) - 1):
        x, y = a[at_a[i]:at_a[i + 1]], b[at_b[i]:at_b[i + 1]]
        n = min(len(x), len(y))
        # Where words were put in or left out, each part agrees from its own end.
        left = np.concatenate([[0], np.cumsum(x[:n] == y[:n])])
        right = np.concatenate([[0], np.cumsum(x[::-1][:n] == y[::-1][:n])])[::-1]
        agree += int((left + right).max() if len(x) != len(y) else left[-1])
    return int(at_a[0]) - before, int(at_a[-1]) + after, int(at_b[0]) - first_before, int(at_b[-1]) + first_after, agree


CHAIN = "doc_id long, copy long, first_id long, first_copy long, low int, high int, first_low int, first_high int, at array<int>, first_at array<int>"


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the matches of each two documents; their rows come together, sorted."""
    names = ["doc_id", "copy", "first_id", "first_copy"]
    held: list[pa.RecordBatch] = []

    def chains(table: pa.Table) -> pa.RecordBatch | None:
        keys = [table[c].combine_chunks().fill_null(-2**63).to_numpy() for c in names]
        a, b = table["at"].to_numpy(), table["first_at"].to_numpy()
        new = np.any([np.diff(k, prepend=k[0] + 1) != 0 for k in keys], axis=0)
        bounds = np.append(np.flatnonzero(new), len(a))
        rows = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            for chain in best_chains(a[low:high], b[low:high]):
                x, y = a[low:high][chain], b[low:high][chain]
                # The ends can still grow by a seed and its neighbours on each side.
                if x[-1] - x[0] + SEED + 2 * (SPREAD + SEED) >= LEAST:
                    reach = LEAST + SPREAD
                    rows.append((low, max(0, x[0] - reach), x[-1] + reach, max(0, y[0] - reach), y[-1] + reach, x, y))
        if not rows:
            return None
        owner, *numbers, at, first_at = zip(*rows)
        own = table.select(names).take(pa.array(owner)).combine_chunks()
        lists = [pa.array(list(c), pa.list_(pa.int32())) for c in (at, first_at)]
        return pa.RecordBatch.from_arrays(
            [*(own[c].combine_chunks() for c in names), *(pa.array(np.array(c, np.int32)) for c in numbers), *lists],
            [*names, "low", "high", "first_low", "first_high", "at", "first_at"])

    for batch in batches:
        if not batch.num_rows:
            continue
        # The last two documents' rows may go on in the next batch.
        last = [batch.column(c)[-1] for c in names]
        ends = [np.asarray(pc.fill_null(pc.equal(batch.column(c), v), False) if v.is_valid else pc.is_null(batch.column(c))) for c, v in zip(names, last)]
        cut = int(np.argmax(np.all(ends, axis=0)))
        if cut:
            done = chains(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
            if done:
                yield done
        held.append(batch.slice(cut))
    if held and (done := chains(pa.Table.from_batches(held))):
        yield done


def shared_passages(docs: DataFrame, path: str) -> DataFrame:
    """Passages of `docs` (doc_id, text) that an earlier document has.

    Returns doc_id, `copy` (a hash that tells rows with one doc_id apart), `start` and
    `end` (words without marks, from 0), and the same in the first document: `first_id`,
    `first_start`, `first_end`; and `agree`, how many words do. `path` is a new shared
    folder for the tables between steps."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w, hashes, own = plain_words(part.column("text"))
                seed, owner, at = seeds(w.first, hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), part.column("doc_id").take(pa.array(owner)), pa.array(own[owner] << 32 | at)],
                    ["seed", "doc_id", "place"])

    found = stored(docs.mapInArrow(find, "seed long, doc_id long, place long"), "seeds")
    first = found.groupBy("seed").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max(F.struct("doc_id", "place")).alias("last"))
    first = stored(first.filter("first != last").select("seed", F.col("first.doc_id").alias("first_id"), F.col("first.place").alias("first_place")), "first")
    split = lambda c: (F.shiftrightunsigned(c, 32), F.col(c).bitwiseAND(0xFFFFFFFF).cast("int"))
    (copy, at), (first_copy, first_at) = split("place"), split("first_place")
    matches = (found.join(first, "seed")
               .select("doc_id", copy.alias("copy"), "first_id", first_copy.alias("first_copy"), at.alias("at"), first_at.alias("first_at"))
               .filter("not (doc_id <=> first_id and copy = first_copy)"))
    chains = stored(matches.repartition("doc_id", "copy", "first_id", "first_copy")
                    .sortWithinPartitions("doc_id", "copy", "first_id", "first_copy", "at", "first_at").mapInArrow(_chain, CHAIN), "chains")

    # The words around each chain, once for each different stretch of a document.
    sides = [chains.select("doc_id", "copy", "low", "high"),
             chains.select(F.col("first_id").alias("doc_id"), F.col("first_copy").alias("copy"), F.col("first_low").alias("low"), F.col("first_high").alias("high"))]
    wanted = stored(sides[0].union(sides[1]).distinct(), "wanted")
    ids = wanted.select("doc_id").distinct()
    near = docs.join(sent_if_few(ids), docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
    near = near.join(wanted.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w, hashes, own = plain_words(part.column("text"))
                part = part.drop_columns(["text"])
                low = np.minimum(w.first[:-1] + part.column("low").to_numpy(), w.first[1:])
                high = np.minimum(w.first[:-1] + part.column("high").to_numpy(), w.first[1:])
                words = pa.array([hashes[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist())])
                # Another text with the same id isn't the one that was asked for.
                yield part.append_column("words", words).filter(pa.array(own == part.column("copy").to_numpy()))

    words = stored(near.select("doc_id", "copy", "low", "high", "text")
                   .mapInArrow(stretch, "doc_id long, copy long, low int, high int, words binary").distinct(), "words")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[c], np.uint64) for c in ("words", "first_words"))
                low, first_low = row["low"], row["first_low"]
                start, end, first_start, first_end, agree = align(a, b, np.array(row["at"]) - low, np.array(row["first_at"]) - first_low)
                if end - start >= PART and agree >= SIMILAR * max(end - start, first_end - first_start):
                    rows.append((row["doc_id"], row["copy"], start + low, end + low, row["first_id"], first_start + first_low, first_end + first_low, agree))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "copy", "start", "end", "first_id", "first_start", "first_end", "agree"])

    own = words.withColumnsRenamed({"doc_id": "i", "copy": "c", "low": "l", "high": "h"})
    other = own.withColumnRenamed("words", "first_words")
    both = (chains.join(own, chains["doc_id"].eqNullSafe(own["i"]) & (F.col("copy") == F.col("c")) & (F.col("low") == F.col("l")) & (F.col("high") == F.col("h")))
            .drop("i", "c", "l", "h")
            .join(other, chains["first_id"].eqNullSafe(other["i"]) & (F.col("first_copy") == F.col("c")) & (F.col("first_low") == F.col("l")) & (F.col("first_high") == F.col("h")))
            .drop("i", "c", "l", "h"))
    parts = both.mapInArrow(check, "doc_id long, copy long, start long, end long, first_id long, first_start long, first_end long, agree long")
    # Parts that touch make a run; a document has as many as its length allows.
    here = Window.partitionBy("doc_id", "copy")
    earlier = F.max("end").over(here.orderBy("start", "end", "first_id", "first_start").rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") > earlier + SLACK, 1).otherwise(0)
    run = Window.partitionBy("doc_id", "copy", "run")
    return (parts.withColumn("new", new).withColumn("run", F.sum("new").over(here.orderBy("start", "end", "first_id", "first_start")))
            .withColumn("length", F.max("end").over(run) - F.min("start").over(run)).filter(F.col("length") >= LEAST)
            .drop("new", "run", "length"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """`docs` (any columns, with doc_id and text) less the `passages` that shared_passages found.

    A text loses each passage from its first word to its last, with the marks and white
    space after it."""
    spans = passages.groupBy(F.col("doc_id").alias("_id"), "copy").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    spans = spans.groupBy("_id").agg(F.collect_list(F.struct("copy", "spans")).alias("_cuts"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_less(text, found) for text, found in zip(texts, cuts)], dtype=object)

    held = docs.join(sent_if_few(spans), F.col("doc_id").cast("long").eqNullSafe(F.col("_id")), "left")
    changed = F.when(F.col("_cuts").isNotNull(), cut(F.col("text").cast("string"), "_cuts")).otherwise(F.col("text"))
    return held.withColumn("text", changed).drop("_id", "_cuts")


def _less(text: str | None, cuts: list[dict] | None) -> str | None:
    if not text or cuts is None:
        return text
    own = plain_words(pa.array([text]))[2][0]
    # Lower case leaves white space and marks alone, so words have the same numbers here.
    w = cut_words(pa.array([text]), SPACE_OR_MARK)
    raw, kept, at = w.texts.tobytes(), [], 0
    for low, high in sorted((s["start"], s["end"]) for row in cuts if row["copy"] == own for s in row["spans"]):
        low = int(w.start[low])
        high = int(w.start[high]) if high < len(w.start) else len(raw)
        kept.append(raw[at:max(at, low)])
        at = max(at, high)
    return b"".join([*kept, raw[at:]]).decode()
