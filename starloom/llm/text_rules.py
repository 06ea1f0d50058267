"""Quality rules: an isolation forest over statistics of whole documents.

Every document gets rule statistics: words, symbols, repeated lines, words in
repeated passages, shares of capitals, digits and marks. Two plain rules reject
texts that are too short or repeat themselves. For the rest, random trees split the
labelled documents by random statistics at random values; a document that few splits
set apart from all others is an anomaly.

As in every isolation forest, the splits of one tree follow a few rows drawn from all;
more of them would hide the anomalies among each other. Every labelled row then falls
through every tree, and how many end in a leaf gives the leaf's path length. The mean
path length below which a document is rejected follows from all rows labelled good, so
that nearly all of them stay.

Words are runs of characters other than ASCII white space. A null text has no
words. Empty tables give empty results; without labels of both kinds only the
plain rules reject. Repeated ids keep all their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import byte_set, cut_words, mixed, slices, span_hashes, window_hashes

WINDOW = 8               # words of a passage that counts as repeated
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

TREES = 200
TREE_ROWS = 256          # rows that the splits of one tree follow, and that all labelled rows weigh there
TREE_BAD_ROWS = 8        # of these, rows labelled bad: few, so that they are set apart early
GOOD_KEPT = 0.997        # share of good labelled rows that the threshold keeps
STEPS = 1000             # steps between two whole path lengths, for the threshold

_NEWLINE = byte_set((0x0A, 0x0A))
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS, _DIGITS = byte_set((0x41, 0x5A)), byte_set((0x30, 0x39))
_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_MARKS = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_digits", "n_letters", "n_marks", "n_different", "n_bare"]


def _within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of COUNTS for each text."""
    w = cut_words(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(w.first))
    salt = mixed(owner + np.uint64(1))
    hashes = span_hashes(w.texts, w.start, w.end)
    visible = (w.texts & 0xC0 != 0x80) & ~byte_set((0x20, 0x20), (0x09, 0x0D))[w.texts]
    # Words that lie in a window of the same text which occurs there more than once.
    windows = window_hashes(hashes, WINDOW) ^ salt[:max(0, len(salt) - WINDOW + 1)]
    inside = owner[:len(windows)] == owner[WINDOW - 1:]
    again = np.zeros(len(windows), bool)
    again[inside] = pd.Series(windows[inside]).duplicated(keep=False)
    edges = np.zeros(len(owner) + 1, np.int64)
    edges[:len(again)] += again
    edges[WINDOW:WINDOW + len(again)] -= again
    lines = cut_words(texts, _NEWLINE)
    line_owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(lines.first))
    worded = np.searchsorted(w.start, lines.end) > np.searchsorted(w.start, lines.start)
    line = (span_hashes(lines.texts, lines.start, lines.end) ^ mixed(line_owner + np.uint64(1)))
    repeated = np.zeros(len(line), bool)
    repeated[worded] = pd.Series(line[worded]).duplicated()
    counts = {"n_words": np.diff(w.first), "word_chars": _within(visible, w.bounds),
              "n_dup_lines": _within(repeated, lines.first), "n_lines": _within(worded, lines.first),
              "n_repeat_words": _within(np.cumsum(edges)[:-1] > 0, w.first),
              "n_different": _within(~pd.Series(hashes ^ salt).duplicated().to_numpy(), w.first)}
    lettered = np.concatenate([[0], np.cumsum((_LETTERS | _DIGITS)[w.texts])])
    counts["n_bare"] = _within(lettered[w.end] == lettered[w.start], w.first)
    for name, kind in (("n_symbols", _SYMBOLS), ("n_capitals", _CAPITALS), ("n_digits", _DIGITS), ("n_letters", _LETTERS), ("n_marks", _MARKS)):
        counts[name] = _within(kind[w.texts], w.bounds)
    return {name: counts[name].astype(np.int64) for name in COUNTS}


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of COUNTS for every whole text of `docs` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = count_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.values())], ["doc_id", *counts])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)))


def rule_features(counts: pd.DataFrame) -> np.ndarray:
    """Shares and means that don't depend on a document's length."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    letters, lines = np.maximum(counts["n_letters"], 1), np.maximum(counts["n_lines"], 1)
    return np.column_stack([
        counts["word_chars"] / words, np.minimum(1, counts["n_symbols"] / words), counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / words, counts["n_capitals"] / letters, counts["n_digits"] / chars,
        np.minimum(1, counts["n_marks"] / words), counts["n_different"] / np.sqrt(words), counts["n_bare"] / words]).astype(float)


class Forest(NamedTuple):
    """Trees as arrays [tree, node]; a leaf's children are itself. `length` is a leaf's path length."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    length: np.ndarray


def _usual_length(n: np.ndarray) -> np.ndarray:
    """The mean path length of an unsuccessful search in a random binary tree of n rows."""
    many = np.maximum(n, 2)
    usual = 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many
    return usual * np.clip(n - 1, 0, 1)


def grow(rows: np.ndarray, good: np.ndarray, trees: int = TREES, seed: int = 7) -> Forest:
    """Split random subsets of `rows` by random features at random values. The length of a
    leaf is its depth as yet."""
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(TREE_ROWS)))
    kinds = [(rows[good], TREE_ROWS - TREE_BAD_ROWS), (rows[~good], TREE_BAD_ROWS)]
    shape = (trees, 2 ** (depth + 1))
    forest = Forest(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape, np.int64), np.zeros(shape))
    for t in range(trees):
        drawn = [kind[rng.choice(len(kind), min(n, len(kind)), replace=False)] for kind, n in kinds]
        todo = [(0, 0, np.concatenate(drawn))]
        used = 1
        while todo:
            node, level, part = todo.pop()
            low, high = part.min(0), part.max(0)
            varied = np.flatnonzero(high > low)
            forest.child[t, node] = node
            forest.value[t, node] = np.inf
            if level == depth or not len(varied):
                forest.length[t, node] = level
                continue
            f = rng.choice(varied)
            value = rng.uniform(low[f], high[f])
            forest.feature[t, node], forest.value[t, node], forest.child[t, node] = f, value, used
            right = part[:, f] > value
            todo += [(used, level + 1, part[~right]), (used + 1, level + 1, part[right])]
            used += 2
    return forest


def leaves(forest: Forest, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree the leaf that each row ends in."""
    at = np.arange(len(rows))
    for feature, value, child, _ in zip(*forest):
        node = np.zeros(len(rows), np.int64)
        for _ in range(int(np.log2(len(feature)))):
            node = child[node] + (rows[at, feature[node]] > value[node])
        yield node


def mean_path_length(forest: Forest, rows: np.ndarray) -> np.ndarray:
    return sum(length[node] for length, node in zip(forest.length, leaves(forest, rows))) / len(forest.feature)


def path_length(forest: Forest) -> Column:
    @F.pandas_udf("double")
    def run(*columns: pd.Series) -> pd.Series:
        return pd.Series(mean_path_length(forest, rule_features(pd.concat(columns, axis=1, keys=COUNTS))))

    return run(*COUNTS)


def leaf_rows(forest: Forest, labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many good and how many other rows of `labelled` end in each node, as arrays [tree, node]."""
    trees, nodes = forest.feature.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, trees, nodes), np.int64)
        for batch in batches:
            part = batch.to_pandas()
            good = part["good"].to_numpy(bool)
            for t, node in enumerate(leaves(forest, rule_features(part))):
                found[0, t] += np.bincount(node[good], minlength=nodes)
                found[1, t] += np.bincount(node[~good], minlength=nodes)
        place = np.flatnonzero(found.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, *found.reshape(2, -1)[:, place])], ["place", "good", "bad"])

    # At most one row for each node of the forest.
    total = (labelled.select(*COUNTS, "good").mapInArrow(run, "place long, good long, bad long")
             .groupBy("place").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toPandas())
    out = np.zeros((2, trees * nodes))
    out[:, total["place"]] = total[["good", "bad"]].to_numpy().T
    return tuple(out.reshape(2, trees, nodes))


def fit(labelled: DataFrame) -> tuple[Forest, float] | None:
    """Grow a forest on labelled rows (doc_id, COUNTS, good) and find the path length that at
    least GOOD_KEPT of the good rows reach."""
    n_good, n_bad = labelled.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not n_good or not n_bad:
        return None
    # About as many rows as all trees together follow; each tree draws its own among them.
    share = F.when(F.col("good"), TREES * (TREE_ROWS - TREE_BAD_ROWS) / n_good).otherwise(TREES * TREE_BAD_ROWS / n_bad)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 30)) / 2 ** 30
    drawn = labelled.filter(chance < share).toPandas().sort_values(["doc_id", "good", *COUNTS])
    forest = grow(rule_features(drawn), drawn["good"].to_numpy(bool))
    good, bad = leaf_rows(forest, labelled)
    weight = good / n_good * (TREE_ROWS - TREE_BAD_ROWS) + bad / n_bad * TREE_BAD_ROWS
    forest = forest._replace(length=forest.length + _usual_length(weight))

    # Path lengths have a bound, so their steps do too.
    step = F.floor(path_length(forest) * STEPS).alias("step")
    steps = labelled.filter("good").select(step).groupBy("step").count().toPandas().sort_values("step")
    below = steps["count"].cumsum() - steps["count"]
    return forest, float(steps["step"][below <= (1 - GOOD_KEPT) * n_good].max() / STEPS)


def judge(docs: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Statistics of each document, `base_failed` for the plain rules, its
    `path_length` and `kept`. `path` is a new shared folder for the statistics."""
    spark = docs.sparkSession
    document_statistics(docs).write.parquet(f"{path}/all")
    counts = spark.read.parquet(f"{path}/all")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = counts.withColumn("base_failed", base_failed)
    good = labels.filter("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") == 1).alias("good"))
    counts.filter("not base_failed").drop("base_failed").join(good, "doc_id").write.parquet(f"{path}/labelled")
    model = fit(spark.read.parquet(f"{path}/labelled"))
    if model is None:
        return counts.withColumns({"path_length": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
    forest, least = model
    return (counts.withColumn("path_length", path_length(forest))
            .withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= least)))
