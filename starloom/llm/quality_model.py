"""A quality classifier: logistic regression over hashed word n-grams.

A text's terms are its words and its runs of marks, lower-cased. Single terms and
pairs of neighbours are hashed to places of one weight vector. A pair's hash is
the difference of its terms' hashes, so every word that follows itself gives the
same feature. Weights are learned by following the regularised
leader, with a learning rate for each weight, from a bounded sample of labelled
rows, in which both labels weigh the same; a score is one sparse dot product.

Null and empty texts have no terms and get the score that the bias gives. If no
row is labelled, every score is 0.5. Repeated ids keep all their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .language import sample_rows
from .words import SPACE, SPACE_OR_MARK, cut_words, mixed, slices, span_hashes

SAMPLE_ROWS = 12_000     # labelled rows used at most
ACCEPTED = 0.3           # least score of an accepted text
BITS = 18                # the weight vector has 2**BITS places; the first is the bias
PASSES = 3               # times that the sample is learned from
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.01

_NOT_MARK = ~SPACE_OR_MARK | SPACE


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, place and value of each feature, sorted by owner; a text's values have length 1."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    words, marks = cut_words(texts, SPACE_OR_MARK), cut_words(texts, _NOT_MARK)
    start = np.concatenate([words.start, marks.start])
    order = np.argsort(start, kind="stable")
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(w.first)) for w in (words, marks)])[order]
    terms = np.concatenate([span_hashes(w.texts, w.start, w.end) for w in (words, marks)])[order]
    pairs = owner[1:] == owner[:-1]
    owner = np.concatenate([owner, owner[1:][pairs]]).astype(np.int64)
    hashes = np.concatenate([terms, mixed((terms[1:] - terms[:-1])[pairs] + np.uint64(1))])
    place = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    key, counts = np.unique(owner << BITS | place, return_counts=True)
    owner, place, value = key >> BITS, key & (1 << BITS) - 1, np.log1p(counts)
    norm = np.sqrt(np.bincount(owner, value ** 2, len(texts)))
    keep = place > 0
    return owner[keep], place[keep], (value / norm[owner])[keep]


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from rows as they come; memory holds a few vectors, whatever the sample."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for batch in batches:
        for part in slices(batch, "text"):
            owner, place, value = features(part.column("text"))
            bounds = np.searchsorted(owner, np.arange(part.num_rows + 1))
            for i, (good, weight) in enumerate(zip(part.column("quality").to_pylist(), part.column("weight").to_pylist())):
                at = np.append(place[bounds[i]:bounds[i + 1]], 0)
                x = np.append(value[bounds[i]:bounds[i + 1]], 1.0)
                rate = (BETA + np.sqrt(n[at])) / ALPHA + L2
                own = np.where(np.abs(z[at]) > L1, (np.sign(z[at]) * L1 - z[at]) / rate, 0)
                g = (1 / (1 + np.exp(-np.clip(own @ x, -30, 30))) - (good == 1)) * weight * x
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * own
                n[at] += g * g
    rate = (BETA + np.sqrt(n)) / ALPHA + L2
    w = np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / rate, 0)
    yield pa.RecordBatch.from_arrays([pa.array([w.astype(np.float32).tobytes()])], ["weights"])


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from `docs` (doc_id, text) with `labels` (doc_id, quality)."""
    known = labels.filter("quality is not null and doc_id is not null").select(F.col("doc_id"), F.col("quality").cast("int").alias("quality"))
    sample = sample_rows(known, SAMPLE_ROWS)
    n, good = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("quality"), F.lit(0))).first()
    weight = F.when(F.col("quality") == 1, n / 2 / max(good, 1)).otherwise(n / 2 / max(n - good, 1))
    # Ids and labels of SAMPLE_ROWS rows at most.
    sample = F.broadcast(sample.withColumn("weight", weight))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id")
    rows = rows.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
    ordered = (rows.repartition(1).sortWithinPartitions("pass", F.xxhash64("doc_id"), "quality", "text")
               .select("quality", "weight", "text"))
    found = ordered.mapInArrow(_train, "weights binary").collect()
    return np.frombuffer(found[0][0], np.float32).astype(float) if found else np.zeros(1 << BITS)


def score(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """The rows of `docs` (any columns, with `text`) and their score from 0 to 1 as `column`."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2**BITS numbers

    @F.pandas_udf("double")
    def quality(texts):
        w, out = shared.value, []
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        for part in slices(batch, "text"):
            owner, place, value = features(part.column("text"))
            out.append(np.bincount(owner, value * w[place], part.num_rows) + w[0])
        return type(texts)(1 / (1 + np.exp(-np.concatenate(out))) if out else [], dtype=float)

    return docs.withColumn(column, quality(F.col("text").cast("string")))
