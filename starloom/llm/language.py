"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training counts by its log frequency in each language. An unseen
word is read from left to right by the longest n-grams that training has seen,
from four characters down to one. A document takes the language with the highest
sum over its words.

Words are runs of letters, lower-cased; a text without letters (or a null one) is
`und` with score 0. Training takes whole texts of a bounded sample of labelled
rows; without any, every text is `und`. Repeated ids keep all their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACE_OR_MARK, WordMemo, byte_set, cut_words, slices

SAMPLE_ROWS = 10_000      # labelled documents used at most
KNOWN_WORDS = 100_000     # the most frequent words of the sample are the known ones
KNOWN_GRAMS = 100_000     # the same for n-grams
LONGEST_GRAM = 4
UNKNOWN = "und"

_BREAKS = SPACE_OR_MARK | byte_set((0x00, 0x1F), (0x30, 0x39), (0x7F, 0x7F))


def sample_rows(docs: DataFrame, rows: int) -> DataFrame:
    """About `rows` documents, at most, chosen by a hash of doc_id."""
    key = F.xxhash64("doc_id")
    # Only ids are sorted here; texts stay where they are.
    last = docs.select(key.alias("key")).orderBy("key").limit(rows).agg(F.max("key")).first()[0]
    return docs.filter(key <= F.lit(last)) if last is not None else docs.limit(0)


# The row of each key, and the rows.
Table = tuple[dict[str, int], np.ndarray]


class Model:
    """Log frequencies by language, each less its mean over the languages."""

    def __init__(self, languages: list[str], words: Table, grams: Table) -> None:
        self.languages, (self.words, self.word_rows), (self.grams, self.gram_rows) = languages, words, grams

    def word(self, word: str) -> np.ndarray:
        if (found := self.words.get(word)) is not None:
            return self.word_rows[found]
        total, text, i = np.zeros(len(self.languages)), f"^{word}$", 0
        while i < len(text):
            for size in range(min(LONGEST_GRAM, len(text) - i), 0, -1):
                if (found := self.grams.get(text[i:i + size])) is not None:
                    total += self.gram_rows[found]
                    break
            i += size
        return total

    def table(self, words: list[str]) -> np.ndarray:
        """Values of words, and whether each has a letter."""
        out = np.zeros((len(words), len(self.languages) + 1))
        for i, word in enumerate(words):
            if any(map(str.isalpha, word)):
                out[i, :-1], out[i, -1] = self.word(word), 1
        return out


def _log_shares(counts: DataFrame, key: str, languages: list[str], most: int) -> Table:
    """The `most` frequent keys with their centred log share of each language."""
    wide = counts.groupBy(key).pivot("lang", languages).agg(F.sum("n")).fillna(0)
    wide = wide.orderBy(F.desc(sum(F.col(f"`{c}`") for c in languages)), key).limit(most).toPandas()
    table = wide[languages].to_numpy(float) + 0.5
    logs = np.log(table / table.sum(0))
    return {k: i for i, k in enumerate(wide[key])}, (logs - logs.mean(1, keepdims=True)).astype(np.float32)


def train(docs: DataFrame, path: str) -> Model:
    """Learn from `docs` (doc_id, text, lang). `path` is a new shared folder for word counts."""
    known = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    words = (sample_rows(known, SAMPLE_ROWS)
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word")).filter("word != ''")
             .groupBy("word", "lang").agg(F.count(F.lit(1)).alias("n")))
    words.write.parquet(path)
    words = docs.sparkSession.read.parquet(path)
    languages = [r[0] for r in words.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return Model([], ({}, np.zeros((0, 0))), ({}, np.zeros((0, 0))))
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = words.select("lang", "n", marked.alias("word"), F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("size"))
    grams = (grams.filter(F.length("word") >= F.col("size"))
             .select("lang", "n", "word", "size", F.explode(F.expr("sequence(1, length(word) - size + 1)")).alias("at"))
             .select("lang", "n", F.expr("substring(word, at, size)").alias("gram")))
    return Model(languages, _log_shares(words, "word", languages, KNOWN_WORDS), _log_shares(grams, "gram", languages, KNOWN_GRAMS))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, `lang_pred` and `score` (the share of the chosen language) for each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by KNOWN_WORDS and KNOWN_GRAMS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        memo = WordMemo(model.table)
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text"):
                words = cut_words(pc.utf8_lower(pc.fill_null(part.column("text"), "")), _BREAKS)
                totals = memo.sums(words)
                logs, letters = totals[:, :-1], totals[:, -1] > 0
                if model.languages:
                    best = logs.argmax(1)
                    share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
                else:
                    best, share, letters = np.zeros(len(logs), int), np.zeros(len(logs)), letters & False
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[np.where(letters, best, -1)], pa.string()), pa.array(np.where(letters, share, 0.0))],
                    ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))
