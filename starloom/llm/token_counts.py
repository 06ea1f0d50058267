"""Token counts under a unigram vocabulary, without producing the tokens.

An automaton over the vocabulary lists every piece that ends at each character of
a word. Dynamic programming then carries only the best score and its number of
pieces. Among equal scores the longest last piece wins, and characters in a row
that no piece covers count as one token, as in the `tokenizers` library's
unigram model with its white-space mark before each word.

Null and empty texts have no tokens. Repeated ids keep all their rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordMemo, byte_set, cut_words, slices

MARK = "▁"
UNKNOWN_PENALTY = 10.0     # below the lowest score, for a character without a piece
_SPACE = byte_set((0x20, 0x20))


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a `sentencepiece` file with log shares that fall with their rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    plain.sort(key=lambda i: -model.get_score(i))
    return [(model.id_to_piece(i), -math.log(rank) - total) for rank, i in enumerate(plain, 1)]


class PieceCounter:
    """Counts the pieces of words under a vocabulary of (piece, score)."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        import ahocorasick

        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def count(self, word: str) -> int:
        """The number of pieces on the best path through a marked word."""
        best, counts, open_run = [0.0], [0], [False]
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, found in self.automaton.iter(word):  # at each end the longest piece comes first
            ends[end].append(found)
        for end, found in enumerate(ends, 1):
            top, n, run = -math.inf, 0, False
            for size, score in found:
                if (score := score + best[end - size]) > top:
                    top, n = score, counts[end - size] + 1
            if not found or found[-1][0] > 1:
                if (score := self.unknown + best[end - 1]) > top:
                    top, n, run = score, counts[end - 1] + (not open_run[end - 1]), True
            best.append(top), counts.append(n), open_run.append(run)
        return counts[-1]

    def table(self, words: list[str]) -> np.ndarray:
        return np.array([[self.count(MARK + word), 1] for word in words], float).reshape(-1, 2)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """doc_id and `n_tokens` for every whole text of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        memo, bare = WordMemo(counter.table), counter.count(MARK)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.replace_substring(pc.fill_null(part.column("text"), ""), MARK, " ")
                tokens, words = memo.sums(cut_words(texts, _SPACE)).astype(np.int64).T
                # Each space marks a piece, and so does the start of a text without one;
                # marks that no word follows stand alone.
                marks = pc.count_substring(texts, " ").to_numpy(zero_copy_only=False).astype(np.int64)
                starts = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.invert(pc.starts_with(texts, " ")))
                lone = marks + starts.to_numpy(zero_copy_only=False) - words
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(tokens + lone * bare)], ["doc_id", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long"))
