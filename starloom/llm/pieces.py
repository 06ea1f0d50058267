"""Token ids of whole texts, through a memo of their pieces.

A byte-pair tokenizer never merges across the start of a white-space run, so a
text's ids are the ids of its pieces (a word with the white space before it)
put end to end. Natural text repeats its words, so each task encodes a piece
once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from .words import cut_words, span_hashes

# Latin words after at most one space or newline, then punctuation.
_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:;=-@\[-^`{-~]*)")

Encode = Callable[[list[str]], Sequence[Sequence[int]]]


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others, in order, as the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(256 + i) for i, b in enumerate(rest)}


def word_encoder(tokenizer, spaced: bool) -> tuple[Encode, Encode]:
    """Two functions from texts to ids. The first is for pieces: it sends Latin
    words straight to the tokenizer's merge model; the second is for any text."""
    letters, merge = _byte_letters(), tokenizer.model.tokenize
    leads = {"": "", " ": letters[ord(" ")], "\n": ""} if spaced else dict.fromkeys(("", " ", "\n"), "")
    marks: dict[str, list[int]] = {"": []}

    def full(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    newline = full(["\n"])[0]

    def encode(pieces: list[str]) -> list[list[int]]:
        out: list = []
        rest: list[int] = []
        for piece in pieces:
            if not (m := _WORD.fullmatch(piece)):
                rest.append(len(out))
                out.append(piece)
                continue
            lead, word, tail = m.groups()
            if not spaced:
                word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(letters)
            ids = [t.id for t in merge(leads[lead] + word)]
            if tail:
                if tail not in marks:
                    marks[tail] = full([tail])[0]
                ids += marks[tail]
            out.append(newline + ids if lead == "\n" else ids)
        for i, ids in zip(rest, full([out[i] for i in rest])):
            out[i] = ids
        return out

    return encode, full


class PieceMemo:
    """Values of pieces, each worked out once until `limit` pieces are held; then
    the memo starts afresh, so its memory stays bounded.

    `encode` gives the values of pieces, `whole` those of a text whose pieces
    can't be told apart at ASCII white space, because one ends in another kind
    of white space. `spaced`: the white space before a word belongs to it.
    """

    def __init__(self, encode: Encode, whole: Encode, spaced: bool, limit: int = 600_000) -> None:
        self.encode, self.whole, self.spaced, self.limit = encode, whole, spaced, limit
        self._reset()

    def _reset(self) -> None:
        self.keys = pd.Index([], dtype=np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.odd = np.zeros(0, bool)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self.encode(pieces)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        self.keys = pd.Index(np.concatenate([self.keys.to_numpy(), keys]))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.odd = np.concatenate([self.odd, np.fromiter((p[-1].isspace() for p in pieces), bool, len(pieces))])
        self.ids = np.concatenate([self.ids, ids])

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Start and end of each piece, and the number of those of the texts before."""
        w = cut_words(texts)
        if not self.spaced:
            return w.texts, w.start, w.end, w.first
        # A piece starts where the one before ends; white space at a text's end is one more.
        last = np.where(np.diff(w.first) > 0, w.end[w.first[1:] - 1] if len(w.end) else 0, w.bounds[:-1])
        end = np.sort(np.concatenate([w.end, w.bounds[1:][last < w.bounds[1:]]]))
        first = np.searchsorted(end, w.bounds, "right")
        start = np.concatenate([[0], end[:-1]]) if len(end) else end
        return w.texts, start, end, first

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of values of each text, and all values end to end."""
        if len(self.keys) > self.limit:
            self._reset()
        data, start, end, first = self._pieces(texts)
        codes, keys = pd.factorize(span_hashes(data, start, end))
        slots = self.keys.get_indexer(keys)
        new = np.flatnonzero(slots < 0)
        if len(new):
            at = np.empty(len(keys), np.int64)
            at[codes] = np.arange(len(codes))
            at = at[new]
            raw = data.tobytes()
            slots[new] = len(self.keys) + np.arange(len(new))
            self._learn(keys[new], [raw[s:e].decode() for s, e in zip(start[at].tolist(), end[at].tolist())])
        slots = slots[codes]
        sizes = self.sizes[slots]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        # Position i of the output lies in piece p at ids[starts[p] + i - upto[p]].
        ids = self.ids[np.repeat(self.starts[slots] - upto[:-1], sizes) + np.arange(upto[-1])]
        counts = np.diff(upto[first])
        if self.spaced and (odd := self.odd[slots]).any():
            return self._redone(texts, counts, ids, np.unique(np.searchsorted(first, np.flatnonzero(odd), "right") - 1))
        return counts, ids

    def _redone(self, texts: pa.Array, counts: np.ndarray, ids: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for t in which.tolist():
            parts[t] = np.array(self.whole([texts[t].as_py()])[0], np.uint32)
        return np.fromiter(map(len, parts), np.int64, len(parts)), np.concatenate(parts)


_MEMOS: dict[tuple[str, bool], PieceMemo] = {}


def tokenizer_memo(path: str, spaced: bool) -> PieceMemo:
    """The memo of a tokenizer file in this Python process, kept between tasks.

    `spaced` is true for byte-level files that keep white space and case, false
    for those that drop white space and lower-case the text.
    """
    if (path, spaced) not in _MEMOS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        _MEMOS[path, spaced] = PieceMemo(*word_encoder(Tokenizer.from_file(path), spaced), spaced)
    return _MEMOS[path, spaced]
