"""Finding benchmark items in documents, also with some characters changed.

An item may be found with up to one edit in EDIT_SHARE characters. It is split
into one piece more than that budget, so whatever the edits, one piece survives
whole. One automaton finds all pieces of all items while it reads a document
once; each hit is verified by the bit-parallel edit distance between the item
and the text around it.

Texts are compared as lower-case words joined by single spaces, so marks, case
and white space don't hide an item. Items under MIN_LENGTH characters must stand
in a text as they are, between word bounds. Items without words and null ones are in
no text, and null and empty texts hold no item. Repeated ids keep all their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

EDIT_SHARE = 16             # an item of n characters may have n // 16 edits
MIN_LENGTH = 32
BLOCK_CHARS = 4_000_000     # of items searched for in one pass; more items take more passes

LEAK = "doc_id long, item_id long, distance int, place long"


def plain_words(texts: pa.Array) -> pa.Array:
    """Lower-case words with one space before, between and after them."""
    return pc.replace_substring_regex(pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " "), r"[^\p{L}\p{N}\p{M}]+", " ")


class Item(NamedTuple):
    item_id: int
    text: str
    edits: int
    letters: dict[str, int]


def make_item(item_id: int, text: str) -> Item:
    """An item of plain words; a short one has a space at both ends."""
    letters: dict[str, int] = {}
    for i, letter in enumerate(text):
        letters[letter] = letters.get(letter, 0) | 1 << i
    return Item(item_id, text, 0 if text[0] == " " else len(text) // EDIT_SHARE, letters)


def pieces(item: Item) -> Iterator[tuple[int, str]]:
    """Split an item into one piece more than it may have edits."""
    n = item.edits + 1
    bounds = [i * len(item.text) // n for i in range(n + 1)]
    for low, high in zip(bounds, bounds[1:]):
        yield low, item.text[low:high]


def least_distance(item: Item, text: str) -> tuple[int, int]:
    """The least edit distance of the item to any part of `text`, and where that part
    ends. A column of the distance matrix is kept as bits: where it rises, where it falls."""
    size = len(item.text)
    whole, top = (1 << size) - 1, 1 << size - 1
    rises, falls, distance = whole, 0, size
    best, end = size, 0
    for i, letter in enumerate(text):
        same = item.letters.get(letter, 0)
        diagonal = ((same & rises) + rises ^ rises) | same | falls
        right_rises = falls | ~(diagonal | rises) & whole
        right_falls = rises & diagonal
        if right_rises & top:
            distance += 1
        elif right_falls & top:
            distance -= 1
            if distance < best:
                best, end = distance, i + 1
        right_rises = right_rises << 1 & whole
        right_falls = right_falls << 1 & whole
        rises = right_falls | ~(diagonal | right_rises) & whole
        falls = right_rises & diagonal
    return best, end


class Finder:
    """An automaton over the pieces of some items."""

    def __init__(self, rows: list[tuple[int, str]]) -> None:
        import ahocorasick

        # A short item has the spaces around it as its word bounds.
        self.items = [make_item(item_id, text if len(text) >= MIN_LENGTH else f" {text} ") for item_id, text in rows]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(self.items):
            for at, piece in pieces(item):
                places.setdefault(piece, []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def leaks(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Item, distance and place of each item that `text` holds."""
        found: set[int] = set()
        seen: set[tuple[int, int]] = set()
        for end, (size, where) in self.automaton.iter(text):
            for number, at in where:
                if number in found:
                    continue
                item = self.items[number]
                start = end + 1 - size - at
                # Hits of several pieces in one place need one look.
                if (number, start) in seen:
                    continue
                seen.add((number, start))
                low = max(0, start - item.edits)
                distance, stop = least_distance(item, text[low:start + len(item.text) + item.edits])
                if distance <= item.edits:
                    found.add(number)
                    yield item.item_id, distance, low + stop


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 1) -> DataFrame:
    """A row for each document of `docs` (doc_id, text) and item of `benchmark` (item_id,
    text) that it holds: the edit `distance` and the `place` in the plain text where the
    first such passage ends. Items with fewer than `least` plain characters are left out."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    out = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        texts = plain_words(pa.array([r["text"] for r in rows], pa.string())).to_pylist()
        texts = sorted({(r["item_id"], t.strip()) for r, t in zip(rows, texts) if len(t.strip()) >= least}, key=str)
        found = _search(docs, texts)
        out = found if out is None else out.unionByName(found)
    return out


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)  # about BLOCK_CHARS characters

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(shared.value) if shared.value else None
        for batch in batches:
            for part in slices(batch, "text") if finder else ():
                rows = [(doc_id, *leak) for doc_id, text in zip(part.column("doc_id").to_pylist(), plain_words(part.column("text")).to_pylist())
                        for leak in finder.leaks(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                        ["doc_id", "item_id", "distance", "place"])

    return docs.mapInArrow(run, LEAK)
