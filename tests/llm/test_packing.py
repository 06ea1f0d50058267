"""Packing: every piece has one place, sequences have no gaps and are few."""

import collections
import os
import random

from corpora import SCHEMA, frame, odd_rows, words

from starloom.llm.packing import pack, packed_documents


def check(rows, size):
    held = collections.defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(held)


def test_as_few_sequences_as_the_lengths_allow(spark, scratch):
    rng = random.Random(4)
    lengths = [min(100, int(rng.paretovariate(0.6) * 3)) for _ in range(1500)] + [37] * 700  # a third alike
    rows = pack(spark.createDataFrame([(n,) for n in lengths], "length long"), scratch, 100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert check(rows, 100) <= 1.02 * sum(lengths) / 100 + 1


def test_documents_keep_all_tokens(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(6)
    docs = [(i, " ".join(words(rng, rng.choice([3, 40, 900]))), None, 0, "") for i in range(40)]
    rows = packed_documents(frame(spark, docs + odd_rows()), f"{scratch}/a", path, 512).collect()
    check(rows, 512)
    pieces = collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    assert len(pieces) == 40 + 9
    for i in [*range(40), 907]:
        at = 0
        for n, (piece, start, length) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (n, at)
            at += length
        assert all(length == 512 for _, _, length in sorted(pieces[i])[:-1])
    assert packed_documents(spark.createDataFrame([], SCHEMA), f"{scratch}/b", path).count() == 0
