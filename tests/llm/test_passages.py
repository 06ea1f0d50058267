"""Shared passages: planted ones are found and cut, other text stays."""

import random

import numpy as np
from corpora import SCHEMA, frame, odd_rows, words

from starloom.llm.passages import align, best_chains, shared_passages, without_passages


def test_planted_passages(spark, scratch):
    rng = random.Random(2)
    passage = words(rng, 70)
    changed = list(passage)
    changed[20], changed[45] = "other", "words"
    docs = {i: words(rng, 150) for i in range(12)}
    for i in range(6):  # word for word
        docs[i][40:40] = passage
    docs[7][0:0] = changed  # with changed words, at the start
    docs[8] += passage[:30]  # too short
    rows = [(i, " ".join(d), None, 0, "") for i, d in docs.items()]
    frame_ = frame(spark, rows + odd_rows())
    found = shared_passages(frame_, scratch)
    spans = {r.doc_id: (r.start, r.end, r.first_id) for r in found.collect()}
    assert spans == {**dict.fromkeys(range(1, 6), (40, 110, 0)), 7: (0, 70, 0)}
    left = {r.doc_id: r.text for r in without_passages(frame_, found).collect() if r.doc_id < 900}
    wanted = {i: " ".join(d) for i, d in docs.items()}
    for i in range(1, 6):
        wanted[i] = " ".join(docs[i][:40] + docs[i][110:])
    wanted[7] = " ".join(docs[7][70:])
    assert left == wanted
    assert without_passages(frame_, found).columns == frame_.columns
    assert without_passages(frame_, found).count() == 23


def test_empty_table(spark, scratch):
    assert shared_passages(spark.createDataFrame([], SCHEMA), scratch).count() == 0


def test_best_chain_beats_every_other():
    rng = np.random.default_rng(3)
    for _ in range(100):
        n = int(rng.integers(2, 9))
        a, b = np.sort(rng.integers(0, 40, n)), rng.integers(0, 40, n)

        def worth(chain):
            gaps = sum((a[j] - a[i] + b[j] - b[i]) * 0.2 for i, j in zip(chain, chain[1:]))
            return 8 * len(chain) - gaps

        rising = [[i for i in range(n) if k >> i & 1] for k in range(1, 2**n)]
        rising = [c for c in rising if all(a[i] < a[j] and b[i] < b[j] for i, j in zip(c, c[1:]))]
        assert np.isclose(max(worth(list(c)) for c in best_chains(a, b)), max(map(worth, rising)))


def test_alignment_counts_words_that_agree():
    a = np.arange(60, dtype=np.uint64)
    b = np.concatenate([a[:30], a[32:]])  # two words left out
    start, end, first, last, agree = align(a, b, np.array([10, 40]), np.array([10, 38]))
    assert (start, end, first, last, agree) == (0, 60, 0, 58, 58)


def test_alignment_goes_on_past_words_put_in_or_left_out_near_the_ends():
    a = np.arange(60, dtype=np.uint64)
    b = np.concatenate([a[:12], [np.uint64(99)], a[12:46], a[48:]])  # one word more, then two less
    assert align(a, b, np.array([20, 30]), np.array([21, 31])) == (0, 60, 0, 59, 58)
    assert align(b, a, np.array([21, 31]), np.array([20, 30])) == (0, 59, 0, 60, 58)
