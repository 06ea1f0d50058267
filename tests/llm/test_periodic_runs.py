"""Runs in texts, compared with a plain search of every period at every place."""

import hashlib
import random
import re

import numpy as np

from starloom.llm.periodic_runs import agreement, grammar, periodic_runs, run_digests, runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Texts made up for the test: random letters, repeated stretches, and odd ones."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a " * 5, "a " * 6, "a\tb  " * 4, "a b c " * 40 + "a b", "é é é é é é é",
             "x " * 3000 + "y " + "x " * 3000, "a b " * 7]
    for i in range(300):
        letters = "ab" if i % 3 else "abcdefgh"
        words = [rng.choice(letters) for _ in range(rng.randrange(60))]
        unit = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
        words[10:10] = unit * rng.randrange(9)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_agreement_equals_a_plain_comparison():
    rng = np.random.default_rng(3)
    for size, kinds in ((40, 1), (200, 2), (500, 3), (300, 50)):
        text = rng.integers(0, kinds, size)
        text[size // 2:] = text[:size - size // 2]
        symbols = np.concatenate([[kinds], text, [kinds + 1]])
        symbols = np.unique(symbols, return_inverse=True)[1]
        a = rng.integers(1, size, 400)
        b = a + rng.integers(1, size, 400)
        a, b = a[b <= size], b[b <= size]
        levels = grammar(symbols.astype(np.int64))
        right, left = agreement(levels, a, b, 1), agreement(levels, a, b, -1)
        for i in range(len(a)):
            n = 0
            while symbols[a[i] + n] == symbols[b[i] + n]:
                n += 1
            assert right[i] == n
            n = 0
            while symbols[a[i] - n - 1] == symbols[b[i] - n - 1]:
                n += 1
            assert left[i] == n


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as runs", "2 as _id")
    rows = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    digests = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        wanted = plain_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == wanted, text
        assert rows[i]["collapsed"] == plain_collapse(words, wanted)
        best = max(wanted, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        d = digests[i]
        assert d["n_runs"] == len(wanted)
        assert (d["start"], d["length"], d["period"]) == (best or (None,) * 3)
        assert d["exponent_milli"] == (best and 1000 * best[1] // best[2])
        assert d["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in wanted).encode()).hexdigest()


def test_equal_words_at_even_distances_in_two_texts():
    codes = np.arange(1, 121)
    codes[np.add.outer(np.arange(0, 120, 20), [0, 5, 10, 16]).ravel()] = 0
    assert len(runs(codes, np.arange(0, 121, 20))) == 0


def test_no_documents_and_repeated_ids(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a " * 9), (1, "a " * 9), (1, "a " * 9)], "doc_id long, text string")
    assert sorted(r["collapsed"] for r in periodic_runs(docs).collect()) == ["a"] * 3
