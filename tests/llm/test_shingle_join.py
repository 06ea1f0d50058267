"""Links by common shingles, compared with all pairs of sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import shingle_join
from starloom.llm.shingle_join import shingle_links, shingle_sets, signatures


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_links(rows):
    sets = [plain_set(text) for _, text in rows]
    label = {doc_id: doc_id for doc_id, _ in rows}
    changed = True
    links = [(rows[i][0], rows[j][0]) for i in range(len(rows)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return sorted((d, len(s), label[d]) for (d, _), s in zip(rows, sets))


def made_up_rows():
    """Texts made up for the test: families with a common stretch, edited copies, and odd ones."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", " \n", "One", "one", "one two", "one two three four", "ONE\ttwo  three four", "a b c d e", "a b c d e f", "É b", "é b"]
    template = [rng.choice(words) for _ in range(120)]
    for size in (4, 8, 9, 10, 12, 15, 30, 70, 300):
        for _ in range(6):
            text = [rng.choice(words) for _ in range(size)]
            rows.append(" ".join(text))
            for _ in range(3):
                at = rng.randrange(len(text))
                text[at:at + rng.randrange(2)] = [rng.choice(words)] * rng.randrange(3)
                rows.append(" ".join(text))
    for _ in range(60):  # texts that are mostly template, some of them near copies of each other
        rows.append(" ".join(template + [rng.choice(words) for _ in range(rng.choice([15, 20, 25, 30]))]))
    for text in rows[-9:]:
        rows.append(text + " end")
    rng.shuffle(rows)
    return list(enumerate(rows, 5))


@pytest.mark.parametrize("crowd", [2, 32])
def test_groups_equal_those_of_all_pairs(spark, scratch, monkeypatch, crowd):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as signature", "3 as words")
    found = sorted(tuple(r) for r in shingle_links(docs, scratch).collect())
    assert found == plain_links(rows)


def test_linked_sets_share_a_signature():
    rows = [text for _, text in made_up_rows()]
    owner, shingles = shingle_sets(pa.array(rows))
    held = [set() for _ in rows]
    for text, signature, _ in signatures(owner, shingles, len(rows)):
        for t, s in zip(text.tolist(), signature.tolist()):
            held[t].add(s)
    sets = [set(shingles[owner == i].tolist()) for i in range(len(rows))]
    pairs = 0
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] != sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                assert held[i] & held[j]
                pairs += 1
    assert pairs > 30


def test_odd_tables(spark, scratch):
    schema = "doc_id long, text string"
    assert shingle_links(spark.createDataFrame([], schema), f"{scratch}/none").count() == 0
    docs = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "z"), (4, None)], schema)
    found = [tuple(r) for r in shingle_links(docs, f"{scratch}/odd").collect()]
    assert sorted(found, key=str) == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (None, 1, None), (4, 0, 4)], key=str)
