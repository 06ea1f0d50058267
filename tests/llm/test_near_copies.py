"""Near copies against the similarity of all pairs."""

import random
from itertools import combinations

from corpora import SCHEMA, frame, odd_rows, words

from starloom.llm.groups import components
from starloom.llm.near_copies import near_copy_classes


def edited(rng, text, n):
    out = list(text)
    for i in rng.sample(range(len(out)), n):
        out[i] = words(rng, 1)[0]
    return out


def test_classes_are_those_of_all_pairs(spark, scratch):
    rng = random.Random(1)
    texts = []
    for _ in range(25):
        base = words(rng, rng.randint(60, 200))
        texts += [base, *(edited(rng, base, rng.choice([0, 1, 1, 12])) for _ in range(rng.randint(0, 4)))]
    hub = words(rng, 150)  # a large group of copies, each edited on its own
    texts += [hub, *(edited(rng, hub, 2) for _ in range(120))]
    rng.shuffle(texts)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    close = set()
    for i, j in combinations(range(len(texts)), 2):
        alike = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        if alike > 0.82:
            group[max(root(i), root(j))] = min(root(i), root(j))
        elif alike > 0.75:
            close.add((i, j))  # weights may decide either way
    rows = [(i, " ".join(t).capitalize() + ".", None, 0, "") for i, t in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_copy_classes(frame(spark, rows), scratch).collect()}
    assert len(found) == len(texts)
    assert spark.read.parquet(f"{scratch}/ties").count() < 2 * len(texts)
    for i in range(len(texts)):
        assert found[i] == found[root(i)]
        if found[i] != root(i):
            assert any(found[a] == found[i] and found[b] == found[i] for a, b in close)


def test_near_copies_within_a_template_family(spark, scratch):
    rng = random.Random(4)
    template, texts = words(rng, 200), []
    for _ in range(500):  # each has 27 words of its own, and every other one a near copy
        own = words(rng, 27)
        texts.append(template[:90] + own + template[117:])
        if len(texts) % 3 == 1:
            texts.append(edited(rng, texts[-1], 3))
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    pairs = {(i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in combinations(range(len(texts)), 2)}
    pairs = {p: alike for p, alike in pairs.items() if alike > 0.78}
    assert len(pairs) > 200 and min(pairs.values()) > 0.82
    rows = [(i, " ".join(t), None, 0, "") for i, t in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_copy_classes(frame(spark, rows), scratch).collect()}
    assert found == {**{i: i for i in range(len(texts))}, **{j: i for i, j in pairs}}


def test_odd_rows_and_an_empty_table(spark, scratch):
    nameless = [(None, "a text without an id", None, 0, ""), (None, "one", None, 0, "")]
    rows = near_copy_classes(frame(spark, odd_rows() + nameless), f"{scratch}/a").collect()
    assert len(rows) == 13 and all(r.class_id == r.doc_id for r in rows if r.doc_id is not None)
    assert {r.class_id for r in rows if r.doc_id is None} == {None, 904}
    assert near_copy_classes(spark.createDataFrame([], SCHEMA), f"{scratch}/b").count() == 0


def test_components_of_a_chain_a_star_and_a_ring(spark, scratch):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), scratch).collect()))
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100), **dict.fromkeys((200, 201, 202), 200)}
