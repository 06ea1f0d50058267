"""Learned judgements of texts, on made-up documents that the models haven't seen."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from corpora import SCHEMA, frame, odd_rows, words
from pyspark.sql import functions as F

from starloom.llm import language, quality_model, text_rules


def sentences(rng, n, letters="aeioulmnrst"):
    return ". ".join(" ".join(words(rng, rng.randint(4, 15), letters)).capitalize() for _ in range(n)) + "."


def junk(rng, text):
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in text.split())
    if kind == 1:
        return " ".join(w + rng.choice(["###", "$$$", "%%%"]) for w in text.split())
    return " | ".join(text.split())


def labelled(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text, good = sentences(rng, rng.randint(4, 12)), rng.random() < 0.8
        rows.append((i, text if good else junk(rng, text), None, int(good), ""))
    return rows


def test_quality_on_unseen_documents(spark):
    rows, new = labelled(600, 1), labelled(200, 2)
    labels = spark.createDataFrame([(i, q) for i, _, _, q, _ in rows] + [(1, None), (None, 1)], "doc_id long, quality int")
    weights = quality_model.train(frame(spark, rows), labels)
    scored = quality_model.score(frame(spark, new + odd_rows()), weights, "chance").collect()
    assert len(scored) == 211 and all(0 <= r.chance <= 1 for r in scored)
    right = [(r.chance >= quality_model.ACCEPTED) == (r.score == 1) for r in scored if r.doc_id < 900]
    assert np.mean(right) > 0.97
    empty = quality_model.train(frame(spark, rows), labels.limit(0))
    assert {r.chance for r in quality_model.score(frame(spark, new[:3]), empty, "chance").collect()} == {0.5}


def test_language_on_unseen_documents(spark, scratch):
    alphabets = {"aa": "abcdefgi", "bb": "efghijkl", "cc": "ijklmnop"}
    make = lambda seed, n: [(i, sentences(random.Random(seed + i), 2, alphabets[lang]), lang, 0, "")
                            for i, lang in enumerate(sorted(alphabets) * n)]
    model = language.train(frame(spark, make(0, 60)), f"{scratch}/a")
    found = language.identify(frame(spark, make(10_000, 20) + odd_rows()), model).collect()
    wanted = {i: lang for i, _, lang, _, _ in make(10_000, 20)}
    assert np.mean([r.lang_pred == wanted[r.doc_id] for r in found if r.doc_id < 900]) > 0.97
    odd = {r.doc_id: r for r in found if 901 <= r.doc_id <= 903}
    assert all(r.lang_pred == "und" and r.score == 0 for r in odd.values())
    nothing = language.train(spark.createDataFrame([], SCHEMA), f"{scratch}/b")
    assert {r.lang_pred for r in language.identify(frame(spark, make(0, 1)), nothing).collect()} == {"und"}


def plain_counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
    again = {j for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(again)


def test_rule_counts_equal_a_plain_reading():
    rng = random.Random(3)
    texts = [t for _, t, *_ in odd_rows()]
    texts += ["".join(rng.choices(["a", "b ", "é", "\n", " ", "#", "a b\n", "\xa0"], k=rng.randint(0, 300))) for _ in range(300)]
    counts = text_rules.count_statistics(pa.array(texts, pa.string()))
    got = list(zip(*(counts[c].tolist() for c in text_rules.COUNTS[:5])))
    assert got == [plain_counts(t) for t in texts]


def test_rules_keep_good_documents(spark, scratch):
    rows = labelled(800, 4)
    labels = spark.createDataFrame([(i, q) for i, _, _, q, _ in rows[:500]], "doc_id long, quality int")
    judged = text_rules.judge(frame(spark, rows + odd_rows()), labels, f"{scratch}/a").collect()
    assert len(judged) == 811
    quality = {i: q for i, _, _, q, _ in rows}
    good = [r.kept for r in judged if r.doc_id in quality and quality[r.doc_id] == 1]
    bad = [r.kept for r in judged if r.doc_id in quality and quality[r.doc_id] == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.5
    assert text_rules.judge(spark.createDataFrame([], SCHEMA), labels, f"{scratch}/b").count() == 0


def test_every_labelled_row_shapes_the_rules(spark, scratch):
    """Far more rows than the trees' splits follow: all count in the leaves and for the threshold."""
    n = 120_000
    shapes = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(90)) for i in range(len(text_rules.COUNTS))]
    rows = spark.range(n).select(F.col("id").alias("doc_id"), *[(100 + x).alias(c) for c, x in zip(text_rules.COUNTS, shapes)],
                                 (F.col("id") % 10 > 0).alias("good"))
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    forest, least = text_rules.fit(rows)
    good, bad = text_rules.leaf_rows(forest, rows)
    assert set(good.sum(1)) == {n * 0.9} and set(bad.sum(1)) == {n * 0.1}
    weight = good / (n * 0.9) * 248 + bad / (n * 0.1) * 8
    depth = forest.length - text_rules._usual_length(weight)
    assert np.allclose(depth, depth.round()) and depth.max() <= 8
    lengths = rows.filter("good").select(text_rules.path_length(forest).alias("x")).toPandas()["x"]
    assert 0.997 <= np.mean(lengths >= least) and np.mean(lengths >= least + 0.002) < 0.997
