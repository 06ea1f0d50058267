"""Generated keys and hash sampling against brute-force Python versions."""

import hashlib
from starloom.functions.keys import assign_keys


def test_assign_keys_matches_brute_force(spark):
    values = ["b", "a", "UNKNOWN", "a", "Zürich", " a", "", "c" * 300] + [f"v{i}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    got = {r.v: r.k for r in assign_keys(df, "v", "k", buckets=16).collect()}
    known = sorted({v for v in values if v != "UNKNOWN"},
                   key=lambda v: (hashlib.md5(v.encode()).hexdigest(), v.encode()))
    expected = {v: i for i, v in enumerate(known)}
    expected["UNKNOWN"] = -1
    assert got == expected


def test_assign_keys_independent_of_partitioning_and_buckets(spark):
    df = spark.createDataFrame([(f"x{i % 97}",) for i in range(2000)], "v string")
    a = {r.v: r.k for r in assign_keys(df.repartition(3), "v", "k", buckets=4).collect()}
    b = {r.v: r.k for r in assign_keys(df.repartition(11), "v", "k", buckets=64).collect()}
    assert a == b and sorted(a.values()) == list(range(97))
