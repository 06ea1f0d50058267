"""Restated days, refreshed months and compared warehouses, on a small warehouse made up for the tests."""

import os
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starloom.operators import baskets
from starloom.operators.baskets import bought_together


def files(folder):
    return {os.path.relpath(os.path.join(at, f), folder) for at, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_items_bought_together_with_a_large_ticket(spark):
    tickets = {1: [5, 3, 3, 9], 2: [3, 5], 3: list(range(1, 700)), 4: [800], 5: [9, 3], None: [1, 2]}
    rows = [(t, i) for t, items in tickets.items() for i in items] + [(4, None)]
    held, shared, total = Counter(), defaultdict(Counter), 5
    for t, items in tickets.items():
        if t:
            held.update(set(items))
            for a, b in permutations(set(items), 2):
                shared[a][b] += 1
    wanted = {}
    for a, partners in shared.items():
        for rank, (b, n) in enumerate(sorted(partners.items(), key=lambda p: (-p[1], p[0]))[:10], 1):
            wanted[a, rank] = (b, n, pytest.approx(n / held[a]), pytest.approx(n / held[a] / (held[b] / total)))
    found = bought_together(spark.createDataFrame(rows, "t long, i_sk long"), "t", "i_sk", slice_items=100).collect()
    assert {(r.i_sk, r["rank"]): tuple(r)[2:] for r in found} == wanted


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(baskets, "TASK_PAIRS", 1000)
    lines = spark.range(2000).selectExpr("id div 100 as t", "id % 100 as i_sk")   # 20 tickets of 100 items
    plan = bought_together(lines, "t", "i_sk")._jdf.queryExecution().toString()
    assert "RepartitionByExpression [ticket" in plan and ", 200\n" in plan
