"""Distinct counts of the daily aggregates."""

from starloom.operators.aggregate import daily_aggregate


def test_only_counts_above_two_are_joined(spark):
    values = {1: [None, None], 2: [7, 7, None], 3: [7, 8, 8, None], 4: [7, 8, 9, 8], None: [7]}
    rows = [("2000-01-01", e, v, 1) for e, found in values.items() for v in found]
    lines = spark.createDataFrame(rows, "day string, entity long, v long, n long")
    daily = daily_aggregate(lines, "day", "entity", "n", ["v"], ["n"])
    assert {(r.entity, r.count_n, r.cnt_dist_v) for r in daily.collect()} == {(1, 2, 0), (2, 3, 1), (3, 4, 2), (4, 4, 3)}
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" in plan and "> 2)" in plan
