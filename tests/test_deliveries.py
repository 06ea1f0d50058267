"""Later deliveries: completed dimensions, counts kept without old lines, and other column types.
All rows are made up for the tests."""

import datetime

import pytest
from test_changes import files

from starloom.operators.profile import column_profile
from starloom.plans.period_counts import COUNTED, add_lines, period_counts
from starloom.spec import RETAIL


def test_profile_counts_nulls_defaults_and_ranges(spark):
    table = spark.createDataFrame(
        [(-1, 10, "UNKNOWN", datetime.date(1990, 1, 1)), (-1, 9, "b", None), (3, None, "B", datetime.date(2001, 2, 3)), (3, 0, "", None)],
        "k long, n int, t string, d date").selectExpr("*", "cast(n / 4 as decimal(7,2)) m", "cast(null as string) nothing")
    found = {r.column_name: tuple(r)[2:] for r in column_profile({"a": table, "b": table.limit(0)}, ["k"]).collect() if r.table_name == "a"}
    assert found == {"k": (4, 0, 2, 2, "-1", "3"), "n": (4, 1, 3, 1, "0", "10"), "t": (4, 0, 4, 1, "", "b"),
                     "d": (4, 2, 2, 1, "1990-01-01", "2001-02-03"), "m": (4, 1, 3, 1, "0.00", "2.50"), "nothing": (4, 4, 0, 0, None, None)}
    empty = [tuple(r)[2:] for r in column_profile({"b": table.limit(0)}).collect()]
    assert empty == [(0, 0, 0, 0, None, None)] * 6


def test_period_counts_equal_those_of_all_lines(spark, scratch):
    day = datetime.date
    lines = [("5", day(2000, 3, 31), 1, 1, 7), ("5", day(2000, 3, 31), 1, 1, 7), ("5", day(2000, 4, 1), 1, 2, 7), ("5", day(2000, 4, 30), 1, 3, 8),
             ("6", day(2000, 4, 1), 1, 2, 7), ("-1", day(1990, 1, 1), -1, 9, 7), ("6", day(2001, 1, 1), 2, 2, 8), ("5", day(2000, 1, 9), 4, 5, 8)]
    start = {"day": lambda d: d, "month": lambda d: d.replace(day=1), "quarter": lambda d: day(d.year, (d.month - 1) // 3 * 3 + 1, 1),
             "year": lambda d: day(d.year, 1, 1)}
    groups = {}
    for store, d, *values in lines:
        for s in (store, "all"):
            for p, first in start.items():
                groups.setdefault((s, p, first(d)), []).append(values)
    wanted = {k: (len(v), *[len(set(column)) for column in zip(*v)]) for k, v in groups.items()}
    columns = f"{RETAIL.ma_entity} string, {RETAIL.date_col} date, " + ", ".join(f"{c} long" for c in COUNTED.values())
    make = lambda rows: spark.createDataFrame(rows, columns)
    for load, rows in (("1", lines[::3]), ("none", []), ("02", lines[1::3]), ("x y", lines[2::3]), ("02", lines[1::3])):
        add_lines(scratch, make(rows), load)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in period_counts(spark, scratch).collect()} == wanted
    add_lines(f"{scratch}/empty", make([]), "first")
    assert period_counts(spark, f"{scratch}/empty").collect() == []
