"""Edge cases of the warehouse semantics on small hand-made tables."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from fixture_tables import write_fixture
from starloom import jobs
from starloom.functions.fill import fill_defaults
from starloom.operators.quality import QualityError, enforce, key_check


def test_key_check_null_and_duplicates(spark):
    one_null = spark.createDataFrame([(None,), (1,), (2,)], "k bigint")
    two_null = spark.createDataFrame([(None,), (None,), (2,)], "k bigint")
    dup = spark.createDataFrame([(1,), (1,)], "k bigint")
    text = spark.createDataFrame([("a",), ("A",), ("a ",)], "k string")
    report = key_check({"a": one_null, "b": two_null, "c": dup, "d": text},
                       [("a", "k"), ("b", "k"), ("c", "k"), ("d", "k")])
    got = {r.table_name: (r.row_count, r.distinct_keys, r.passed) for r in report.collect()}
    assert got == {"a": (3, 3, True), "b": (3, 2, False), "c": (2, 1, False), "d": (3, 3, True)}
    with pytest.raises(QualityError):
        enforce(report, "raise")
    assert len(enforce(report, "warn")) == 4


def test_fill_defaults_types(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None, None, None, ""),
         (5, 1.5, float("nan"), True, datetime.datetime(2020, 1, 1), None, None, "x")],
        "k bigint, d double, f float, b boolean, t timestamp, s string, dt date, e string")
    rows = fill_defaults(df, keys=["k"]).collect()
    assert rows[0].k == -1 and rows[0].d == 0.0 and rows[0].f == 0.0
    assert rows[0].b is None and rows[0].t is None
    assert rows[0].s == "UNKNOWN" and rows[0].dt == datetime.date(1990, 1, 1)
    assert rows[0].e == ""
    assert rows[1].k == 5 and rows[1].f == 0.0 and not math.isnan(rows[1].f)


def test_duplicate_dimension_key_does_not_multiply_fact(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "dup"), items=[
        (10, "I10", "bolt", "Tools"), (10, "I10b", "bolt2", "Hardware"),
        (11, "I11", None, None)])
    assert jobs.fact_sales(spark, folder).count() == 6
    assert jobs.dim_item(spark, folder).where(F.col("i_item_sk") == 10).count() == 2
    check = {r.key_column: r.passed for r in jobs.key_check(spark, folder).collect()}
    assert check["i_item_sk"] is False


def test_top_n_tie_break_by_key(spark, tmp_path):
    sales = [(1, 10, 1, 100, t, 5) for t in range(1, 4)] + [(1, 12, 1, 100, 9, 15)]
    folder = write_fixture(spark, str(tmp_path / "tie"), sales=sales, items=[
        (10, "I10", "bolt", "Tools"), (12, "I12", "nut", "Tools")])
    rows = [tuple(r) for r in jobs.top_products(spark, folder).collect()]
    assert rows == [(10, "bolt", 15), (12, "nut", 15)]


def test_empty_fact(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "empty"), sales=[])
    assert jobs.fact_sales(spark, folder).count() == 0
    assert jobs.daily_store(spark, folder).count() == 0
    assert jobs.moving_averages(spark, folder).count() == 0
    assert jobs.unknown_products(spark, folder).count() == 0
    assert jobs.audit_item(spark, folder).count() == 3


def test_long_series_frames(spark, tmp_path):
    days = 120
    calendar = [(k, f"D{k}", datetime.date(2000, 1, 1) + datetime.timedelta(days=k - 1))
                for k in range(1, days + 1)]
    sales = [(k, 10, 1, 100, k, k) for k in range(1, days + 1)]
    folder = write_fixture(spark, str(tmp_path / "long"), sales=sales, calendar=calendar)
    rows = sorted(jobs.moving_averages(spark, folder).collect(), key=lambda r: r.ss_d_date)
    assert len(rows) == days
    q = [float(k) for k in range(1, days + 1)]
    for i, r in enumerate(rows):
        for col, n in (("7d_ma_quantity", 7), ("1m_ma_quantity", 30), ("1q_ma_quantity", 90)):
            frame = q[max(0, i - n): i + 1]
            assert r[col] == pytest.approx(sum(frame) / len(frame))


def test_dated_series_excludes_undated_lines(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "dated"))
    rows = jobs.moving_averages_dated(spark, folder).collect()
    assert {r.ss_store_sk for r in rows} == {-1, 100}
    assert min(r.ss_d_date for r in rows if r.ss_store_sk == -1) == datetime.date(2000, 1, 2)


def test_orphan_date_key(spark, tmp_path):
    sales = [(77, 10, 1, 100, 1, 2)]
    folder = write_fixture(spark, str(tmp_path / "orphan_date"), sales=sales)
    fact = jobs.fact_sales(spark, folder).collect()
    assert fact[0].ss_d_date == datetime.date(1990, 1, 1)
    dates = {r.d_date_sk: r.d_date for r in jobs.dim_date(spark, folder).collect()}
    assert dates == {77: datetime.date(1990, 1, 1)}


def test_unknown_member_without_sales(spark):
    from starloom.operators.reports import unknown_total, unknown_total_left
    dim = spark.createDataFrame([(5, "UNKNOWN"), (6, "x")], "k bigint, name string")
    totals = spark.createDataFrame([(6, 3)], "k bigint, sum_sold bigint")
    assert unknown_total(totals, dim, "k", "k", ["name"]).count() == 0
    left = unknown_total_left(totals, dim, "k", "k", ["name"], "products").collect()
    assert [tuple(r) for r in left] == [("products", None)]


def test_case_and_space_variants_are_distinct_values(spark, tmp_path):
    items = [(10, "I10", "bolt", "Tools"), (11, "I11", "nut", "tools"),
             (12, "I12", "pin", " Tools"), (13, "I13", "cap", "")]
    sales = [(1, k, 1, 100, k, 1) for k in (10, 11, 12, 13)]
    folder = write_fixture(spark, str(tmp_path / "variants"), sales=sales, items=items)
    cats = {r.ic_category: r.ic_category_sk for r in jobs.dim_category(spark, folder).collect()}
    assert set(cats) == {"Tools", "tools", " Tools", ""}
    assert len(set(cats.values())) == 4 and min(cats.values()) >= 0
