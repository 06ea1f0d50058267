"""Results on the hand-checkable fixture, worked out by hand."""

import datetime

import pytest

from fixture_tables import write_fixture
from starloom import jobs


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("edge")))


def keys(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_conformed_keys(spark, edge):
    assert keys(jobs.dim_customer(spark, edge), "c_customer_sk") == [-1, 1, 2, 9]
    assert keys(jobs.dim_item(spark, edge), "i_item_sk") == [10, 11, 99]
    assert keys(jobs.dim_store(spark, edge), "s_store_sk") == [-1, 100]
    assert keys(jobs.dim_date(spark, edge), "d_date_sk") == [-1, 1, 2, 3, 4]


def test_placeholders_are_filled(spark, edge):
    rows = {r.d_date_sk: r for r in jobs.dim_date(spark, edge).collect()}
    assert rows[-1].d_date == datetime.date(1990, 1, 1)
    assert rows[-1].d_year == 0 and rows[-1].d_day_name == "UNKNOWN"
    cust = {r.c_customer_sk: r for r in jobs.dim_customer(spark, edge).collect()}
    assert cust[9].c_first_name == "UNKNOWN" and cust[2].c_last_name == "UNKNOWN"
    assert "c_current_cdemo_sk" not in jobs.dim_customer(spark, edge).columns


def test_unreferenced_rows(spark, edge):
    assert keys(jobs.audit_customer(spark, edge), "c_customer_sk") == [3]
    assert keys(jobs.audit_item(spark, edge), "i_item_sk") == [12]
    assert keys(jobs.audit_store(spark, edge), "s_store_sk") == [101]
    assert keys(jobs.audit_date(spark, edge), "d_date_sk") == [5]


def test_item_category(spark, edge):
    rows = {r.ic_category: r.ic_category_sk for r in jobs.dim_category(spark, edge).collect()}
    assert set(rows) == {"Tools", "UNKNOWN"}
    assert rows["UNKNOWN"] == -1 and rows["Tools"] >= 0
    items = {r.i_item_sk: r.i_category_sk for r in jobs.dim_item(spark, edge).collect()}
    assert items == {10: rows["Tools"], 11: -1, 99: -1}


def test_fact_keeps_lines_and_dates(spark, edge):
    fact = jobs.fact_sales(spark, edge).collect()
    assert len(fact) == 6
    by_ticket = {r.ss_ticket_number: r for r in fact}
    assert by_ticket[4].ss_d_date == datetime.date(1990, 1, 1)
    assert by_ticket[4].ss_sold_date_sk == -1 and by_ticket[4].ss_store_sk == -1
    assert by_ticket[3].ss_item_category_sk == -1
    assert by_ticket[3].ss_customer_sk == -1


def test_daily_store(spark, edge):
    got = {(r.ss_store_sk, r.ss_d_date): (r.count_ss_item_sk, r.sum_ss_quantity,
                                           r.avg_ss_quantity)
           for r in jobs.daily_store(spark, edge).collect()}
    d = datetime.date
    assert got == {
        (100, d(2000, 1, 1)): (2, 4, 2.0), (100, d(2000, 1, 3)): (1, 6, 6.0),
        (100, d(2000, 1, 4)): (1, 1, 1.0), (-1, d(1990, 1, 1)): (1, 5, 5.0),
        (-1, d(2000, 1, 2)): (1, 3, 3.0)}


def test_moving_averages(spark, edge):
    rows = sorted(jobs.moving_averages(spark, edge).collect(),
                  key=lambda r: (r.ss_store_sk, r.ss_d_date))
    store100 = [r for r in rows if r.ss_store_sk == 100]
    assert [r.ss_d_date.day for r in store100] == [1, 2, 3, 4]
    for col in ("7d_ma_quantity", "1m_ma_quantity", "1q_ma_quantity"):
        assert [r[col] for r in store100] == pytest.approx([2.0, 1.0, 8 / 3, 2.25])
    unknown = [r for r in rows if r.ss_store_sk == -1]
    assert [r.ss_d_date for r in unknown] == [datetime.date(2000, 1, 1),
                                              datetime.date(2000, 1, 2)]
    assert [r["7d_ma_quantity"] for r in unknown] == pytest.approx([0.0, 1.5])


def test_reports(spark, edge):
    assert [tuple(r) for r in jobs.top_products(spark, edge).collect()] == [(10, "bolt", 18)]
    assert [tuple(r) for r in jobs.unknown_products(spark, edge).collect()] == [("UNKNOWN", 1)]
    assert [tuple(r) for r in jobs.top_stores(spark, edge).collect()] == [(100, "North", 11)]
    assert [tuple(r) for r in jobs.unknown_stores(spark, edge).collect()] == [("UNKNOWN", 8)]
    assert [tuple(r) for r in jobs.top_customers(spark, edge).collect()] == [(1, "Ann", "Lee", 7)]
    assert [tuple(r) for r in jobs.unknown_customers(spark, edge).collect()] == [
        ("UNKNOWN", "UNKNOWN", 6)]


def test_orphan_keys(spark, edge):
    got = {(r.dimension, r.orphan_key): r.line_count
           for r in jobs.fact_orphan_keys(spark, edge).collect()}
    assert got == {("customer", 9): 1, ("item", 99): 1}


def test_key_check_passes(spark, edge):
    assert all(r.passed for r in jobs.key_check(spark, edge).collect())


def test_keys_of_dimensions_are_counted_apart(spark, edge):
    """No task holds the keys of all dimensions at once."""
    plan = jobs.fact_orphan_keys(spark, edge)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and plan.count("LeftAnti") == 4
