"""A star of order lines is built from its description alone. All rows are made up for the tests."""

import datetime

import pytest
from oracle_compare import compare, duckdb_connection

from starloom.oracle import ORACLE_SQL
from starloom.plans.build import build_from_raw
from starloom.plans.entrypoints import order_warehouse_job
from starloom.plans.reports import named_daily
from starloom.sources.parquet import RawTables
from starloom.spec import ORDERS

T = datetime.datetime(2001, 2, 3, 23, 59)
NAN = float("nan")
LINES = [(1, 10, 7, 2.0, 5.0, T), (1, 10, 7, 2.0, 5.0, T), (2, None, 7, None, NAN, T), (2, 11, None, 1.0, 1.5, None),
         (3, 99, 8, 4.0, 2.0, T), (3, 12, 66, 1.0, 1.0, T)]


@pytest.fixture(scope="module")
def warehouse(spark):
    from starloom.session import new_work_dir
    out = new_work_dir(spark, "orders")
    raw = RawTables({
        "lineitem": spark.createDataFrame(
            LINES, "l_orderkey long, l_partkey long, l_suppkey long, l_quantity double, l_extendedprice double, l_shipdate timestamp"),
        "part": spark.createDataFrame([(10, "b"), (11, None), (12, "a"), (13, "c")], "p_partkey long, p_brand string"),
        "supplier": spark.createDataFrame([(7, "seven"), (8, None), (9, "nine")], "s_suppkey long, s_name string")})
    counts = {r.table_name: r.row_count for r in build_from_raw(spark, raw, out, spec=ORDERS).collect()}
    return out, counts


def rows(spark, path, *columns):
    return sorted((tuple(r) for r in spark.read.parquet(path).select(*columns).collect()), key=str)


def test_every_described_table_is_written(warehouse):
    assert warehouse[1] == {"d_part": 5, "d_supplier": 4, "p_brand": 3, "f_order_lines": 6, "d_part_invalid": 1,
                            "d_supplier_invalid": 1, "a_order_lines_supplier_lvl": 4, "a_order_lines_part_lvl": 5}


def test_unknown_and_orphan_members_get_placeholders(spark, warehouse):
    out = warehouse[0]
    assert rows(spark, f"{out}/d_supplier", "s_suppkey", "s_name") == [(-1, "UNKNOWN"), (66, "UNKNOWN"), (7, "seven"), (8, "UNKNOWN")]
    assert rows(spark, f"{out}/d_supplier_invalid", "s_suppkey", "s_name") == [(9, "nine")]
    assert rows(spark, f"{out}/d_part_invalid", "p_partkey", "p_brand") == [(13, "c")]


def test_parts_and_lines_carry_the_brand_keys(spark, warehouse):
    out = warehouse[0]
    brands = dict(rows(spark, f"{out}/p_brand", "pb_brand_sk", "pb_brand"))
    parts = {p: brands[k] for p, k in rows(spark, f"{out}/d_part", "p_partkey", "p_brand_sk")}
    assert parts == {-1: "UNKNOWN", 10: "b", 11: "UNKNOWN", 12: "a", 99: "UNKNOWN"}
    lines = rows(spark, f"{out}/f_order_lines", "l_partkey", "l_part_brand_sk")
    assert len(lines) == len(LINES) and all(brands[k] == parts[p] for p, k in lines)


def test_supplier_days_by_hand(spark, warehouse):
    found = sorted(tuple(r) for r in named_daily(spark, warehouse[0], "supplier", "s_name", ORDERS).collect())
    day = datetime.date(2001, 2, 3)
    assert found == [(datetime.date(1990, 1, 1), -1, "UNKNOWN", 1, 1, 1, 1.0, 1.5, 1.0, 1.5),
                     (day, 7, "seven", 3, 2, 2, 4.0, 10.0, 4 / 3, 10 / 3),
                     (day, 8, "UNKNOWN", 1, 1, 1, 4.0, 2.0, 4.0, 2.0), (day, 66, "UNKNOWN", 1, 1, 1, 1.0, 1.0, 1.0, 1.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_supplier_days_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert compare(order_warehouse_job(spark, folder), duckdb_connection(folder), ORACLE_SQL["order_warehouse_build"]) == []
