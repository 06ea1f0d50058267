"""The warehouse build and the entry points that write, as round trips."""

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.build import build_warehouse
from starloom.plans.invariants import validate_warehouse
from starloom.plans.reports import business_reports
from starloom.plans.sample import sample_dataset
from starloom.sources.catalog import declare_tables, describe_tables
from starloom.sources.parquet import SchemaMismatch, read_raw
from starloom.sources.sinks import UnsafeTarget, write_table
from starloom.spec import RETAIL

JOB_OF_TABLE = {
    "d_customer": "dim_customer", "d_date_dim": "dim_date", "d_item": "dim_item",
    "d_store": "dim_store", "d_item_category": "dim_category", "d_store_city": "dim_city",
    "d_store_country": "dim_country", "f_store_sales": "fact_sales",
    "d_customer_invalid": "audit_customer", "d_date_dim_invalid": "audit_date",
    "d_item_invalid": "audit_item", "d_store_invalid": "audit_store",
    "a_store_sales_store_lvl": "daily_store", "a_store_sales_customer_lvl": "daily_customer",
    "a_store_sales_item_lvl": "daily_item",
    "a_store_sales_store_quantity_ma": "moving_averages",
}


@pytest.fixture(scope="module")
def built(spark, data_root):
    from starloom.session import new_work_dir
    folder = f"{data_root}/sf0.001"
    out = new_work_dir(spark, "build-test")
    counts = {r.table_name: r.row_count for r in build_warehouse(spark, folder, out).collect()}
    return folder, out, counts


def test_tables_equal_their_jobs(spark, built):
    folder, out, counts = built
    assert set(counts) == set(RETAIL.warehouse_tables)
    for table, job in JOB_OF_TABLE.items():
        expected = getattr(jobs, job)(spark, folder)
        written = spark.read.parquet(f"{out}/{table}")
        assert written.columns == expected.columns, table
        assert written.exceptAll(expected).count() == 0, table
        assert expected.exceptAll(written).count() == 0, table
        assert counts[table] == expected.count(), table


def test_generated_keys_agree_across_tables(spark, built):
    _, out, _ = built
    item = spark.read.parquet(f"{out}/d_item").select("i_item_sk", "i_category", "i_category_sk")
    cat = spark.read.parquet(f"{out}/d_item_category")
    joined = item.join(cat, item.i_category == cat.ic_category, "left")
    assert joined.where(F.col("ic_category_sk") != F.col("i_category_sk")).count() == 0
    assert joined.where(F.col("ic_category_sk").isNull()).count() == 0
    fact = spark.read.parquet(f"{out}/f_store_sales")
    bad = fact.join(item, fact.ss_item_sk == item.i_item_sk).where(
        F.col("ss_item_category_sk") != F.col("i_category_sk"))
    assert bad.count() == 0


def test_invariants_hold(spark, built):
    folder, out, _ = built
    rows = validate_warehouse(spark, read_raw(spark, folder), out).collect()
    assert len(rows) == 11 and all(r.passed for r in rows)


def test_rerun_gives_same_tables(spark, built):
    folder, out, counts = built
    again = {r.table_name: r.row_count for r in build_warehouse(spark, folder, out).collect()}
    assert again == counts


def test_refuses_input_folder(spark, data_root):
    with pytest.raises(UnsafeTarget):
        build_warehouse(spark, f"{data_root}/sf0.001", f"{data_root}/sf0.001")
    with pytest.raises(UnsafeTarget):
        build_warehouse(spark, f"{data_root}/sf0.001", data_root)


def test_reports_over_built_warehouse(spark, built):
    folder, out, _ = built
    rows = business_reports(spark, out).collect()
    top = [(r.entity_sk, r.name_1, r.sum_sold) for r in rows if r.report == "top_products"]
    assert top == [tuple(r) for r in jobs.top_products(spark, folder).collect()]
    unknown = [r.sum_sold for r in rows if r.report == "unknown_customers"]
    assert unknown == [r.sum_sold for r in jobs.unknown_customers(spark, folder).collect()]
    assert spark.catalog.tableExists("f_store_sales")


def test_catalog_declarations_are_idempotent(spark, built):
    _, out, counts = built
    declare_tables(spark, out, RETAIL.queryable_tables, replace=True)
    declare_tables(spark, out, RETAIL.queryable_tables)
    got = {r.table_name: (r.column_count, r.row_count)
           for r in describe_tables(spark, RETAIL.queryable_tables).collect()}
    assert got["f_store_sales"] == (22, counts["f_store_sales"])
    assert got["d_store"][0] == 31 and got["a_store_sales_store_quantity_ma"][0] == 6


def test_sinks(spark, built, scratch):
    folder, _, counts = built
    fact = jobs.fact_sales(spark, folder)
    for _ in range(2):
        write_table(fact, f"{scratch}/fact")
    assert spark.read.parquet(f"{scratch}/fact").count() == counts["f_store_sales"]
    write_table(fact, f"{scratch}/by_day", partition_by=["ss_d_date"])
    back = spark.read.parquet(f"{scratch}/by_day")
    assert back.count() == counts["f_store_sales"]
    assert back.select("ss_d_date").distinct().count() == fact.select("ss_d_date").distinct().count()


def test_sample_dataset_round_trip(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    counts = {r.table_name: r.row_count for r in sample_dataset(spark, folder, scratch).collect()}
    raw = read_raw(spark, folder, project=False)
    assert counts["date_dim"] == raw["date_dim"].count()
    assert counts["store_sales"] == jobs.sample_tickets(spark, folder).count()
    back = spark.read.parquet(f"{scratch}/store_sales")
    assert back.schema == raw["store_sales"].schema


def test_schema_validation(spark, scratch):
    bad = spark.createDataFrame([(1, "x")], "ss_item_sk int, other string")
    bad.write.mode("overwrite").parquet(f"{scratch}/store_sales")
    with pytest.raises(SchemaMismatch):
        read_raw(spark, scratch, ["store_sales"])
    with pytest.raises(FileNotFoundError):
        read_raw(spark, scratch, ["item"])


def test_catalog_is_not_shadowed_by_session_views(spark, built, scratch):
    _, out, counts = built
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("d_store")
    declare_tables(spark, out, RETAIL.queryable_tables, replace=True)
    got = {r.table_name: (r.column_count, r.row_count)
           for r in describe_tables(spark, RETAIL.queryable_tables).collect()}
    assert got["d_store"] == (31, counts["d_store"])
    spark.catalog.dropTempView("d_store")


def test_build_from_a_written_sample(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    sample_dataset(spark, folder, f"{scratch}/sample", seed=3).collect()
    counts = {r.table_name: r.row_count
              for r in build_warehouse(spark, f"{scratch}/sample", f"{scratch}/wh").collect()}
    assert counts["f_store_sales"] == spark.read.parquet(f"{scratch}/sample/store_sales").count()
    rows = validate_warehouse(spark, read_raw(spark, f"{scratch}/sample"), f"{scratch}/wh")
    assert all(r.passed for r in rows.collect())


def test_report_sql_equals_dataframe_form(spark, built):
    from starloom.plans.reports import BUSINESS_REPORTS, open_warehouse, report, report_sql
    _, out, _ = built
    open_warehouse(spark, out)
    for name, *_ in BUSINESS_REPORTS:
        a = [tuple(r) for r in report_sql(spark, name).collect()]
        b = [tuple(r) for r in report(spark, name).collect()]
        assert a == b, name
