"""Entry points as jobs of (spark, input folder).

Each job writes into a fresh folder under the session's shared work folder
(`spark.checkpoint.dir`) and returns what it reads back, so it can run
repeatedly in one session without touching earlier results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.catalog import declare_tables, describe_tables
from ..sources.parquet import read_raw
from ..sources.sinks import write_table
from ..spec import ORDERS, RETAIL
from .build import build_warehouse, input_paths
from .invariants import validate_warehouse
from .model import RetailModel
from .reports import SALES_BY_YEAR, business_reports, named_daily, open_warehouse, warehouse_sql
from .sample import sample_dataset


def built_warehouse(spark: SparkSession, folder: str) -> str:
    out = new_work_dir(spark, "warehouse")
    build_warehouse(spark, folder, out).collect()
    return out


def warehouse_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build all sixteen tables and return their row counts as read back."""
    return build_warehouse(spark, folder, new_work_dir(spark, "warehouse"))


def warehouse_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build, open the warehouse by name, and answer the six reports."""
    return business_reports(spark, built_warehouse(spark, folder))


def warehouse_sql_job(spark: SparkSession, folder: str, query: str = SALES_BY_YEAR) -> DataFrame:
    """Build, open the warehouse by name, and answer one SQL query over it."""
    open_warehouse(spark, built_warehouse(spark, folder))
    return warehouse_sql(spark, query)


def warehouse_invariants_job(spark: SparkSession, folder: str) -> DataFrame:
    out = built_warehouse(spark, folder)
    return validate_warehouse(spark, read_raw(spark, folder), out)


def order_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse of order lines from its description; each supplier's days with its name."""
    out = new_work_dir(spark, "order-warehouse")
    build_warehouse(spark, folder, out, spec=ORDERS).collect()
    return named_daily(spark, out, "supplier", "s_name", ORDERS)


def catalog_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the twelve queryable tables over a fresh build, twice, and describe them."""
    out = built_warehouse(spark, folder)
    declare_tables(spark, out, RETAIL.queryable_tables, replace=True)
    declare_tables(spark, out, RETAIL.queryable_tables)
    return describe_tables(spark, RETAIL.queryable_tables)


def sample_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_dataset(spark, folder, new_work_dir(spark, "sample"))


def sink_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact twice to one folder and read it back: one copy remains."""
    target = new_work_dir(spark, "fact")
    fact = RetailModel(read_raw(spark, folder)).fact
    for _ in range(2):
        write_table(fact, target, inputs=input_paths(folder))
    return spark.read.parquet(target)


def sink_partitioned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact partitioned by sale day; count rows per day folder."""
    target = new_work_dir(spark, "fact_by_day")
    fact = RetailModel(read_raw(spark, folder)).fact
    write_table(fact, target, partition_by=[RETAIL.date_col], inputs=input_paths(folder))
    back = spark.read.parquet(target)
    return back.groupBy(RETAIL.date_col).agg(F.count(F.lit(1)).alias("row_count"))
