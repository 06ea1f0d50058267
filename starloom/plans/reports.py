"""Business reports over a built warehouse.

`open_warehouse` names the twelve non-audit tables for SQL; the reports then
read the daily aggregates and dimensions through the catalog, exactly as a
SQL user would. Units are re-aggregated from the daily tables, which are far
smaller than the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregate import unit_totals
from ..operators.enrich import lookup
from ..operators.reports import top_members, unknown_total
from ..sources.catalog import register_views
from ..spec import RETAIL, UNKNOWN_LABEL, StarSpec

# Report name -> (dimension, daily entity, name columns, top-k or None for unknown totals).
BUSINESS_REPORTS = (
    ("top_products", "item", "ss_item_sk", ("i_product_name",), 10),
    ("top_stores", "store", "ss_store_sk", ("s_store_name",), 3),
    ("top_customers", "customer", "ss_customer_sk", ("c_first_name", "c_last_name"), 20),
    ("unknown_products", "item", "ss_item_sk", ("i_product_name",), None),
    ("unknown_stores", "store", "ss_store_sk", ("s_store_name",), None),
    ("unknown_customers", "customer", "ss_customer_sk", ("c_first_name", "c_last_name"), None),
)


def report_query(name: str, spec: StarSpec = RETAIL) -> str:
    """The text of a report: units of each key first, then the names of the keys that count."""
    _, dim_name, entity, names, k = next(r for r in BUSINESS_REPORTS if r[0] == name)
    d = spec.dimension(dim_name)
    wanted = " AND ".join(f"{n} {'=' if k is None else '<>'} '{UNKNOWN_LABEL}'" for n in names)
    columns = ", ".join(names)
    ctes = f"""
        WITH units AS (SELECT {entity}, sum(sum_ss_quantity) AS sum_sold
                       FROM {spec.daily_for(entity).output_table} GROUP BY {entity}),
             members AS (SELECT {d.key} AS {entity}, min(struct({columns})) AS named
                         FROM {d.output_table} WHERE {wanted} GROUP BY {d.key})"""
    if k is None:
        return f"""{ctes}
        SELECT named.*, sum(sum_sold) AS sum_sold FROM units JOIN members USING ({entity}) GROUP BY named"""
    return f"""{ctes}
        SELECT {entity}, named.*, sum_sold FROM units JOIN members USING ({entity})
        ORDER BY sum_sold DESC, {entity} LIMIT {k}"""


# Sales by year, item category and store country; lines without a calendar day have year 0.
SALES_BY_YEAR = """
    SELECT CAST(CASE WHEN d.d_year > 0 THEN d.d_year ELSE 0 END AS INT) AS d_year, ic_category, sc_country,
           count(*) AS line_count, sum(f.ss_quantity) AS sum_sold,
           CAST(sum(f.ss_net_paid) AS DECIMAL(17,2)) AS sum_net_paid
    FROM f_store_sales f
    LEFT JOIN d_date_dim d ON f.ss_sold_date_sk = d.d_date_sk
    JOIN d_item_category ON f.ss_item_category_sk = ic_category_sk
    JOIN d_store_country ON f.ss_store_country_sk = sc_country_sk
    GROUP BY 1, 2, 3"""


def open_warehouse(spark: SparkSession, folder: str, spec: StarSpec = RETAIL) -> dict:
    """Register the twelve non-audit tables of a built warehouse as views."""
    return register_views(spark, folder, spec.queryable_tables)


def warehouse_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL against an opened warehouse."""
    return spark.sql(text)


def report_sql(spark: SparkSession, name: str) -> DataFrame:
    """One report in its SQL form, over the opened warehouse."""
    return warehouse_sql(spark, report_query(name))


def report(spark: SparkSession, name: str, spec: StarSpec = RETAIL) -> DataFrame:
    """One report over the opened warehouse, in its own columns."""
    _, dim_name, entity, names, k = next(r for r in BUSINESS_REPORTS if r[0] == name)
    d = spec.dimension(dim_name)
    daily = spark.table(spec.daily_for(entity).output_table)
    dim = spark.table(d.output_table)
    totals = unit_totals(daily, entity, "sum_ss_quantity")
    if k is None:
        return unknown_total(totals, dim, entity, d.key, names)
    return top_members(totals, dim, entity, d.key, names, k)


def named_daily(spark: SparkSession, folder: str, dimension: str, label: str, spec: StarSpec = RETAIL) -> DataFrame:
    """A dimension's daily aggregate with the member's `label` after its key and the lines as line_count."""
    d = spec.dimension(dimension)
    daily = spark.read.parquet(f"{folder}/{spec.daily_for(d.fact_key).output_table}")
    members = spark.read.parquet(f"{folder}/{d.output_table}")
    lines = f"count_{spec.count_col}"
    head = [spec.date_col, d.fact_key]
    rest = [c for c in daily.columns if c not in (*head, lines)]
    return (lookup(daily, members, d.fact_key, d.key, {label: label}, {label: UNKNOWN_LABEL})
            .select(*head, label, F.col(lines).alias("line_count"), *rest))


def business_reports(spark: SparkSession, folder: str, spec: StarSpec = RETAIL) -> DataFrame:
    """All six reports as (report, rank, entity_sk, name_1, name_2, sum_sold).

    Each report has at most 20 rows, so ranking them in one window is bounded.
    """
    open_warehouse(spark, folder, spec)
    parts = []
    for name, _, entity, names, k in BUSINESS_REPORTS:
        r = report(spark, name, spec)
        key = F.col(entity).cast("bigint") if k is not None else F.lit(None).cast("bigint")
        second = F.col(names[1]) if len(names) > 1 else F.lit(None).cast("string")
        order = (Window.orderBy(F.desc("sum_sold"), F.asc(entity)) if k is not None
                 else Window.orderBy(F.desc("sum_sold")))
        parts.append(r.select(
            F.lit(name).alias("report"), F.row_number().over(order).cast("int").alias("rank"),
            key.alias("entity_sk"), F.col(names[0]).alias("name_1"), second.alias("name_2"),
            F.col("sum_sold").cast("bigint").alias("sum_sold")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
