"""Named jobs over a folder of raw retail tables.

Each function takes a SparkSession and the folder holding the five raw tables
(`store_sales`, `store_customer`, `item`, `store`, `date_dim`) and returns a
DataFrame. Most are lazy views of one warehouse table or report; the entry
points that write (build, sample, sinks, catalog) do their writes under the
session's shared work folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.aggregate import distinct_count, unit_totals
from .operators.baskets import bought_together
from .operators.enrich import bounded_broadcast, lookup, unique_lookup
from .operators.profile import column_profile
from .operators.quality import key_check as key_check_report
from .operators.quality import orphan_keys
from .operators.reports import (
    period_units, top_members_by_totals, unknown_total_by_totals, unknown_total_left,
    units_by_label,
)
from .operators.sampling import drop_one_bucket, keep_one_bucket
from .functions.fill import fill_defaults as fill_with_defaults
from .plans.model import RetailModel
from .sources.parquet import read_raw, scan_report
from .spec import RETAIL

# Reports: (report name, dimension, fact/daily entity, name columns, top-k).
REPORTS = {
    "products": ("item", "ss_item_sk", ("i_product_name",), 10),
    "stores": ("store", "ss_store_sk", ("s_store_name",), 3),
    "customers": ("customer", "ss_customer_sk", ("c_first_name", "c_last_name"), 20),
}


def model(spark: SparkSession, folder: str) -> RetailModel:
    return RetailModel(read_raw(spark, folder), RETAIL)


# -- sources and cleansing ----------------------------------------------------
def scan_source(spark: SparkSession, folder: str) -> DataFrame:
    return scan_report(read_raw(spark, folder))


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values, stored defaults and range of every column of the raw tables."""
    keys = [*RETAIL.fact_keys, *(d.key for d in RETAIL.dimensions)]
    return column_profile(read_raw(spark, folder).tables, keys)


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw(spark, folder, ["store_sales"])
    return fill_with_defaults(raw["store_sales"], keys=RETAIL.fact_keys)


def key_check(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw(spark, folder, ["store_customer", "date_dim", "item", "store"])
    return key_check_report(raw.tables, RETAIL.key_checks)


# -- dimensions and audits ----------------------------------------------------
def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).dimension("customer")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).dimension("date")


def dim_item(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).dimension("item")


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).dimension("store")


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).derived("d_item_category")


def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).derived("d_store_city")


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).derived("d_store_country")


def audit_customer(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).audit("customer")


def audit_date(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).audit("date")


def audit_item(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).audit("item")


def audit_store(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).audit("store")


# -- fact and aggregates ------------------------------------------------------
def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).fact


def daily_store(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).daily("ss_store_sk")


def daily_customer(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).daily("ss_customer_sk")


def daily_item(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).daily("ss_item_sk")


def approx_daily_store_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).approx_daily("ss_store_sk")


def approx_daily_customer_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).approx_daily("ss_customer_sk")


def approx_daily_item_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).approx_daily("ss_item_sk")


# -- series -------------------------------------------------------------------
def store_activity_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).bounds()


def calendar_spine(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).spine()


def gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).gap_filled()


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).moving_averages()


def moving_averages_dated(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).moving_averages_dated()


# -- reports ------------------------------------------------------------------
def _totals(m: RetailModel, entity: str) -> DataFrame:
    """Units per entity key straight from the filled fact.

    Equal to re-aggregating the daily table (a sum of per-day sums), without
    the date lookup and the intermediate (day, entity) shuffle.
    """
    return unit_totals(m.filled_fact, entity, RETAIL.quantity_col)


def _top(spark: SparkSession, folder: str, report: str) -> DataFrame:
    dim_name, entity, names, k = REPORTS[report]
    m = model(spark, folder)
    d = RETAIL.dimension(dim_name)
    return top_members_by_totals(_totals(m, entity), m.raw[d.raw_table], entity, d.key,
                                 names, k)


def _unknown(spark: SparkSession, folder: str, report: str, label=None) -> DataFrame:
    dim_name, entity, names, _ = REPORTS[report]
    m = model(spark, folder)
    d = RETAIL.dimension(dim_name)
    return unknown_total_by_totals(_totals(m, entity), m.raw[d.raw_table], entity, d.key,
                                   names, label)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return _top(spark, folder, "products")


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _top(spark, folder, "stores")


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _top(spark, folder, "customers")


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    return _unknown(spark, folder, "products")


def unknown_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _unknown(spark, folder, "stores")


def unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _unknown(spark, folder, "customers")


def unknown_sales_left(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown-member units per report, starting from the dimension: a report has a row as
    soon as its dimension holds an unknown member, with NULL where none of them has sales."""
    m = model(spark, folder)
    parts = [unknown_total_left(_totals(m, entity), m.conformed(dim_name), entity,
                                RETAIL.dimension(dim_name).key, names, report)
             for report, (dim_name, entity, names, _) in REPORTS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _label_units(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Units per derived value: fact totals per key first, then keys to values."""
    m = model(spark, folder)
    dd = next(x for x in RETAIL.derived if x.output_table == table)
    d = RETAIL.dimension(dd.source)
    totals = unit_totals(m.filled_fact, d.fact_key, RETAIL.quantity_col)
    lookup = unique_lookup(m.keyed_raw(dd.source), d.key, {dd.parent_key_col: dd.parent_key_col},
                           d.fact_key)
    return units_by_label(totals, d.fact_key, lookup, dd.parent_key_col, m.derived(table),
                          dd.value_col, dd.key_col)


def category_units(spark: SparkSession, folder: str) -> DataFrame:
    return _label_units(spark, folder, "d_item_category")


def city_units(spark: SparkSession, folder: str) -> DataFrame:
    return _label_units(spark, folder, "d_store_city")


def country_units(spark: SparkSession, folder: str) -> DataFrame:
    return _label_units(spark, folder, "d_store_country")


def monthly_store_units(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and net paid per store and calendar month."""
    return period_units(model(spark, folder).dated_fact, "ss_store_sk", RETAIL.date_col, "month",
                        RETAIL.quantity_col, "ss_net_paid")


def weekly_store_units(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and net paid per store and calendar week (weeks start Monday)."""
    return period_units(model(spark, folder).dated_fact, "ss_store_sk", RETAIL.date_col, "week",
                        RETAIL.quantity_col, "ss_net_paid")


def customer_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per filled customer key: first and last dated sale day, tickets, lines and units.

    Days come only from lines whose date key is in the calendar (NULL when a
    customer has none), so the undated sentinel never poses as a first
    purchase. Tickets are counted exactly with the two-step distinct count,
    which keeps the house account's tickets spread over all tasks.
    """
    m = model(spark, folder)
    d = RETAIL.dimension("date")
    lines = lookup(m.filled_fact, m.calendar(), d.fact_key, d.key, {"d_date": "d_date"})
    per_customer = lines.groupBy("ss_customer_sk").agg(
        F.min("d_date").alias("first_d_date"), F.max("d_date").alias("last_d_date"),
        F.count(F.lit(1)).alias("line_count"), F.sum(RETAIL.quantity_col).alias("sum_sold"))
    tickets = distinct_count(lines, ["ss_customer_sk"], RETAIL.ticket_col)
    return (per_customer.join(tickets, "ss_customer_sk")
            .select("ss_customer_sk", "first_d_date", "last_d_date",
                    F.col(f"cnt_dist_{RETAIL.ticket_col}").alias("ticket_count"),
                    "line_count", "sum_sold"))


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw(spark, folder)
    links = [(d.name, d.fact_key, raw[d.raw_table], d.key) for d in RETAIL.dimensions]
    return orphan_keys(raw[RETAIL.fact_table], links)


def assortment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of every product over all its versions, products never sold included."""
    raw = read_raw(spark, folder, ["item", "store_sales", "date_dim"])
    day = unique_lookup(raw["date_dim"], "d_date_sk", {"d_date": "d_date"}, "ss_sold_date_sk")
    sales = (raw["store_sales"].groupBy("ss_item_sk", "ss_sold_date_sk")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("ss_quantity", F.lit(0))).alias("units"))
             .join(bounded_broadcast(day), "ss_sold_date_sk", "left").groupBy(F.col("ss_item_sk").alias("i_item_sk"))
             .agg(F.sum("n").alias("n"), F.sum("units").alias("units"), F.min("d_date").alias("first"), F.max("d_date").alias("last")))
    latest = F.max_by(F.struct("i_product_name", "i_category"), F.struct("i_rec_start_date", "i_item_sk"))
    label = lambda c: F.coalesce(F.col(f"latest.{c}"), F.lit("UNKNOWN")).alias(c)
    return (raw["item"].join(sales, "i_item_sk", "left").groupBy("i_item_id")
            .agg(latest.alias("latest"), F.count(F.lit(1)).alias("version_count"), F.coalesce(F.sum("n"), F.lit(0)).alias("line_count"),
                 F.sum("units").alias("sum_sold"), F.min("first").alias("first_sale"), F.max("last").alias("last_sale"))
            .select("i_item_id", label("i_product_name"), label("i_category"), "version_count", "line_count", "sum_sold", "first_sale", "last_sale"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the customers won in each month buy again in later months."""
    raw = read_raw(spark, folder, ["store_sales", "date_dim"])
    day = unique_lookup(raw["date_dim"], "d_date_sk", {"d_date": "d_date"}, "ss_sold_date_sk").filter("d_date != DATE'1990-01-01'")
    months = (raw["store_sales"].filter("ss_customer_sk != -1").join(bounded_broadcast(day), "ss_sold_date_sk")
              .groupBy("ss_customer_sk", F.trunc("d_date", "month").alias("month"))
              .agg(F.sum(F.coalesce("ss_net_paid", F.lit(0))).alias("paid")))
    cohorts = months.groupBy("ss_customer_sk").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.join(cohorts, "ss_customer_sk").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("paid").cast("decimal(17,2)").alias("sum_net_paid")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "sum_net_paid")


# -- sampling -----------------------------------------------------------------
TICKET_BUCKETS = 50
ID_BUCKETS = {"store_customer": ("c_customer_sk", "c_customer_id", 8),
              "item": ("i_item_sk", "i_item_id", 8),
              "store": ("s_store_sk", "s_store_id", 10)}


def sample_tickets(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    raw = read_raw(spark, folder, ["store_sales"], project=False)
    return keep_one_bucket(raw["store_sales"], RETAIL.ticket_col, TICKET_BUCKETS, seed)


def sample_dimensions(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    raw = read_raw(spark, folder, list(ID_BUCKETS), project=False)
    parts = []
    for table, (key, business_id, m) in ID_BUCKETS.items():
        kept = drop_one_bucket(raw[table], business_id, m, seed)
        parts.append(kept.select(F.lit(table).alias("table_name"),
                                 F.col(key).cast("bigint").alias("row_key"),
                                 F.col(business_id).alias("business_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items most often on the same ticket as each item."""
    return bought_together(read_raw(spark, folder, ["store_sales"])["store_sales"], RETAIL.ticket_col, "ss_item_sk")
