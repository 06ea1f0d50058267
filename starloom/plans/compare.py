"""What differs between two builds of a warehouse, and the totals of one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..spec import RETAIL, StarSpec

CLOSE = 1e-9   # relative difference up to which two doubles are equal


def table_keys(spec: StarSpec = RETAIL) -> dict[str, list[str]]:
    """The columns that name a row of each table; the fact has none."""
    keys = {t: [d.key] for d in spec.dimensions for t in (d.output_table, d.audit_table)}
    keys |= {dd.output_table: [dd.value_col] for dd in spec.derived}
    keys |= {a.output_table: [spec.date_col, a.entity] for a in spec.daily}
    return {**keys, spec.ma_output: [spec.ma_entity, spec.date_col], spec.fact_output: []}


def with_labels(spark: SparkSession, folder: str, table: str, spec: StarSpec = RETAIL) -> DataFrame:
    """A table of a warehouse with the text that each generated key stands for in its place."""
    out = spark.read.parquet(f"{folder}/{table}")
    for dd in spec.derived:
        for column in {dd.key_col, dd.parent_key_col, dd.fact_key_col} & set(out.columns):
            labels = spark.read.parquet(f"{folder}/{dd.output_table}").select(F.col(dd.key_col).alias(column), F.col(dd.value_col).alias("_label"))
            out = out.join(labels, column, "left").withColumn(column, F.coalesce("_label", F.col(column).cast("string"))).drop("_label")
    return out


def _differ(before: Column, after: Column, double: bool) -> Column:
    same = before.eqNullSafe(after)
    if double:
        same |= F.coalesce(F.abs(before - after) <= CLOSE * F.greatest(F.abs(before), F.abs(after)), F.lit(False))
    return ~same


def _keyed_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in before.columns if c not in keys]
    double = {f.name for f in before.schema.fields if isinstance(f.dataType, DoubleType)}
    old = before.select(*keys, F.struct(F.lit(1).alias("_there"), *values).alias("_old"))
    new = after.select(*keys, F.struct(F.lit(1).alias("_there"), *values).alias("_new"))
    differ = reduce(Column.__or__, [_differ(F.col(f"_old.{c}"), F.col(f"_new.{c}"), c in double) for c in values], F.lit(False))
    had, has = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    return old.join(new, keys, "full").agg(
        *[F.count_if(c).alias(name) for name, c in (("rows_before", had), ("rows_after", has), ("removed", had & ~has),
                                                    ("added", has & ~had), ("changed", had & has & differ))])


def _row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Equal rows pair off one to one; the others were removed or added."""
    one = F.lit(1).cast("long")
    rows = before.withColumn("_old", one).withColumn("_new", one - one).unionByName(after.withColumn("_old", one - one).withColumn("_new", one))
    rows = rows.groupBy(*before.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long"))
    return rows.agg(total("_old").alias("rows_before"), total("_new").alias("rows_after"),
                    total(F.greatest(F.col("_old") - F.col("_new"), one - one)).alias("removed"),
                    total(F.greatest(F.col("_new") - F.col("_old"), one - one)).alias("added"), F.lit(0).cast("long").alias("changed"))


def compare_warehouses(spark: SparkSession, before: str, after: str, spec: StarSpec = RETAIL) -> DataFrame:
    """For each table the rows before and after, and how many were removed, added and changed.

    Rows are matched by the table's key and compared in all other columns; null equals null.
    The fact has no key, so a changed line counts as removed and added. Generated keys may be
    numbered differently in the two warehouses: they are equal if they stand for the same text.
    """
    parts = []
    for table, keys in table_keys(spec).items():
        old, new = (with_labels(spark, folder.rstrip("/"), table, spec) for folder in (before, after))
        changes = _keyed_changes(old, new, keys) if keys else _row_changes(old, new)
        parts.append(changes.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def table_totals(spark: SparkSession, folder: str, quantity: str = "ss_quantity", paid: str = "ss_net_paid",
                 spec: StarSpec = RETAIL) -> DataFrame:
    """Rows of every table as read back, and units and net paid of the tables that hold them."""
    daily, parts = {a.output_table for a in spec.daily}, []
    for table in spec.warehouse_tables:
        rows = spark.read.parquet(f"{folder.rstrip('/')}/{table}")
        prefix = "sum_" if table in daily else ""
        held = table in daily or table == spec.fact_output
        sums = [F.sum(f"{prefix}{c}") if held else F.lit(None) for c in (quantity, paid)]
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count"), sums[0].cast("long").alias("units"), sums[1].cast("decimal(27,2)").alias("net_paid"))
                     .select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
