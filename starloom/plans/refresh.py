"""Bringing newly delivered dimension tables into a built warehouse, without new sales.

Members that were missing when their sales came replace their placeholders, and changed
labels reach the lines already loaded. A category, city or country keeps its generated key.
Daily tables and averages hold keys only, so they stay as they are. Of a fact stored by sale
day, only the days that sold a member with a changed category, city or country are written
again; which days these are is read from the daily tables.

Like a load, a refresh computes everything beside the warehouse, records that it is ready and
then publishes it, which the next load or refresh completes if it stops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import bounded_broadcast, lookup
from ..session import new_work_dir
from ..sources.parquet import RawTables
from ..sources.sinks import write_table
from ..spec import RETAIL, UNKNOWN_KEY, UNKNOWN_LABEL, StarSpec
from .build import table_counts
from .incremental import RESTATED, finish_ready, publish, stored_by_day, write_members
from .loads import DONE, READY, record


class ChangedCalendar(ValueError):
    """The delivered calendar gives loaded sales another day; the warehouse must be built again."""


def refresh_dimensions(spark: SparkSession, warehouse_dir: str, dims: RawTables, spec: StarSpec = RETAIL) -> DataFrame:
    """Apply the raw dimension tables `dims` to the warehouse; returns (table_name, row_count).

    The calendar may gain days, but not change the day of a key that sales use.
    """
    out = warehouse_dir.rstrip("/")
    finish_ready(spark, out, spec)
    stage = new_work_dir(spark, "refresh")
    stored = lambda name: spark.read.parquet(f"{out}/{name}")
    staged = lambda name: spark.read.parquet(f"{stage}/{name}")
    keysets = reduce(DataFrame.unionByName, [
        stored(d.output_table).select(F.lit(d.name).alias("dimension"), F.col(d.key).alias("key")) for d in spec.dimensions])
    write_members(spark, out, stage, dims, keysets, spec)

    date = spec.dimension("date")
    dates = lambda table: table.select(date.key, "d_date")
    if not dates(staged(date.output_table)).exceptAll(dates(stored(date.output_table))).isEmpty():
        raise ChangedCalendar(f"the calendar changes the day of sales in {out}")

    fact, day = stored(spec.fact_output), spec.date_col
    write_table(reduce(DataFrame.unionByName, [
        _days_with_changes(stored(spec.daily_for(d.fact_key).output_table), stored(d.output_table), staged(d.output_table), d, spec)
        for d in spec.dimensions if spec.derived_of(d.name)]).distinct(), f"{stage}/work/days")
    days = staged("work/days")
    if stored_by_day(spark, out, spec) or days.isEmpty():
        write_table(_with_new_keys(fact.join(bounded_broadcast(days), day, "left_semi"), staged, spec), f"{stage}/{RESTATED}")
        write_table(days.limit(0), f"{stage}/work/emptied")
    else:
        write_table(_with_new_keys(fact, staged, spec), f"{stage}/{spec.fact_output}")
    record(spark, out, READY, stage, stage)
    publish(spark, out, stage, spec)
    record(spark, out, DONE, stage, stage)
    return table_counts(spark, out, spec.warehouse_tables)


def _days_with_changes(daily: DataFrame, before: DataFrame, after: DataFrame, d, spec: StarSpec) -> DataFrame:
    """The sale days of members whose generated keys differ between two states of a dimension."""
    columns = [dd.parent_key_col for dd in spec.derived_of(d.name)]
    changed = after.select(d.key, *columns).join(before.select(d.key, *columns), [d.key, *columns], "left_anti")
    members = bounded_broadcast(changed.select(F.col(d.key).alias(d.fact_key)).distinct())
    return daily.select(spec.date_col, d.fact_key).join(members, d.fact_key, "left_semi").select(spec.date_col)


def _with_new_keys(lines: DataFrame, staged, spec: StarSpec) -> DataFrame:
    """Fact lines with the generated keys that their members have now."""
    columns = lines.columns
    for d in spec.dimensions:
        keys = {dd.parent_key_col: dd.fact_key_col for dd in spec.derived_of(d.name)}
        if keys:
            lines = lookup(lines.drop(*keys.values()), staged(d.output_table), d.fact_key, d.key, keys,
                           defaults={c: UNKNOWN_KEY for c in keys.values()})
    return lines.select(*columns)


def units_by_stored_labels(spark: SparkSession, warehouse_dir: str, spec: StarSpec = RETAIL) -> DataFrame:
    """Lines and units for each combination of category, city and country, read through the
    generated keys on the fact lines."""
    keys = [dd.fact_key_col for dd in spec.derived]
    totals = (spark.read.parquet(f"{warehouse_dir}/{spec.fact_output}").groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("line_count"), F.sum(spec.quantity_col).alias("sum_sold")))
    for dd in spec.derived:
        totals = lookup(totals, spark.read.parquet(f"{warehouse_dir}/{dd.output_table}"), dd.fact_key_col, dd.key_col,
                        {dd.value_col: dd.value_col}, defaults={dd.value_col: UNKNOWN_LABEL})
    # Keys without a row of their own read as unknown, so they join that group.
    return (totals.groupBy(*[dd.value_col for dd in spec.derived])
            .agg(F.sum("line_count").alias("line_count"), F.sum("sum_sold").alias("sum_sold")))
