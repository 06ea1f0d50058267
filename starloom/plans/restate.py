"""Replacing whole sale days of a warehouse by corrected lines, and single months of a daily table.

A warehouse whose fact is stored by sale day (`build_from_raw(..., fact_by_day=True)`) can
take back days and replace them without touching the others' files. A day's rows in the
daily tables follow from that day's lines alone, so the tables also tell which stores,
customers and items the other days refer to: members that only the replaced lines had
leave the dimensions again, and the old fact is read for one column only.

Like a load, a restatement first computes everything beside the warehouse, records that it
is ready, and then publishes it, which the next load or restatement completes if it stops.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.parquet import RawTables
from ..sources.sinks import run_together, write_table
from ..spec import RETAIL, StarSpec
from .build import table_counts
from .incremental import RESTATED, finish_ready, merge_daily, publish, write_members
from .loads import DONE, READY, record
from .model import RetailModel


def restate_days(spark: SparkSession, warehouse_dir: str, dims: RawTables, lines: DataFrame, days: DataFrame,
                 spec: StarSpec = RETAIL) -> DataFrame:
    """Replace everything that the warehouse holds for `days` (a column of dates) by raw sales `lines`.

    A day without lines is emptied. Lines of any other day are refused. `dims` holds the raw
    dimension tables. Returns (table_name, row_count) of all tables as read back.
    """
    out, day = warehouse_dir.rstrip("/"), spec.date_col
    finish_ready(spark, out, spec)
    stage = new_work_dir(spark, "restate")
    stored = lambda name: spark.read.parquet(f"{out}/{name}")
    staged = lambda name: spark.read.parquet(f"{stage}/{name}")
    write_table(days.select(F.col(days.columns[0]).cast("date").alias(day)).distinct(), f"{stage}/work/days")
    days = staged("work/days")

    raw = RawTables({**dims.tables, spec.fact_table: lines})
    model = RetailModel(raw, spec)
    if not model.dated_fact.join(days, day, "left_anti").isEmpty():
        raise ValueError("some lines are not of the days to be replaced")
    keysets = model.keysets
    date = spec.dimension("date")
    others = {date.name: (stored(spec.fact_output), date.fact_key)}
    others |= {d.name: (stored(spec.daily_for(d.fact_key).output_table), d.fact_key) for d in spec.dimensions if d is not date}
    for name, (table, key) in others.items():
        kept = table.select(day, key).join(days, day, "left_anti").select(F.lit(name).alias("dimension"), F.col(key).alias("key"))
        keysets = keysets.unionByName(kept.distinct())
    model = write_members(spark, out, stage, raw, keysets, spec)

    write_table(model.fact_with({d.name: staged(d.output_table) for d in spec.dimensions}), f"{stage}/{RESTATED}")
    fresh = staged(RESTATED)

    def replace(a) -> None:
        kept = stored(a.output_table).join(days, day, "left_anti")
        write_table(kept.unionByName(model.daily(a.entity, source=fresh).select(*kept.columns)), f"{stage}/{a.output_table}")

    run_together([partial(replace, a) for a in spec.daily])
    write_table(model.moving_averages(daily=staged(spec.daily_for(spec.ma_entity).output_table)), f"{stage}/{spec.ma_output}")
    emptied = stored(spec.fact_output).select(day).distinct().join(days, day).join(fresh.select(day).distinct(), day, "left_anti")
    write_table(emptied, f"{stage}/work/emptied")
    record(spark, out, READY, stage, stage)
    publish(spark, out, stage, spec)
    record(spark, out, DONE, stage, stage)
    return table_counts(spark, out, spec.warehouse_tables)


def write_months(daily: DataFrame, path: str, only_these: bool = False, spec: StarSpec = RETAIL) -> None:
    """Write a daily table with one subfolder for each sale month; with `only_these`, months
    that `daily` has no rows of keep their files."""
    write_table(daily.withColumn("month", F.trunc(spec.date_col, "month")), path, partition_by=["month"], replace_partitions=only_these)


def refresh_months(path: str, fact: DataFrame, lines: DataFrame, entity: str, spec: StarSpec = RETAIL) -> None:
    """Bring a daily table written by `write_months` up to date with `lines`, which `fact` already
    holds. Only the months of these lines are read and replaced, so repeating it changes nothing."""
    spark = fact.sparkSession
    work = new_work_dir(spark, "months")
    months = lines.select(F.trunc(spec.date_col, "month").alias("month")).distinct()
    existing = spark.read.parquet(path).join(F.broadcast(months), "month", "left_semi").drop("month")
    write_table(merge_daily(existing, fact, lines, entity, f"{work}/lines", spec), f"{work}/merged")
    write_months(spark.read.parquet(f"{work}/merged"), path, True, spec)
