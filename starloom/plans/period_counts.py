"""Exact distinct counts per store and calendar period that stay current without old sales lines.

Two distinct counts can't be added, since a customer may be in both. So each load leaves the
values it has seen, once for each store and day, in a folder of its own; the sales lines
can then be archived. The counts of a year follow from the values seen in it, and a load
computes anew only the years that it has lines of.

A value counts for a month on the first day of the month that has it, and likewise for
quarters and years. These first days are found among the few days of one value and store,
so a day's numbers simply add up to those of its periods, and no task sees a whole period.

Both steps of a load replace what an earlier try of the same load has written, so a stopped
load is run again, and repeating one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import write_table
from ..spec import RETAIL, StarSpec

PERIODS = ("day", "month", "quarter", "year")
# What is counted, and the column of the sales lines that holds it.
COUNTED = {"customers": "ss_customer_sk", "tickets": "ss_ticket_number", "items": "ss_item_sk"}
ALL_STORES = "all"

_SEEN = "store string, day date, kind int, value bigint, n bigint, load string, year int"
_COUNTS = ("store string, period string, period_start date, line_count bigint, "
           + ", ".join(f"{name} bigint" for name in COUNTED) + ", year int")


def add_lines(path: str, lines: DataFrame, load: str, spec: StarSpec = RETAIL) -> None:
    """Add filled, dated sales `lines` to the counts kept at `path`.

    `load` names this delivery; the same name must bring the same lines. No lines of
    other loads are read.
    """
    spark = lines.sparkSession
    value = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).cast("bigint").alias("value"))
                                for i, c in enumerate(COUNTED.values())]))
    seen = (lines.select(F.col(spec.ma_entity).cast("string").alias("store"), F.col(spec.date_col).alias("day"), value.alias("v"))
            .groupBy("store", "day", "v.kind", "v.value").agg(F.count(F.lit(1)).alias("n"))
            .select("*", F.lit(load).alias("load"), F.year("day").alias("year")))
    write_table(seen, f"{path}/seen", partition_by=["load", "year"], replace_partitions=True)
    stored = spark.read.schema(_SEEN).parquet(f"{path}/seen")
    years = [r.year for r in stored.filter(F.col("load") == load).select("year").distinct().collect()]
    write_table(_count(stored.filter(F.col("year").isin(years))), f"{path}/counts", partition_by=["year"], replace_partitions=True)


def period_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per store (or 'all'), period and first day: lines and exact distinct values."""
    return spark.read.schema(_COUNTS).parquet(f"{path}/counts").drop("year")


def _start(period: str, day: Column) -> Column:
    return day if period == "day" else F.trunc(day, period)


def _count(seen: DataFrame) -> DataFrame:
    """The counts of whole years from the values seen in them."""
    by_store = seen.groupBy("year", "store", "day", "kind", "value").agg(F.sum("n").alias("n"))
    everywhere = by_store.groupBy("year", F.lit(ALL_STORES).alias("store"), "day", "kind", "value").agg(F.sum("n").alias("n"))
    earlier = F.lag("day").over(Window.partitionBy("year", "store", "kind", "value").orderBy("day"))
    days = by_store.unionByName(everywhere).withColumn("earlier", earlier)

    day, before = F.col("day"), F.col("earlier")
    first_in = lambda p: before.isNull() | (_start(p, before) < _start(p, day))
    # Each line has exactly one value of a kind, so those of one kind count the lines.
    daily = days.groupBy("year", "store", "day").agg(
        F.sum(F.when(F.col("kind") == 0, F.col("n"))).alias("line_count"),
        *[F.count_if((F.col("kind") == i) & first_in(p)).alias(f"{p}_{name}") for p in PERIODS for i, name in enumerate(COUNTED)])
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), _start(p, day).alias("period_start"), *[F.col(f"{p}_{name}").alias(name) for name in COUNTED])
        for p in PERIODS]))
    return (daily.select("year", "store", "line_count", periods.alias("p")).select("year", "store", "line_count", "p.*")
            .groupBy("store", "period", "period_start", "year")
            .agg(*[F.sum(c).alias(c) for c in ("line_count", *COUNTED)]))
