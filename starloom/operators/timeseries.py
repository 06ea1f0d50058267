"""Gap-free daily series and trailing moving averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .enrich import bounded_broadcast


def activity_bounds(daily: DataFrame, entity: str, day: str) -> DataFrame:
    """First and last day with rows, per entity."""
    return daily.groupBy(entity).agg(F.min(day).alias("min_d_date"),
                                     F.max(day).alias("max_d_date"))


def calendar_spine(bounds: DataFrame, calendar: DataFrame, entity: str,
                   calendar_day: str, day: str) -> DataFrame:
    """Every calendar day between each entity's bounds, both ends included.

    Instead of a cross join filtered by a range, each entity's span is generated
    with `sequence` and equi-joined to the calendar, so only days that exist in
    the calendar remain (a repeated calendar day repeats its row). The spine
    size is entities x span, independent of sales volume.
    """
    days = bounds.select(
        entity, F.explode(F.sequence(F.col("min_d_date"), F.col("max_d_date"))).alias(day))
    cal = bounded_broadcast(calendar.select(F.col(calendar_day).alias(day)))
    return days.join(cal, day).select(entity, day)


def gap_fill(spine: DataFrame, daily: DataFrame, entity: str, day: str,
             value: str) -> DataFrame:
    """`value` per spine row, 0.0 where the entity has no daily row that day."""
    vals = daily.select(entity, day, value)
    return (spine.join(vals, [entity, day], "left")
            .select(day, entity, F.coalesce(F.col(value), F.lit(0.0)).alias(value)))


def moving_averages(series: DataFrame, entity: str, day: str, value: str,
                    windows: Sequence[tuple[str, int]]) -> DataFrame:
    """Trailing means of `value` over the current row and `n` preceding rows.

    All windows share one partitioning and ordering, so Spark runs a single
    shuffle, sort and Window operator for them. A partition is one entity's
    series, bounded by the calendar length whatever the sales volume.
    """
    spec = Window.partitionBy(entity).orderBy(day)
    cols = [F.avg(value).over(spec.rowsBetween(-n, Window.currentRow)).alias(name)
            for name, n in windows]
    return series.select(day, entity, value, *cols)
