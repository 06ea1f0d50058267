"""Report operators over a dimension and unit totals.

"Sales" means units: the sum of filled quantities, never money.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import UNKNOWN_LABEL


def _all_known(names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & (F.col(n) != F.lit(UNKNOWN_LABEL))
    return cond


def _all_unknown(names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & (F.col(n) == F.lit(UNKNOWN_LABEL))
    return cond


def top_members(totals: DataFrame, dim: DataFrame, key: str, dim_key: str,
                names: Sequence[str], k: int) -> DataFrame:
    """The `k` members with every name known and the most units.

    `totals` holds (key, sum_sold). Ties at the cut-off go to the smaller key.
    A key repeated in the dimension counts once, under its smallest names.
    Spark plans the sort and limit as a per-partition top-k merged in one task,
    so only k rows per partition move.
    """
    packed = F.min(F.struct(*[F.col(n) for n in names])).alias("_n")
    members = (dim.where(_all_known(names)).groupBy(F.col(dim_key).alias(key)).agg(packed)
               .select(key, *[F.col(f"_n.{n}").alias(n) for n in names]))
    return (totals.select(key, "sum_sold").join(members, key)
            .select(key, *names, "sum_sold")
            .orderBy(F.desc("sum_sold"), F.asc(key))
            .limit(k))


def unknown_total(totals: DataFrame, dim: DataFrame, key: str, dim_key: str,
                  names: Sequence[str]) -> DataFrame:
    """Units of members whose names are all 'UNKNOWN', as one row.

    Members are matched with a semi join, so a repeated dimension key is not
    counted twice. No row results when no unknown member has sales.
    """
    unknown_keys = dim.where(_all_unknown(names)).select(F.col(dim_key).alias(key))
    hits = totals.join(unknown_keys, key, "left_semi")
    labels = [F.lit(UNKNOWN_LABEL).alias(n) for n in names]
    return hits.groupBy(*labels).agg(F.sum("sum_sold").alias("sum_sold"))


def _named_totals(totals: DataFrame, dim: DataFrame, key: str, dim_key: str,
                  names: Sequence[str], how: str) -> DataFrame:
    """Totals joined once to the raw dimension's names, NULL names as 'UNKNOWN'."""
    named = dim.select(F.col(dim_key).alias(key), *names)
    joined = totals.select(key, "sum_sold").join(named, key, how)
    return joined.select(key, "sum_sold", *[F.coalesce(F.col(n), F.lit(UNKNOWN_LABEL)).alias(n)
                                            for n in names])


def top_members_by_totals(totals: DataFrame, raw_dim: DataFrame, key: str, dim_key: str,
                          names: Sequence[str], k: int) -> DataFrame:
    """`top_members` in one pass: the per-key totals meet the raw dimension once.

    The totals already hold one row per fact key, so joining them to raw rows
    with known names gives the same members as the conformed dimension. A key
    repeated in the dimension counts once, under its smallest names.
    """
    known = _named_totals(totals, raw_dim, key, dim_key, names, "inner").where(_all_known(names))
    packed = F.min(F.struct(*[F.col(n) for n in names])).alias("_n")
    per_key = known.groupBy(key).agg(F.max("sum_sold").alias("sum_sold"), packed)
    return (per_key.select(key, *[F.col(f"_n.{n}").alias(n) for n in names], "sum_sold")
            .orderBy(F.desc("sum_sold"), F.asc(key)).limit(k))


def unknown_total_by_totals(totals: DataFrame, raw_dim: DataFrame, key: str, dim_key: str,
                            names: Sequence[str], label: tuple[str, str] | None = None
                            ) -> DataFrame:
    """`unknown_total` in one pass: a key with no raw row, or a raw row whose
    names are all unknown, is an unknown member; each counts once.

    With `label` = (column, value) the single row is labelled by it instead of
    by the name columns (the dimension-first form of several reports).
    """
    named = _named_totals(totals, raw_dim, key, dim_key, names, "left")
    unknown = named.where(_all_unknown(names)).select(key, "sum_sold").distinct()
    groups = ([F.lit(label[1]).alias(label[0])] if label
              else [F.lit(UNKNOWN_LABEL).alias(n) for n in names])
    return unknown.groupBy(*groups).agg(F.sum("sum_sold").alias("sum_sold"))


def unknown_total_left(totals: DataFrame, dim: DataFrame, key: str, dim_key: str,
                       names: Sequence[str], report: str) -> DataFrame:
    """Dimension-first unknown total: one row whenever unknown members exist.

    The total is NULL when none of those members has sales.
    """
    unknown_keys = (dim.where(_all_unknown(names)).select(F.col(dim_key).alias(key))
                    .distinct())
    joined = unknown_keys.join(totals.select(key, "sum_sold"), key, "left")
    return (joined.groupBy(F.lit(report).alias("report"))
            .agg(F.sum("sum_sold").alias("sum_sold")))


def units_by_label(totals: DataFrame, entity: str, key_lookup: DataFrame, derived_key: str,
                   derived: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Lines and units per derived-dimension value.

    `totals` holds (entity, line_count, sum_sold) per fact key, already
    aggregated from the fact, so only one row per key meets the dimension.
    `key_lookup` maps the entity key to its derived key (a key it lacks, an
    orphan or -1, belongs to the unknown value, -1). Summing per-key totals
    per derived key equals grouping the enriched fact lines by it.
    """
    keyed = (totals.join(key_lookup.select(entity, derived_key), entity, "left")
             .withColumn(derived_key, F.coalesce(F.col(derived_key), F.lit(-1).cast("bigint"))))
    per_value = keyed.groupBy(F.col(derived_key).alias(key_col)).agg(
        F.sum("line_count").alias("line_count"), F.sum("sum_sold").alias("sum_sold"))
    return (per_value.join(derived.select(value_col, key_col), key_col)
            .select(value_col, "line_count", "sum_sold"))


def period_units(lines: DataFrame, entity: str, day: str, unit: str, quantity: str,
                 money: str) -> DataFrame:
    """Lines, units and net paid per entity and calendar period ("month" or "week").

    A period is named by its first day (weeks start on Monday). `lines` are dated fact
    lines; one pass over them with a partial sum in each task is all it takes.
    """
    start = F.trunc(day, "month") if unit == "month" else F.date_trunc("week", day).cast("date")
    return (lines.groupBy(entity, start.alias(unit))
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum(quantity).alias(f"sum_{quantity}"),
                 F.sum(money).cast("decimal(27,2)").alias(f"sum_{money}")))
