"""Daily aggregates of the fact at a (day, entity) grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_mean(total: Column, count: Column, data_type: DecimalType) -> Column:
    """Mean of a decimal column as decimal(p+4, s+4), rounded half away from zero.

    The division runs at scale 20 and above, where an exact mean of values
    with few decimals can never sit so close to a rounding midpoint that
    rounding twice would change the last kept digit. It is slow, so the mean of a
    single value, which most groups of a fine grain hold, is that value.
    """
    out = DecimalType(min(38, data_type.precision + 4), min(38, data_type.scale + 4))
    return F.when(count == 1, total.cast(out)).otherwise((total / count.cast("decimal(20,0)")).cast(out))


def distinct_count(fact: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Exact number of distinct `column` values per group, as cnt_dist_<column>.

    Two aggregations: the distinct (group, value) pairs, shuffled by group and
    value so that a hot group's values still spread over all tasks, then a
    partially aggregated count per group. Rows carry only the group and one
    value, never the measures.
    """
    pairs = fact.select(*keys, column).distinct()
    return pairs.groupBy(*keys).agg(F.count(column).alias(f"cnt_dist_{column}"))


def daily_aggregate(fact: DataFrame, day: str, entity: str, count_col: str,
                    distinct: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Lines, exact distinct counts, sums and means per (day, entity).

    Output order: day, entity, count_<count_col>, cnt_dist_<c> for each
    distinct column, sum_<m> then avg_<m> for each measure. Types follow
    Spark's sum and avg: sum(int|bigint) -> bigint, avg(int|bigint) -> double,
    sum(decimal(p,s)) -> decimal(p+10,s), mean of decimal(p,s) ->
    decimal(p+4,s+4) rounded half away from zero. Decimal means are the
    group's sum divided by its count, so each measure needs one aggregation
    buffer instead of two.

    Plan: the plain aggregates are one partially aggregated group-by; each
    exact distinct count is its own skinny aggregation (`distinct_count`). This
    avoids Spark's expand of every line once per distinct column with all
    measures attached. A group's least and greatest value tell whether it has
    none, one or at least two, so only counts above two are joined to the groups.
    At a fine grain those are few, and the wide rows need no sorting for them.

    Lines without a day or entity belong to no group.
    """
    keys = [day, entity]
    types = {f.name: f.dataType for f in fact.schema.fields}
    aggs: list[Column] = [F.count(count_col).alias(f"count_{count_col}")]
    aggs += [F.sum(m).alias(f"sum_{m}") for m in measures]
    for m in measures:
        if isinstance(types[m], DecimalType):
            aggs.append(F.count(m).alias(f"_n_{m}"))
        else:
            aggs.append(F.avg(m).alias(f"avg_{m}"))
    for c in distinct:
        aggs += [F.min(c).alias(f"_least_{c}"), F.max(c).alias(f"_greatest_{c}")]
    out = fact.dropna(subset=keys).groupBy(*keys).agg(*aggs)
    for c in distinct:
        many = distinct_count(fact, keys, c).where(F.col(f"cnt_dist_{c}") > 2)
        out = out.join(many.hint("shuffle_hash"), keys, "left")
    cols = [F.col(day), F.col(entity), F.col(f"count_{count_col}")]
    for c in distinct:
        least, greatest = F.col(f"_least_{c}"), F.col(f"_greatest_{c}")
        few = F.when(least.isNull(), 0).when(least == greatest, 1).otherwise(2)
        cols.append(F.coalesce(F.col(f"cnt_dist_{c}"), few.cast("long")).alias(f"cnt_dist_{c}"))
    cols += [F.col(f"sum_{m}") for m in measures]
    for m in measures:
        if isinstance(types[m], DecimalType):
            cols.append(exact_mean(F.col(f"sum_{m}"), F.col(f"_n_{m}"), types[m])
                        .alias(f"avg_{m}"))
        else:
            cols.append(F.col(f"avg_{m}"))
    return out.select(*cols)


def approx_daily_aggregate(fact: DataFrame, day: str, entity: str, count_col: str,
                           distinct: Sequence[str], log_registers: int = 12) -> DataFrame:
    """Exact line counts with sketched distinct counts per (day, entity).

    Each count is a sketch merged across partitions, so there is no expand step and a
    single shuffle. A sketch lists its values' hashes until they are some hundreds and
    only then turns into 2**log_registers registers (about 1.6% error), so the many
    small groups of a daily grain stay small and their counts come out exact.
    """
    aggs: list[Column] = [F.count(count_col).alias(f"count_{count_col}")]
    aggs += [F.hll_sketch_estimate(F.hll_sketch_agg(c, log_registers)).alias(f"approx_dist_{c}") for c in distinct]
    return fact.groupBy(day, entity).agg(*aggs)


def unit_totals(rows: DataFrame, entity: str, quantity: str, as_key: str | None = None,
                lines: str | None = None) -> DataFrame:
    """Total units per entity (and optionally lines), from fact or daily rows.

    `quantity` is summed; `lines` (a column of line counts) is summed when
    given, otherwise each input row counts as one line.
    """
    key = F.col(entity).alias(as_key or entity)
    line_count = F.sum(lines) if lines else F.count(F.lit(1))
    return rows.groupBy(key).agg(F.sum(quantity).alias("sum_sold"),
                                 line_count.alias("line_count"))
