"""Laws a built warehouse must keep, checked against its raw inputs.

Every check is an aggregate over the tables involved and yields one
(check_name, passed) row; only those eleven rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fill import fill_defaults
from ..operators.quality import enforce
from ..operators.timeseries import activity_bounds, calendar_spine
from ..sources.parquet import RawTables
from ..spec import RETAIL, StarSpec


def _row(name: str, passed) -> DataFrame:
    return passed.select(F.lit(name).alias("check_name"),
                         F.coalesce(F.col("ok"), F.lit(False)).alias("passed"))


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def _side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates next to each other (an equi-join on a constant)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def warehouse_checks(spark: SparkSession, raw: RawTables, folder: str,
                     spec: StarSpec = RETAIL) -> DataFrame:
    t = {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in spec.warehouse_tables}
    fact_raw = raw[spec.fact_table]
    fact = t[spec.fact_output]
    filled = fill_defaults(fact_raw.select(*spec.fact_keys, spec.quantity_col),
                           keys=spec.fact_keys)
    rows = []

    rows.append(_row("fact_rows_kept", _side_by_side(_count(fact_raw, "a"), _count(fact, "b"))
                     .select((F.col("a") == F.col("b")).alias("ok"))))

    for d in spec.dimensions:
        dim = t[d.output_table]
        keys = filled.select(F.col(d.fact_key).alias(d.key)).distinct()
        per_key = dim.groupBy(d.key).agg(F.count(F.lit(1)).alias("n"))
        joined = keys.join(per_key, d.key, "full")
        rows.append(_row(f"one_row_per_key_{d.name}", joined.agg(
            F.coalesce(F.min(F.coalesce(F.col("n") == 1, F.lit(False)) & F.col(d.key).isNotNull()),
                       F.lit(True)).alias("ok"))))  # without keys there is nothing to break

    for d in spec.dimensions:
        raw_dim = raw[d.raw_table]
        audit = t[d.audit_table]
        dim_keys = t[d.output_table].select(d.key).distinct()
        matched = raw_dim.join(dim_keys, d.key, "left_semi")
        combined = matched.unionByName(audit)
        extra = combined.exceptAll(raw_dim)
        missing = raw_dim.exceptAll(combined)
        rows.append(_row(f"audit_partition_{d.name}",
                         _side_by_side(_count(extra, "e"), _count(missing, "m"))
                         .select(((F.col("e") == 0) & (F.col("m") == 0)).alias("ok"))))

    totals = [filled.agg(F.sum(spec.quantity_col).alias("q0")),
              fact.agg(F.sum(spec.quantity_col).alias("q1"))]
    for i, a in enumerate(spec.daily):
        totals.append(t[a.output_table].agg(F.sum("sum_ss_quantity").alias(f"q{i + 2}")))
    joined = _side_by_side(*totals)
    q = [F.coalesce(F.col(f"q{i}"), F.lit(0)) for i in range(len(totals))]
    agree = F.lit(True)
    for c in q[1:]:
        agree = agree & (c == q[0])
    rows.append(_row("units_agree", joined.select(agree.alias("ok"))))

    ma = t[spec.ma_output].select(spec.ma_entity, spec.date_col)
    store_daily = t[spec.daily_for(spec.ma_entity).output_table]
    spine = calendar_spine(activity_bounds(store_daily, spec.ma_entity, spec.date_col),
                           raw[spec.dimension("date").raw_table], spec.ma_entity, "d_date",
                           spec.date_col)
    extra = ma.exceptAll(spine)
    missing = spine.exceptAll(ma)
    rows.append(_row("series_gap_free", _side_by_side(_count(extra, "e"), _count(missing, "m"))
                     .select(((F.col("e") == 0) & (F.col("m") == 0)).alias("ok"))))

    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def validate_warehouse(spark: SparkSession, raw: RawTables, folder: str, mode: str = "raise",
                       spec: StarSpec = RETAIL) -> DataFrame:
    """Run the checks; raise on a failure unless `mode` is "warn"."""
    rows = enforce(warehouse_checks(spark, raw, folder, spec), mode, "warehouse invariants")
    return spark.createDataFrame([(r["check_name"], bool(r["passed"])) for r in rows],
                                 "check_name string, passed boolean")
