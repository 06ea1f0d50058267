"""Data-quality operators: key uniqueness, orphan keys and warehouse laws."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityError(RuntimeError):
    """A check failed and the caller asked to stop on failures."""


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_check(tables: Mapping[str, DataFrame], checks: Sequence[tuple[str, str]]) -> DataFrame:
    """Whether each (table, column) identifies its rows.

    distinct_keys counts a NULL as one value, so one NULL key passes and two
    fail. Each check is one aggregate over its table (a distributed distinct
    count); the result has one row per check.
    """
    parts = []
    for table, column in checks:
        c = F.col(column)
        has_null = F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
        parts.append(
            tables[table]
            .agg(F.count(F.lit(1)).alias("row_count"),
                 (F.count_distinct(c) + has_null).cast("bigint").alias("distinct_keys"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                    "row_count", "distinct_keys",
                    (F.col("row_count") == F.col("distinct_keys")).alias("passed")))
    return _union_all(parts)


def orphan_keys(fact: DataFrame, links: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Non-NULL fact keys that match no dimension row, with their line counts.

    `links` holds (dimension name, fact key, dimension table, dimension key).
    Each link reads one column of the fact and counts its keys with a partial
    aggregate, so a hot key leaves each task as one row, and a task holds the
    keys of one dimension at a time. Only the per-key counts meet the dimension keys.
    """
    parts = []
    for name, fact_key, dim, key in links:
        lines = fact.select(F.col(fact_key).cast("bigint").alias("orphan_key")).where("orphan_key is not null")
        counts = lines.groupBy("orphan_key").agg(F.count(F.lit(1)).alias("line_count"))
        known = dim.select(F.col(key).cast("bigint").alias("orphan_key"))
        parts.append(counts.join(known, "orphan_key", "left_anti").select(F.lit(name).alias("dimension"), "orphan_key", "line_count"))
    return _union_all(parts)


def enforce(report: DataFrame, mode: str = "raise", label: str = "check") -> list:
    """Collect a small pass/fail report and stop on a failure in raise mode.

    Reports have one row per check, so collecting them is bounded.
    """
    rows = report.collect()
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed and mode == "raise":
        raise QualityError(f"{label} failed: {failed}")
    return rows
