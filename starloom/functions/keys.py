"""Generated surrogate keys for the distinct values of an attribute.

Known values are numbered 0..n-1 in the order of (md5(value), value); the
unknown label gets -1. The order depends only on the set of values, so a rerun
gives the same keys whatever the partitioning, and two tables that derive keys
from the same values agree.

The numbering is distributed: values are range-bucketed by the leading bits of
their digest (uniform, and monotone in the sort order), each bucket is numbered
by a window partitioned on the bucket, and per-bucket offsets come from a table
with one row per bucket. No step sees all values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import UNKNOWN_KEY, UNKNOWN_LABEL

_SPAN = 4294967296  # 16**8: range of the leading 8 hex digits


def assign_keys(values: DataFrame, value_col: str, key_col: str,
                unknown: str = UNKNOWN_LABEL, buckets: int = 64,
                start: int = 0) -> DataFrame:
    """Return distinct `value_col` values with a generated `key_col`.

    `values` may hold repeats and other columns. Keys of known values run from
    `start` upwards; `unknown` gets -1.
    """
    v = F.col(value_col)
    distinct = values.select(v).distinct()
    known = (distinct.where(v.isNotNull() & (v != F.lit(unknown)))
             .withColumn("_h", F.md5(v))
             .withColumn("_b", F.floor(
                 F.conv(F.substring("_h", 1, 8), 16, 10).cast("double")
                 * F.lit(buckets) / F.lit(_SPAN)).cast("int")))
    local = known.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_b").orderBy("_h", value_col)))
    sizes = known.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    # One row per bucket: the number of values in lower buckets.
    offsets = sizes.select(
        "_b",
        (F.sum("_c").over(Window.orderBy("_b")) - F.col("_c")).alias("_o"))
    numbered = (local.join(F.broadcast(offsets), "_b")
                .select(v, (F.col("_o") + F.col("_n") - 1 + F.lit(start)).cast("bigint")
                        .alias(key_col)))
    unknown_row = (distinct.where(v == F.lit(unknown))
                   .select(v, F.lit(UNKNOWN_KEY).cast("bigint").alias(key_col)))
    return numbered.unionByName(unknown_row)
