"""Enriching fact lines with columns looked up from a dimension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest lookup (measured bytes) shipped whole to every executor.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def measured_bytes(table: DataFrame) -> int:
    """The size of a table's rows: their number, at 8 bytes a field, and the bytes of all texts."""
    texts = [F.octet_length(f.name) for f in table.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    rows, *sizes = table.agg(F.count(F.lit(1)), *[F.sum(t) for t in texts]).first()
    return rows * 8 * (len(table.columns) + 2) + sum(size or 0 for size in sizes)


def bounded_broadcast(table: DataFrame, max_bytes: int | None = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark `table` for broadcast only when its measured size is under `max_bytes`.

    The measuring is one job over a dimension-sized table, so the decision rests on the
    data, not on a plan estimate. Above the bound the table is returned unmarked and the
    join is shuffled as usual.
    """
    if max_bytes is None or measured_bytes(table) > max_bytes:
        return table
    return F.broadcast(table)


def unique_lookup(dim: DataFrame, key: str, columns: Mapping[str, str], as_key: str) -> DataFrame:
    """One row per key holding `columns` (source -> output name).

    A key repeated in the dimension is collapsed to its smallest values, so a
    lookup can never multiply fact lines. The aggregation runs over the
    dimension, which is small next to the fact, and is partially aggregated.
    """
    grouped = dim.groupBy(F.col(key).alias(as_key))
    if len(columns) == 1:
        (src, dst), = columns.items()
        return grouped.agg(F.min(src).alias(dst))
    packed = F.min(F.struct(*[F.col(src).alias(dst) for src, dst in columns.items()]))
    return (grouped.agg(packed.alias("_v"))
            .select(as_key, *[F.col(f"_v.{dst}").alias(dst) for dst in columns.values()]))


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Mapping[str, str], defaults: Mapping[str, object] | None = None,
           max_broadcast_bytes: int | None = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Left-join `columns` of `dim` onto `fact` by key; missing keys get `defaults`.

    The row count of `fact` is unchanged. The lookup (one row per key, a few
    fixed-width columns) is broadcast when its measured size is under
    `max_broadcast_bytes`, so the fact is joined where it is read and never
    shuffled for it; a larger lookup falls back to a shuffled join.
    """
    table = bounded_broadcast(unique_lookup(dim, dim_key, columns, fact_key),
                              max_broadcast_bytes)
    out = fact.join(table, fact_key, "left")
    for name, value in (defaults or {}).items():
        dtype = out.schema[name].dataType
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(dtype)))
    return out
