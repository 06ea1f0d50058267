"""Derived dimensions: distinct attribute values with generated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import assign_keys
from .enrich import bounded_broadcast
from ..spec import UNKNOWN_KEY, UNKNOWN_LABEL


def value_keys(dim: DataFrame, attribute: str, value_col: str, key_col: str) -> DataFrame:
    """Generated keys for every filled value of `attribute` in the whole dimension.

    Numbering the values of the raw dimension, not only those sales reference,
    makes a value's key independent of which sales have arrived: an incremental
    or streaming load never renumbers a value, and fact lines can be keyed from
    the dimension alone.
    """
    values = dim.select(F.coalesce(F.col(attribute), F.lit(UNKNOWN_LABEL)).alias(value_col))
    return assign_keys(values, value_col, key_col)


def derive_dimension(conformed: DataFrame, keys: DataFrame, attribute: str, value_col: str,
                     key_col: str) -> DataFrame:
    """Distinct filled values of `attribute` in `conformed`, with their keys.

    `keys` comes from `value_keys`; 'UNKNOWN' (the label of placeholder rows)
    is -1 whether or not the raw dimension holds it.
    """
    present = conformed.select(F.col(attribute).alias(value_col)).distinct()
    out = present.join(keys.select(value_col, key_col), value_col, "left")
    return out.select(value_col, F.coalesce(F.col(key_col), F.lit(UNKNOWN_KEY).cast("bigint"))
                      .alias(key_col))


def attach_key(dim: DataFrame, derived: DataFrame, attribute: str, value_col: str,
               key_col: str, as_col: str) -> DataFrame:
    """Add the derived key of `attribute` to a dimension as `as_col`.

    The attribute moves to the front (it is the join column) and the key goes
    last. The derived table has one row per value, so rows are not multiplied;
    it is broadcast when its measured size allows.
    """
    lookup = bounded_broadcast(
        derived.select(F.col(value_col).alias(attribute), F.col(key_col).alias(as_col)))
    out = dim.join(lookup, attribute, "left")
    return out.withColumn(as_col, F.coalesce(F.col(as_col), F.lit(UNKNOWN_KEY).cast("bigint")))
