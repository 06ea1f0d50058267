"""Type-driven NULL filling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
    StringType,
)

from ..spec import UNKNOWN_DATE, UNKNOWN_KEY, UNKNOWN_LABEL

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType)


def default_for(data_type, is_key: bool = False):
    """The literal that replaces NULL in a column of `data_type`, or None to leave it."""
    if is_key:
        return UNKNOWN_KEY
    if isinstance(data_type, _INTEGRAL + _FRACTIONAL + (DecimalType,)):
        return 0
    if isinstance(data_type, StringType):
        return UNKNOWN_LABEL
    if isinstance(data_type, DateType):
        return UNKNOWN_DATE
    return None


def filled(column: str, data_type, value) -> Column:
    c = F.col(column)
    if isinstance(data_type, _FRACTIONAL):
        # NaN counts as missing for floating columns.
        c = F.nanvl(c, F.lit(None).cast(data_type))
    return F.coalesce(c, F.lit(value).cast(data_type)).alias(column)


def fill_defaults(df: DataFrame, keys: Iterable[str] = (),
                  overrides: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULLs by typed defaults in one projection.

    `keys` become -1; other integers, decimals and floating columns 0 (NaN too);
    strings 'UNKNOWN' (an empty string stays empty); dates 1990-01-01. Boolean,
    timestamp and nested columns are left as they are. `overrides` maps a column
    to its own fill value.
    """
    keys = set(keys)
    overrides = dict(overrides or {})
    cols = []
    for f in df.schema.fields:
        value = overrides.get(f.name, default_for(f.dataType, f.name in keys))
        cols.append(F.col(f.name) if value is None else filled(f.name, f.dataType, value))
    return df.select(*cols)
