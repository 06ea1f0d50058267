"""Key-based sampling that keeps groups whole and repeats for a seed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import hash_bucket


def keep_one_bucket(df: DataFrame, key: str, buckets: int, seed: int | str = 0) -> DataFrame:
    """Rows whose key falls in bucket 0 of `buckets`: about 1/buckets of the keys.

    Every row of a key shares its fate, so a ticket is kept with all its lines.
    A pure filter: no shuffle, and it runs inside the scan's code-generated stage.
    """
    return df.where(hash_bucket(F.col(key), buckets, seed) == 0)


def drop_one_bucket(df: DataFrame, key: str, buckets: int, seed: int | str = 0) -> DataFrame:
    """Rows whose key falls outside bucket 0: about (buckets-1)/buckets of the keys."""
    return df.where(hash_bucket(F.col(key), buckets, seed) != 0)
