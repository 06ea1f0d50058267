"""Conforming dimensions to the fact, and auditing the rows the fact never uses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fill import fill_defaults


def referenced_keys(fact: DataFrame, fact_key: str, as_name: str) -> DataFrame:
    """Distinct values of one fact key, renamed to the dimension's key.

    The distinct is partially aggregated on the map side, so a hot key (one
    customer holding a third of all lines) leaves each task as a single row.
    """
    return fact.select(F.col(fact_key).alias(as_name)).distinct()


def conform_dimension(dim: DataFrame, keys: DataFrame, key: str,
                      drop: Iterable[str] = ()) -> DataFrame:
    """One row per referenced key: the dimension row(s) for it, or a placeholder.

    `keys` holds distinct referenced keys in a column named `key`. A key with no
    dimension row (an orphan, or -1 for a missing fact key) gets a row whose
    other columns are NULL; filling then labels it 'UNKNOWN'. The key leads the
    output columns. Dimension rows nobody references are left out.
    """
    joined = keys.join(dim, key, "left")
    drop = [c for c in drop if c in joined.columns]
    if drop:
        joined = joined.drop(*drop)
    return fill_defaults(joined, keys=[key])


def unreferenced_rows(dim: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Raw dimension rows whose key no fact line uses, unchanged.

    An anti join keeps rows with a NULL key, since NULL matches nothing.
    """
    return dim.join(keys, key, "left_anti")
