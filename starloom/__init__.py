"""starloom: a Spark-native retail warehouse.

Builds a star schema from raw sales and dimension tables (typed NULL filling,
conformed and audited dimensions, derived dimensions with reproducible keys,
daily aggregates, gap-filled moving averages), answers unit-sales reports over
it, and draws repeatable key-based samples. Every step is a Spark DataFrame
plan; see `starloom.jobs` for the named jobs and `starloom.plans` for the
entry points that write.
"""

from .spec import RETAIL, StarSpec

__all__ = ["RETAIL", "StarSpec"]
