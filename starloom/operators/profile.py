"""How complete each column of raw tables is, and what filling it would hide."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType

from ..functions.fill import default_for

_NUMBER = "decimal(38,2)"


def column_profile(tables: Mapping[str, DataFrame], keys: Iterable[str] = ()) -> DataFrame:
    """One row per column: rows, NULLs, exact distinct values, stored values equal to the
    default that `fill_defaults` would put in place of NULL, and the range as text.

    Columns are whole numbers, decimals of up to two places, dates or text; `keys` names those
    whose default is -1. An empty table has its rows too, with zeros and NULLs.

    All tables are read once. Equal values of a column are counted where they are read, so
    neither NULLs nor a default that fills a column make a large task, and the exact distinct
    count is the number of groups.
    """
    keys = set(keys)
    columns = [(name, f) for name, df in tables.items() for f in df.schema.fields]
    number = {(name, f.name): i for i, (name, f) in enumerate(columns)}

    def value(table, f):
        textual = isinstance(f.dataType, (StringType, DateType))
        return F.struct(F.lit(number[table, f.name]).alias("column"),
                        (F.lit(None) if textual else F.col(f.name)).cast(_NUMBER).alias("number"),
                        (F.col(f.name) if textual else F.lit(None)).cast("string").alias("text"))

    values = [df.select(F.explode(F.array(*[value(name, f) for f in df.schema.fields])).alias("v")).select("v.*")
              for name, df in tables.items()]
    counted = reduce(DataFrame.unionByName, values).groupBy("column", "number", "text").agg(F.count(F.lit(1)).alias("n"))

    about = counted.sparkSession.createDataFrame(
        [(i, name, f.name, isinstance(f.dataType, DecimalType), str(default_for(f.dataType, f.name in keys)))
         for i, (name, f) in enumerate(columns)],
        "column int, table_name string, column_name string, fractional boolean, fill string")
    # A column holds either numbers or text, so one of the two is always NULL.
    written = lambda n, text: F.coalesce(F.when(F.col("fractional"), n.cast("string")).otherwise(n.cast("decimal(38,0)").cast("string")), text)
    stored = F.col("number").isNotNull() | F.col("text").isNotNull()
    is_default = F.coalesce(F.col("number") == F.expr(f"try_cast(fill as {_NUMBER})"), F.col("text") == F.col("fill"), F.lit(False))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (counted.join(F.broadcast(about), "column", "right")
            .groupBy("column", "table_name", "column_name", "fractional")
            .agg(total("n").alias("row_count"), total(F.when(~stored, F.col("n"))).alias("null_count"),
                 F.count_if(stored).alias("distinct_count"), total(F.when(is_default, F.col("n"))).alias("default_count"),
                 *[f(c).alias(f"{end}_{c}") for end, f in (("min", F.min), ("max", F.max)) for c in ("number", "text")])
            .select("table_name", "column_name", "row_count", "null_count", "distinct_count", "default_count",
                    *[written(F.col(f"{end}_number"), F.col(f"{end}_text")).alias(f"{end}_value") for end in ("min", "max")]))
