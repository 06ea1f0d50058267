"""Naming written warehouse tables for SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(spark: SparkSession, name: str) -> str:
    """`database`.`name`: a qualified name never resolves to a session view."""
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(f"{spark.catalog.currentDatabase()}.{name}"):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(spark, name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"].rstrip("/")
    return None


def _same_location(a: str, b: str) -> bool:
    def strip(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p
    return strip(a) == strip(b)


def declare_tables(spark: SparkSession, folder: str, tables: Iterable[str],
                   replace: bool = False) -> list[str]:
    """Declare each `<folder>/<table>` as an external Parquet table of that name.

    Column names and types come from the written files. Declaring a table again
    over the same folder changes nothing. A table of that name over another
    folder is an error unless `replace` is set; replacing only drops the
    catalog entry, never the data.
    """
    declared = []
    for t in tables:
        path = f"{folder.rstrip('/')}/{t}"
        current = table_location(spark, t)
        if current is not None and not _same_location(current, path):
            if not replace:
                raise ValueError(f"table {t} already names {current}, not {path}")
            spark.sql(f"DROP TABLE {qualified(spark, t)}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(spark, t)} USING PARQUET "
                  f"LOCATION '{path}'")
        declared.append(t)
    return declared


def register_views(spark: SparkSession, folder: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Read each `<folder>/<table>` and name it as a session view."""
    out = {}
    for t in tables:
        df = spark.read.parquet(f"{folder.rstrip('/')}/{t}")
        df.createOrReplaceTempView(t)
        out[t] = df
    return out


def describe_tables(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """(table_name, column_count, row_count) per declared table, through the catalog."""
    parts = []
    for t in tables:
        df = spark.table(qualified(spark, t))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("column_count"),
            "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
