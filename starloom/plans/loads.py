"""The record of what was built and loaded into a warehouse, and stored keys.

`<warehouse>/_loads` is a small Parquet table that only grows: a row when a build
starts and ends, when a load's tables are ready, and when it is published. Loads
belong to the build they follow, so after a rebuild earlier batches count as not
loaded. One writer works on a warehouse at a time.

`<warehouse>/_keys` holds the generated key of every value of a derived attribute,
so that a value keeps its key however its dimension grows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import assign_keys
from ..spec import RETAIL, StarSpec
from .model import RetailModel

BUILDING, BUILT, READY, DONE = "building", "built", "ready", "done"


class Event(NamedTuple):
    number: int
    event: str
    batch_id: str
    stage: str


class UnfinishedBuild(RuntimeError):
    """The warehouse's last build stopped; run the build again."""


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def events(spark: SparkSession, warehouse: str) -> list[Event]:
    """What happened since the last build started, in order; a few rows for each load."""
    path = f"{warehouse}/_loads"
    rows = sorted(Event(*r) for r in spark.read.parquet(path).select(*Event._fields).collect()) if exists(spark, path) else []
    starts = [i for i, r in enumerate(rows) if r.event == BUILDING]
    return rows[starts[-1]:] if starts else rows


def record(spark: SparkSession, warehouse: str, event: str, batch_id: str = "", stage: str = "") -> None:
    past = events(spark, warehouse)
    row = Event(past[-1].number + 1 if past else 0, event, batch_id, stage)
    (spark.createDataFrame([tuple(row)], "number long, event string, batch_id string, stage string")
     .coalesce(1).write.mode("append").parquet(f"{warehouse}/_loads"))


def stored_keys(spark: SparkSession, warehouse: str, model: RetailModel, spec: StarSpec = RETAIL) -> dict[str, DataFrame]:
    """(value, key) of each derived attribute: stored keys stay, and values that the raw
    dimension has gained are numbered after the highest."""
    out = {}
    for dd in spec.derived:
        path, current = f"{warehouse}/_keys/{dd.output_table}", model.value_keys(dd.output_table)
        if exists(spark, path):
            known = spark.read.parquet(path)
            highest = known.agg(F.max(dd.key_col)).first()[0]
            gained = current.join(known, dd.value_col, "left_anti")
            current = known.unionByName(assign_keys(gained, dd.value_col, dd.key_col, start=max(-1, highest if highest is not None else -1) + 1))
        out[dd.output_table] = current
    return out
