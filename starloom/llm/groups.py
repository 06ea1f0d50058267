"""Helpers for joins on ids and for groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FEW = 2_000_000


def sent_if_few(ids: DataFrame) -> DataFrame:
    """Rows of a few numbers each, marked to be sent to all tasks if there are at most FEW
    (some tens of MB); else the join shuffles."""
    return F.broadcast(ids) if ids.count() <= FEW else ids


def components(links: DataFrame, path: str) -> DataFrame:
    """`node` and `component` (the least node of its component) for every node of `links`
    (a, b: long). `path` is a new shared folder.

    In each round a node takes the least label among its neighbours' and then that
    label's own label, so labels travel twice as far each time. Each round is written,
    which cuts its lineage. No links give no rows.
    """
    spark = links.sparkSession
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    both.write.parquet(f"{path}/both")
    both = spark.read.parquet(f"{path}/both")
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    labels.write.parquet(f"{path}/0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{path}/{step}")
        # The least label around each node, then the label of the node that this label names.
        near = (both.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        moved = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        step += 1
        (moved.join(jump, "next", "left").select("node", F.least("next", F.coalesce("far", "next")).alias("component"),
                                                 F.col("component").alias("before"))
         .write.parquet(f"{path}/{step}"))
        done = spark.read.parquet(f"{path}/{step}")
        if done.filter("component != before").isEmpty():
            return done.select("node", "component")
