"""Which items are bought together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one ticket that a task pairs with all its others.
SLICE = 500
# Pairs that a task makes and counts at once, so that their counts fit in its memory.
TASK_PAIRS = 4_000_000


def bought_together(lines: DataFrame, ticket: str, item: str, top: int = 10, slice_items: int = SLICE) -> DataFrame:
    """The `top` partners of every item: those on most tickets that also hold the item.

    A ticket's items count once, however many lines they have; ties go to the smaller
    partner. `confidence` is the share of the item's tickets that hold the partner, and
    `lift` is how much larger that is than the partner's share of all tickets. Lines without
    a ticket or item are left out.

    Each pair is made once, with the smaller item first, and counted before it is turned
    round. The items of a large ticket are cut into slices, so its pairs are made by many
    tasks; its items are repeated for each slice, not for each other item. The number of tasks
    follows the number of pairs, which grows faster than the lines that they are made from.
    """
    baskets = lines.select(F.col(ticket).alias("ticket"), F.col(item).alias("item")).dropna().distinct()
    items = baskets.groupBy("ticket").agg(F.count(F.lit(1)).alias("items"))
    total, made = items.agg(F.count(F.lit(1)), F.sum(F.col("items").cast("double") * F.col("items"))).first()
    tasks = max(1, math.ceil((made or 0) / TASK_PAIRS), int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = items.select("ticket", F.ceil(F.col("items") / slice_items).cast("int").alias("slices")).filter("slices > 1")
    sliced = baskets.join(sizes, "ticket", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    firsts = sliced.select("ticket", F.pmod(F.xxhash64("item"), F.col("slices")).cast("int").alias("slice"), F.col("item").alias("a"))
    seconds = sliced.select("ticket", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("item").alias("b"))
    firsts, seconds = (side.repartition(tasks, "ticket", "slice") for side in (firsts, seconds))
    pairs = firsts.join(seconds, ["ticket", "slice"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_tickets"))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "shared_tickets")
    both = both.select(F.col("p.a").alias("item"), F.col("p.b").alias("partner"), "shared_tickets")
    best = Window.partitionBy("item").orderBy(F.desc("shared_tickets"), "partner")
    ranked = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)

    held = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("tickets"))
    confidence = F.col("shared_tickets") / F.col("tickets")
    return (ranked.join(held, "item").join(held.select(F.col("item").alias("partner"), F.col("tickets").alias("partner_tickets")), "partner")
            .select(F.col("item").alias(item), "rank", F.col("partner").alias(f"partner_{item.split('_', 1)[-1]}"), "shared_tickets",
                    confidence.alias("confidence"), (confidence / (F.col("partner_tickets") / F.lit(total))).alias("lift")))
