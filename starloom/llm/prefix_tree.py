"""The tree of all beginnings that conversations share.

A node is a sequence of turns (role and text) with which a conversation begins; its
parent is the same sequence without the last turn, and the root is the empty one. The
tree shows what a training run would compute again and again, and so what it saves by
computing shared beginnings once.

Turns are replaced by checksums of 128 bits before they are shuffled, and a beginning's
checksum is made of those of its turns and their places. Nodes are named by the least
conversation that begins with them and their depth.

Totals over subtrees come from contracting the tree. Nodes with the same conversations
form a chain and become one. Then rounds of joins take away all leaves, adding what they
hold to their parents (rake), and nodes with one child, which is tied to the node above
(compress), until the root is left; a long or wide tree so needs few rounds. Afterwards
the nodes tied over get their totals from their child's, in reverse order. Each round is
written, so a lost executor costs one round at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = 16     # bits of an id within one list of ids
_NODE = ["key", "key2"]


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def subtree_totals(tree: DataFrame, path: str) -> DataFrame:
    """`leaves` and `total` over the subtree of every node of `tree` (id, parent, value: long).

    The root's parent is null; ids may be of any type. `path` is a new shared folder.
    """
    kids = tree.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("kids")).filter("id is not null")
    zero = F.lit(0).cast("long")
    # What nodes hold that were taken out between a node and its parent is kept in above_*.
    tree = _stored(tree.join(kids, "id", "left").select(
        "id", "parent", zero.alias("leaves"), F.col("value").alias("total"), zero.alias("above_leaves"), zero.alias("above_total"),
        F.coalesce("kids", zero).alias("kids")), f"{path}/tree0")
    both = ("leaves", "total")
    done, tied, step = [], [], 0
    while not tree.isEmpty():
        step += 1
        # A node that had children holds their leaves; any other is a leaf itself.
        leaf = F.col("kids") == 0
        final = tree.filter(leaf).withColumn("leaves", F.greatest("leaves", F.lit(1)))
        done.append(final.select("id", *both))
        raked = (final.filter("parent is not null").groupBy(F.col("parent").alias("id"))
                 .agg(F.count(F.lit(1)).alias("gone"), *[F.sum(F.col(c) + F.col(f"above_{c}")).alias(f"more_{c}") for c in both]))
        rest = tree.filter(~leaf).join(raked, "id", "left").select(
            "id", "parent", *[(F.col(c) + F.coalesce(f"more_{c}", zero)).alias(c) for c in both], "above_leaves", "above_total",
            (F.col("kids") - F.coalesce("gone", zero)).alias("kids"))
        # Of two neighbours in a chain one at most is taken out: heads under tails.
        heads = lambda node: F.xxhash64(F.lit(step), node) % 2 == 0
        out = (F.col("kids") == 1) & F.col("parent").isNotNull() & heads(F.col("id")) & ~heads(F.col("parent"))
        rest = _stored(rest.withColumn("out", F.coalesce(out, F.lit(False))), f"{path}/raked{step}")
        over = rest.filter("out").select(F.col("id").alias("parent"), F.col("parent").alias("over"),
                                         *[F.col(c).alias(f"over_{c}") for c in both], *[F.col(f"above_{c}").alias(f"far_{c}") for c in both])
        rest = _stored(rest.join(over, "parent", "left"), f"{path}/tied{step}")
        tied.append(rest.filter("over is not null").select(
            F.col("parent").alias("id"), F.col("id").alias("child"), *[(F.col(f"over_{c}") + F.col(f"above_{c}")).alias(f"more_{c}") for c in both]))
        tree = rest.filter("not out").select(
            "id", F.coalesce("over", "parent").alias("parent"), *both,
            *[(F.col(f"above_{c}") + F.coalesce(F.col(f"over_{c}") + F.col(f"far_{c}"), zero)).alias(f"above_{c}") for c in both], "kids")
    if not done:
        return tree.select("id", *both)
    totals = done[0]
    for more in done[1:]:
        totals = totals.union(more)
    for k, links in reversed(list(enumerate(tied))):
        if not links.isEmpty():
            found = links.join(totals.withColumnRenamed("id", "child"), "child").select(
                "id", *[(F.col(c) + F.col(f"more_{c}")).alias(c) for c in both])
            totals = totals.union(_stored(found, f"{path}/found{k}"))
    return totals


def _digests(lists: DataFrame) -> DataFrame:
    """The SHA-256 of each node's ids, comma-joined in order, from lists (key, key2, bucket, ids).

    The lists of one node are read one after another, so a node may end any number of
    conversations.
    """
    lists = lists.withColumn("alone", F.count(F.lit(1)).over(Window.partitionBy(*_NODE)) == 1)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for key, key2, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, key2) != node:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = (key, key2), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                             ["key", "key2", "ends"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], ["key", "key2", "ends"])

    several = (lists.filter(~F.col("alone")).repartition(*_NODE).sortWithinPartitions(*_NODE, "bucket").select(*_NODE, "ids")
               .mapInArrow(digest, "key long, key2 long, ends string"))
    return lists.filter("alone").select(*_NODE, F.sha2("ids", 256).alias("ends")).union(several)


def prefix_tree(turns: DataFrame, path: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of `turns` (conv_id, turn, role, text).

    conv_id, depth: the least conversation that begins with the node, and its turns;
    parent_conv_id: the same of its parent, null for the root; n_convs: conversations that
    begin with it; n_children; n_leaves: nodes without children in its subtree, itself
    included; saved_tokens: over its subtree, the bytes of each node's last turn times the
    conversations that needn't compute it again; ends_sha256: of the ids of the conversations
    that end there, in ascending order and comma-joined.

    Turns are ordered by `turn`, null first; turns of one number are in a fixed order. A null
    role or text is an empty one, and rows without a conv_id belong to no conversation.
    `conversations` (conv_id) may name more conversations, which have no turns; they end at the
    root. Without conversations there is no root. `path` is a new shared folder.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    narrow = (turns.filter("conv_id is not null")
              .select(conv_id, "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes")))
    placed = narrow.select("*", F.row_number().over(order).alias("depth"), F.lead(F.lit(True)).over(order).isNull().alias("last"))
    own = [F.xxhash64(c, "depth") for c in ("a", "b")]
    placed = placed.select("conv_id", "turn", "a", "b", "bytes", "depth", "last", own[0].alias("own"), own[1].alias("own2"))
    upto: list[Column] = [F.bit_xor(c).over(order.rowsBetween(Window.unboundedPreceding, 0)) for c in ("own", "own2")]
    begun = placed.select("conv_id", "depth", "last", "bytes", "own", "own2", upto[0].alias("key"), upto[1].alias("key2"))
    begun = begun.select("conv_id", "depth", "last", "bytes", "key", "key2", F.col("key").bitwiseXOR(F.col("own")).alias("up"),
                         F.col("key2").bitwiseXOR(F.col("own2")).alias("up2"))
    # Every conversation begins with the root, and one without turns ends there.
    ids = turns.filter("conv_id is not null").select(conv_id, F.lit(False).alias("last"))
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id is not null").select(conv_id, F.lit(True)))
    ids = ids.groupBy("conv_id").agg(F.min("last").alias("last"))
    zero = F.lit(0).cast("long")
    begun = begun.union(ids.select("conv_id", F.lit(0), "last", zero, zero, zero, F.lit(None).cast("long"), F.lit(None).cast("long")))

    # Lists hold ids of one range only, so none grows with the number of conversations.
    lists = (begun.groupBy(*_NODE, F.shiftright("conv_id", _BUCKET).alias("bucket"))
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("depth").alias("depth"), F.min("bytes").alias("bytes"),
                  F.min("up").alias("up"), F.min("up2").alias("up2"), F.array_sort(F.collect_list(F.when(F.col("last"), F.col("conv_id")))).alias("ends")))
    lists = _stored(lists, f"{path}/lists")
    nodes = lists.groupBy(*_NODE).agg(*[F.min(c).alias(c) for c in ("conv_id", "depth", "bytes", "up", "up2")], F.sum("n_convs").alias("n_convs"))
    nodes = _stored(nodes, f"{path}/nodes")
    above = nodes.select(F.col("key").alias("up"), F.col("key2").alias("up2"), F.struct("conv_id", "n_convs").alias("parent"))
    ends = _digests(lists.filter(F.size("ends") > 0).select(*_NODE, "bucket", F.array_join(F.col("ends").cast("array<string>"), ",").alias("ids")))
    nodes = (nodes.join(above, ["up", "up2"], "left").join(ends, _NODE, "left")
             .select("conv_id", "depth", "parent", "n_convs", "ends", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")))
    nodes = _stored(nodes, f"{path}/linked")

    # Nodes with the same least conversation and as many of them have the same ones: a chain.
    chain = F.struct("conv_id", "n_convs")
    chains = nodes.groupBy(chain.alias("id")).agg(F.min_by("parent", "depth").alias("parent"), F.sum("saved").alias("value"))
    chains = _stored(chains, f"{path}/chains")
    totals = subtree_totals(chains, f"{path}/contracted")
    below = (chains.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("below")))
    totals = totals.join(below, "id", "left").select("id.conv_id", "id.n_convs", "leaves", "total", "below")
    down = Window.partitionBy("conv_id", "n_convs").orderBy("depth")
    return nodes.join(totals, ["conv_id", "n_convs"]).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent.conv_id").alias("parent_conv_id"), "n_convs",
        F.when(F.lead(F.lit(True)).over(down).isNotNull(), 1).otherwise(F.coalesce("below", F.lit(0))).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("total") - F.sum("saved").over(down.rowsBetween(Window.unboundedPreceding, 0)) + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
