"""Near copies of documents, by consistent weighted sampling of their shingles.

A shingle is five lower-case words in a row; marks don't count. Its weight is how
often the text has it, times a factor for how few documents have it. Improved
consistent weighted sampling draws SAMPLES shingles from each text, so that two
texts draw the same one with a chance equal to their weighted Jaccard similarity.
Texts that agree in some set of samples (a band) are candidates, and a pair is
linked only if the similarity of the whole texts is SIMILAR or more. Linked texts
form classes.

Texts with the same words are one node from the start, so copies cost nothing
later. In a band, texts are compared not with each other but with the most
central texts, those that share bands with the most others; in a large group of
edited copies that is the text they came from. Short bands find groups, long
bands the finer groups within large ones. The number of comparisons so grows with
the number of texts, whatever the size of a group.

Texts with a common template can be in one band without being linked to its central
texts, though two of them are near copies. So where a band still has several groups,
its texts are searched once more, exactly: if shingles are put in order from the rarest
to the most frequent, the first one that two near copies share comes so early in both
that what follows can make up the common weight. Only pairs of different groups with
such a shingle are compared.

A text of one to four words has itself as its only shingle. A text without words
(null, empty, only marks) is in a class of its own. Repeated ids keep all their
rows. A row without an id joins the class of a text with the same words, if any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import components, sent_if_few
from .words import SPACE_OR_MARK, cut_words, mixed, slices, span_hashes, window_hashes

SHINGLE = 5
SIMILAR = 0.8
SAMPLES = 32
BANDS = [(4, 16), (8, 16)]   # so many samples in a band, and so many bands
CENTRES = 4                  # central texts of a band, each from its own share of the members

# Rare shingles weigh up to this much more than one that every document has. It is small
# because in a large group of edited copies the common wording is the group's own text.
RARITY = 0.1
SLOTS = 1 << 20              # counters of documents by a shingle's hash
_PARTS = 16                  # a task sends its counters in so many rows

_RNG = np.random.Generator(np.random.PCG64(41))
_TURNS = _RNG.integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
# The three random numbers of a shingle in a sample are read from tables by 16 bits of a hash each.
_R = _RNG.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_RNG.gamma(2, 1, 1 << 16)).astype(np.float32)
_SHIFT = _RNG.random(1 << 16).astype(np.float32)
_SETS = [_RNG.choice(SAMPLES, size, replace=False) for size, n in BANDS for _ in range(n)]


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and count of each different shingle, by owner, and each text's own hash
    (0 for a text without words)."""
    w = cut_words(pc.utf8_lower(pc.fill_null(texts, "")), SPACE_OR_MARK)
    n = np.diff(w.first)
    owner = np.repeat(np.arange(len(texts)), n)
    words = span_hashes(w.texts, w.start, w.end)
    place = (np.arange(len(words)) - w.first[:-1][owner]).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words + place * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)])
    own = np.where(n > 0, mixed(sums[w.first[1:]] - sums[w.first[:-1]]) | np.uint64(1), 0).astype(np.uint64)
    windows = window_hashes(words, SHINGLE)
    whole = owner[:len(windows)] == owner[SHINGLE - 1:]
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    owners, hashes = np.concatenate([owner[:len(windows)][whole], short]), np.concatenate([windows[whole], own[short]])
    codes, keys = pd.factorize(hashes ^ mixed(owners.astype(np.uint64) + np.uint64(1)))
    at = np.empty(len(keys), np.int64)
    at[codes] = np.arange(len(codes))
    order = np.argsort(owners[at], kind="stable")
    at = at[order]
    return owners[at], hashes[at], np.bincount(codes, minlength=len(keys))[order], own


def document_counts(docs: DataFrame, path: str) -> tuple[np.ndarray, int]:
    """About how many documents have a shingle, by slot of its hash, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                counts += np.bincount((shingles(part.column("text"))[1] >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
                rows += part.num_rows
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_PARTS), pa.int32()), pa.array([rows] * _PARTS, pa.int64()), pa.array([c.tobytes() for c in np.split(counts, _PARTS)])],
                ["part", "rows", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for part, rows, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total = totals.setdefault(part, [0, np.zeros(SLOTS // _PARTS, np.int64)])
                total[0] += rows
                total[1] += np.frombuffer(counts, np.int64)
        for part, (rows, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([rows], pa.int64()), pa.array([counts.tobytes()])], ["part", "rows", "counts"])

    schema = "part int, rows long, counts binary"
    docs.select("text").mapInArrow(count, schema).write.option("compression", "zstd").parquet(path)
    parts = docs.sparkSession.read.parquet(path).repartition(_PARTS, "part").mapInArrow(add, schema).orderBy("part").collect()
    if not parts:
        return np.zeros(SLOTS, np.int64), 0
    counts = np.concatenate([np.frombuffer(p["counts"], np.int64) for p in parts])
    # What any slot has by chance says nothing about a shingle.
    return np.maximum(0, counts - int(counts.mean())), parts[0]["rows"]


def log_factors(counts: np.ndarray, rows: int) -> np.ndarray:
    """The logarithm of each slot's factor, from 1 for a shingle of all documents to 1 + RARITY."""
    return np.log1p(RARITY * (1 - np.log1p(np.minimum(counts, rows)) / np.log(max(2, rows + 1)))).astype(np.float32)


def signatures(owner: np.ndarray, hashes: np.ndarray, log_weights: np.ndarray, texts: int) -> np.ndarray:
    """SAMPLES numbers for each text; two texts share one exactly where they draw the same
    shingle at the same level of weight."""
    out = np.full((texts, SAMPLES), np.inf, np.float32)
    if len(owner):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        for k, turn in enumerate(_TURNS):
            bits = hashes * turn
            r = _R[(bits >> np.uint64(48)).astype(np.int64)]
            shift = _SHIFT[(bits >> np.uint64(32)).astype(np.int64) & 0xFFFF]
            level = np.floor(log_weights / r + shift) - shift + np.float32(1)
            out[owner[first], k] = np.minimum.reduceat(_LOG_C[(bits >> np.uint64(16)).astype(np.int64) & 0xFFFF] - r * level, first)
    return out


def _pairs_by_rare_shingles(texts: DataFrame, weigh: Callable[[pa.Array], tuple[np.ndarray, ...]], path: str) -> DataFrame:
    """Pairs (a, b) of `texts` (node, text, component) with different components, among them
    all that are SIMILAR."""
    spark = texts.sparkSession
    counts = spark.sparkContext.broadcast(document_counts(texts, f"{path}/apart_counts")[0].astype(np.int32))
    least = SIMILAR - 1e-5  # leaves room for rounding
    both = least / (1 + least)  # of the weight of two texts together, what SIMILAR ones have in common

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, hashes, weights, _ = weigh(part.column("text"))
                order = np.lexsort((hashes, counts.value[(hashes >> np.uint64(44)).astype(np.int64)], owner))
                owner, hashes, weights = owner[order], hashes[order], np.exp(weights[order].astype(float))
                total = np.bincount(owner, weights, part.num_rows)
                rest = np.cumsum(total)[owner] - np.cumsum(weights) + weights  # of this shingle and those after it
                early = np.flatnonzero(rest >= least * total[owner])
                own = part.select(["node", "component"]).take(pa.array(owner[early]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[early].view(np.int64)), *own.columns, pa.array(rest[early]), pa.array(total[owner[early]])],
                    ["shingle", "node", "component", "rest", "total"])

    early = texts.select("node", "component", "text").mapInArrow(rarest, "shingle long, node long, component long, rest double, total double")
    early.write.parquet(f"{path}/early")
    early = spark.read.parquet(f"{path}/early")
    largest = (early.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).filter("groups > 1"))
    early.join(largest, "shingle").withColumn("inside", F.col("component") == F.col("largest.component")).drop("largest", "groups").write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    # Members of a shingle's largest group meet only texts outside it. The lighter text of a
    # pair has the larger share in common, so fewer of its shingles count.
    sides = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    light = (met.filter(F.col("rest") >= 2 * both * F.col("total"))
             .select("shingle", F.explode(sides).alias("inside"), F.col("node").alias("a"), F.col("component").alias("group"),
                     F.col("rest").alias("light_rest"), F.col("total").alias("light_total")))
    return (light.join(met, ["shingle", "inside"])
            .filter((F.col("group") != F.col("component")) & (F.col("light_total") <= F.col("total"))
                    & (F.least("rest", "light_rest") >= both * (F.col("total") + F.col("light_total"))))
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())


def near_copy_classes(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and `class_id` (the least doc_id of its class) for each row of `docs` (doc_id,
    text). `path` is a new shared folder for the tables between steps."""
    spark = docs.sparkSession
    sc = spark.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    factors = sc.broadcast(log_factors(*document_counts(docs, f"{path}/counts")))

    def weigh(texts: pa.Array) -> tuple[np.ndarray, ...]:
        owner, hashes, counts, own = shingles(texts)
        return owner, hashes, np.log(counts).astype(np.float32) + factors.value[(hashes >> np.uint64(44)).astype(np.int64)], own

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, hashes, weights, own = weigh(part.column("text"))
                drawn = signatures(owner, hashes, weights, part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(own.view(np.int64), mask=own == 0), pa.array([s.tobytes() for s in drawn])],
                    ["doc_id", "node", "drawn"])

    signed = stored(docs.mapInArrow(sign, "doc_id long, node long, drawn binary"), "signed")

    def cut_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                drawn = np.frombuffer(b"".join(batch.column("drawn").to_pylist()), np.uint32).reshape(-1, SAMPLES).astype(np.uint64)
                keys = []
                for i, columns in enumerate(_SETS):
                    key = np.full(len(drawn), i + 1, np.uint64)
                    for c in columns:
                        key = mixed(key * _TURNS[0] + drawn[:, c])
                    keys.append(key.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.tile(batch.column("node").to_numpy(), len(keys)))], ["band", "node"])

    nodes = signed.filter("node is not null").groupBy("node").agg(F.max("drawn").alias("drawn"), F.min("doc_id").alias("doc_id"))
    nodes = stored(nodes, "nodes")
    bands = stored(nodes.select("node", "drawn").mapInArrow(cut_bands, "band long, node long"), "bands")
    sizes = stored(bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "sizes")
    shared = stored(bands.join(sizes, "band"), "shared")
    central = stored(shared.groupBy("node").agg(F.sum("n").alias("others")), "central")
    rank = F.struct("others", "node")
    share = F.pmod(F.xxhash64("band", "node"), F.lit(CENTRES))
    centres = (shared.join(central, "node").groupBy("band")
               .agg(F.array(*[F.max(F.when(share == i, rank)) for i in range(CENTRES)]).alias("centres")))
    centres = stored(centres.select("band", F.explode("centres").alias("centre")).filter("centre is not null").select("band", "centre.*"), "centres")
    pairs = (shared.select("band", F.col("node").alias("a")).join(centres.withColumnRenamed("node", "b"), "band").filter("a != b")
             .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max(F.struct("others", "b")).alias("hub")))
    pairs = stored(pairs.select("a", "b", F.col("hub.others").alias("others"), F.col("hub.b").alias("hub")), "pairs")

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = shingles(part.column("text"))[3]
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), part.column("text")], ["node", "text"])

    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = nodes.join(sent_if_few(paired), "node", "left_semi").select("doc_id").distinct()
    texts = stored(docs.join(sent_if_few(ids), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(named, "node long, text string").dropDuplicates(["node"]), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                both, totals = [], np.zeros(part.num_rows)
                for side in ("text_a", "text_b"):
                    owner, hashes, weights, _ = weigh(part.column(side))
                    weights = np.exp(weights.astype(float))
                    totals += np.bincount(owner, weights, part.num_rows)
                    both.append((hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1)), owner, weights))
                (a, owner, x), (b, _, y) = both
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                common = np.bincount(owner[i], np.minimum(x[i], y[j]), part.num_rows)
                alike = pa.array(common >= SIMILAR * (totals - common))
                yield part.select([c for c in part.schema.names if not c.startswith("text_")]).filter(alike)

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    alike = lambda pairs, more="": (pairs.join(side("a"), "a").join(side("b"), "b").select(*pairs.columns, "text_a", "text_b")
                                    .mapInArrow(compare, f"a long, b long{more}"))
    links = stored(alike(pairs, ", others long, hub long"), "links")
    # In a large group each text links to many central ones. It is tied to the most central of
    # them, and so are the others; that connects the same texts with about a link for each.
    hubs = (links.groupBy(F.when(F.col("a") == F.col("hub"), F.col("b")).otherwise(F.col("a")).alias("node"))
            .agg(F.max(F.struct("others", "hub")).alias("top"), F.collect_set("hub").alias("hubs")))
    ties = (hubs.select(F.explode(F.array_append("hubs", F.col("node"))).alias("a"), F.col("top.hub").alias("b")).filter("a != b").distinct())
    linked = components(stored(ties, "ties"), f"{path}/groups")

    # Two texts alone in a band have been compared, and so has a band that is one group.
    grouped = (shared.filter("n > 2").join(linked, "node", "left")
               .select("band", "node", F.coalesce("component", "node").alias("component")))
    several = grouped.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b")
    apart = stored(grouped.join(several.select("band"), "band", "left_semi").select("node", "component").distinct(), "apart")
    apart = stored(texts.join(apart, "node"), "apart_texts")
    more = stored(alike(stored(_pairs_by_rare_shingles(apart, weigh, path), "more_pairs")), "more_links")
    if not more.isEmpty():
        stars = linked.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        linked = components(stars.union(more), f"{path}/all_groups")
    least = stored(nodes.join(linked, "node").groupBy("component").agg(F.min("doc_id").alias("class_id")), "classes")
    linked = linked.join(least, "component").select("node", F.col("class_id"))
    classes = stored(nodes.select("node", F.col("doc_id").alias("own")).join(linked, "node", "left")
                     .select("node", F.coalesce("class_id", "own").alias("class_id")), "class_of")
    return (signed.select("doc_id", "node").join(classes, "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
