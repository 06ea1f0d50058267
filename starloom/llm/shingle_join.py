"""Links between texts that have at least 80% of their five-word shingles in common, exactly.

Two sets link if 100 times the size of their intersection is at least SHARE times that of
their union. Sets of neighbouring size bands can then differ in few shingles, say k. The
shingles are dealt to more than k parts by their hash, and what a set has in one part is a
signature. As k differing shingles can spoil k parts at most, linked sets share a signature
with something in it. A set with something in k parts or fewer gives more signatures, of
finer parts, until that is no longer so; of two linked sets, one can't need them alone.

A passage that many texts share can fill a part of each, so that they all have one
signature. Such a crowded signature is left out for a set that has fewer of them than
parts which it is sure to share with a linked set, since a less crowded one then leads to
each link. What is left are sets that consist of common wording for the most part.

Texts with one signature are first compared with the one among them that shares most
signatures with others, and links make groups. Then only texts of different groups that
have a signature in common are pairs, so every link between groups is found, and a group of
copies costs no more than its size.

Before two texts are read, their numbers of shingles in each of CLASSES classes are
compared: first whether they are odd, within the join that makes the pairs, then the
numbers themselves. Each step between them stands for a differing shingle, so a pair with
too many of those can't link.

Letters A-Z are lower-cased, and words end at ASCII white space only. A text of one to four
words has itself as its only shingle. Texts without words link with nothing. Rows of one id
are one document. A row without an id links nothing, but gets the group of an equal text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .groups import components, sent_if_few
from .words import cut_words, mixed, slices, span_hashes, window_hashes

SHINGLE = 5
SHARE = 80
CROWD = 32               # more texts than this make a signature crowded
CLASSES = 1024           # a multiple of 64
_SPARE = 1.3             # parts for each shingle in which linked sets can differ

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_FINEST = 7              # at this level each shingle is a part


def _bands() -> np.ndarray:
    """The least size of each band; linked sets are in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] < 2**40:
        edges.append(max(edges[-1] + 1, edges[-1] * 100 // SHARE))
    return np.array(edges)


_EDGES = _bands()


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of each text's different shingles, in this order."""
    w = cut_words(texts)
    words = span_hashes(_LOWER[w.texts], w.start, w.end)
    n = np.diff(w.first)
    owner = np.repeat(np.arange(len(n)), n)
    windows = window_hashes(words, SHINGLE)
    whole = owner[:len(windows)] == owner[SHINGLE - 1:]
    owners, hashes = [owner[:len(windows)][whole]], [windows[whole]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(n == size)
        owners.append(short)
        hashes.append(window_hashes(words, size)[w.first[short]])
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))[:len(owner)]
    return owner[new], found[new]


def signatures(owner: np.ndarray, shingles: np.ndarray, texts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, signature and sureness of each part, from `shingle_sets`. Sureness is the number
    of parts that the text is sure to share with a linked one."""
    sizes = np.bincount(owner, minlength=texts)
    band = np.searchsorted(_EDGES, sizes, "right") - 1
    for step in (0, 1):  # among its like and smaller ones, or among larger ones
        meets = np.maximum(band - step, 0)
        smaller = _EDGES[meets + 1] - 1
        # Sets of x and at most 100 x / SHARE shingles differ in this many.
        differ = (smaller + smaller * 100 // SHARE) * (100 - SHARE) // (100 + SHARE)
        parts = np.ceil(_SPARE * (differ + 1)).astype(np.uint64)
        todo = (band >= step) & (differ > 0)
        for level in range(_FINEST + 1):
            mine = todo[owner]
            if not mine.any():
                break
            o, h = owner[mine], shingles[mine]
            part = h if level == _FINEST else ((h >> np.uint64(32)) * np.minimum(parts[o] << np.uint64(2 * level), np.uint64(2**31))) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, (o[1:] != o[:-1]) | (part[1:] != part[:-1])))
            held, text = np.add.reduceat(mixed(h), first), o[first]
            kind = (meets[text] * (_FINEST + 1) + level).astype(np.uint64)
            sure = np.bincount(text, minlength=texts) - differ
            # The last bits tell the kind of a signature.
            yield text, mixed(held + mixed(part[first] + kind)) << np.uint64(10) | kind, sure[text]
            todo &= sure <= 0


def sketches(owner: np.ndarray, shingles: np.ndarray, texts: int) -> tuple[np.ndarray, list[bytes]]:
    """For each text, by 64 bits, in which classes it has an odd number of shingles, and the
    numbers themselves in a byte each, up to 255."""
    odd, numbers = np.zeros((texts, CLASSES // 64), np.int64), []
    cell = owner * CLASSES + (shingles % np.uint64(CLASSES)).astype(np.int64)
    for low in range(0, texts, 4096):
        high = min(texts, low + 4096)
        mine = cell[np.searchsorted(owner, low):np.searchsorted(owner, high)] - low * CLASSES
        counts = np.bincount(mine, minlength=(high - low) * CLASSES).reshape(-1, CLASSES)
        odd[low:high] = np.packbits(counts & 1 == 1, axis=1).view(np.int64)
        numbers += [row.tobytes() for row in np.minimum(counts, 255).astype(np.uint8)]
    return odd, numbers


def _may_link(steps, sizes):
    """Whether sets of `sizes` shingles in all can link if at least `steps` of them differ."""
    return (100 + SHARE) * steps <= (100 - SHARE) * sizes


def linked(texts_a: pa.Array, texts_b: pa.Array) -> np.ndarray:
    """Whether the texts of each row link."""
    (a, x), (b, y) = shingle_sets(texts_a), shingle_sets(texts_b)
    both = np.intersect1d(x ^ mixed(a.astype(np.uint64) + np.uint64(1)), y ^ mixed(b.astype(np.uint64) + np.uint64(1)), assume_unique=True, return_indices=True)[1]
    rows = len(texts_a)
    common = np.bincount(a[both], minlength=rows)
    union = np.bincount(a, minlength=rows) + np.bincount(b, minlength=rows) - common
    return (100 * common >= SHARE * union) & (common > 0)


def shingle_links(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id that links lead to) for each row of
    `docs` (doc_id, text). `path` is a new shared folder for the tables between steps."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, shingles = shingle_sets(part.column("text"))
                sizes = np.bincount(owner, minlength=part.num_rows)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
                upto = np.concatenate([[0], np.cumsum(sizes)])
                own = mixed(sums[upto[1:]] - sums[upto[:-1]] + sizes.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own.view(np.int64), mask=sizes == 0), pa.array(sizes)],
                                                 ["doc_id", "words", "n_shingles"])

    # Equal sets are one from here on, under the least id that has them.
    sets = stored(docs.mapInArrow(measure, "doc_id long, words long, n_shingles long"), "sets")
    named = stored(sets.filter("words is not null").groupBy("words").agg(F.min("doc_id").alias("id")).filter("id is not null"), "named")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id").to_numpy()
                for text, signature, sure in signatures(*shingle_sets(part.column("text")), part.num_rows):
                    yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(ids[text]), pa.array(sure.astype(np.int32))],
                                                     ["signature", "id", "sure"])

    texts = docs.join(sent_if_few(named.select(F.col("id").alias("doc_id")).distinct()), "doc_id", "left_semi")
    signed = texts.mapInArrow(sign, "signature long, id long, sure int")
    held = signed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("signature"))).filter("n > 1")
    # A crowded signature keeps a row for each text; the texts of any other make a short list.
    crowded = F.when(F.col("n") > CROWD, F.col("id"))
    lists = (held.groupBy("signature", crowded.alias("crowded")).agg(F.min("sure").alias("sure"), F.sort_array(F.collect_set("id")).alias("ids"))
             .filter("crowded is not null or size(ids) > 1")
             .groupBy(F.when(F.col("crowded").isNotNull(), F.col("signature")).alias("signature"), "ids").agg(F.max("sure").alias("sure")))
    lists = stored(lists, "lists")
    kind = F.col("signature").bitwiseAND(F.lit(1023))
    crowds = lists.filter("signature is not null").select("signature", F.col("ids")[0].alias("id"), "sure", kind.alias("kind"))
    common = crowds.groupBy("id", "kind").agg(F.count(F.lit(1)).alias("n"), F.min("sure").alias("sure")).filter("n >= sure").select("id", "kind")
    crowds = stored(crowds.join(common, ["id", "kind"], "left_semi").select("signature", "id"), "crowds")
    lists = lists.filter("signature is null").select("ids")

    rank = (lists.select(F.explode("ids").alias("id"), F.size("ids").alias("n")).union(crowds.select("id", F.lit(CROWD)))
            .groupBy("id").agg(F.sum("n").alias("met")))
    rank = stored(rank, "rank")
    odd = [f"odd{i}" for i in range(CLASSES // 64)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                bits, numbers = sketches(*sets, part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.bincount(sets[0], minlength=part.num_rows)), pa.array(numbers, pa.binary()),
                                                  *(pa.array(np.ascontiguousarray(b)) for b in bits.T)], ["id", "size", "numbers", *odd])

    met = stored(texts.join(sent_if_few(rank.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi"), "met")
    drawn = stored(met.mapInArrow(sketch, f"id long, size long, numbers binary, {', '.join(f'{b} long' for b in odd)}"), "drawn")

    def both_sides(pairs: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
        """Each pair (a, b) with columns of both; `rows` are keyed by their first column."""
        for side in ("a", "b"):
            pairs = pairs.join(rows.select(F.col(rows.columns[0]).alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs.select("a", "b", *[f"{c}_{side}" for c in columns for side in ("a", "b")])

    differing = lambda one, other: sum((F.bit_count(F.col(one(b)).bitwiseXOR(F.col(other(b)))) for b in odd), F.lit(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(f"numbers_{side}").to_pylist()), np.uint8).reshape(-1, CLASSES).astype(np.int16) for side in ("a", "b"))
                sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array(_may_link(np.abs(a - b).sum(axis=1), sizes)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                yield part.select(["a", "b"]).filter(pa.array(linked(part.column("text_a"), part.column("text_b"))))

    def alike(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that link."""
        pairs = stored(pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{name}_pairs")
        near = both_sides(pairs, drawn, ["size", *odd]).filter(_may_link(differing(lambda b: f"{b}_a", lambda b: f"{b}_b"), F.col("size_a") + F.col("size_b")))
        near = stored(both_sides(near.select("a", "b"), drawn, ["size", "numbers"]).mapInArrow(count, "a long, b long"), f"{name}_near")
        return stored(both_sides(near, met, ["text"]).mapInArrow(compare, "a long, b long"), f"{name}_links")

    lists = stored(lists.withColumn("list", F.xxhash64("ids")), "numbered")
    ranked = lists.select("list", F.explode("ids").alias("id")).union(crowds).join(sent_if_few(rank), "id")
    centres = ranked.groupBy("list").agg(F.max(F.struct("met", "id")).alias("centre")).select("list", F.col("centre.id").alias("b"))
    members = lists.select("list", F.explode("ids").alias("a")).union(crowds)
    links = alike(members.join(centres, "list").select("a", "b"), "central")
    groups = components(links, f"{path}/groups")

    # What is left are pairs of different groups.
    group = F.coalesce("component", "id").alias("component")
    members = members.select("list", F.col("a").alias("id")).join(sent_if_few(groups.withColumnRenamed("node", "id")), "id", "left").select("list", "id", group)
    mixed_lists = members.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("list")
    apart = stored(members.join(mixed_lists, "list", "left_semi"), "apart")
    apart = stored(apart.join(drawn.drop("numbers"), "id"), "apart_drawn")
    other = apart.select(*[F.col(c).alias(f"other_{c}") for c in apart.columns])
    near = _may_link(differing(lambda b: b, lambda b: f"other_{b}"), F.col("size") + F.col("other_size"))
    pairs = apart.join(other, (F.col("list") == F.col("other_list")) & (F.col("component") < F.col("other_component")) & near)
    more = alike(pairs.select(F.col("id").alias("a"), F.col("other_id").alias("b")), "apart")
    if not more.isEmpty():
        stars = groups.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = components(stars.union(more), f"{path}/all_groups")
    found = stored(named.join(groups.withColumnRenamed("node", "id"), "id", "left").select("words", group), "found")
    return sets.join(found, "words", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
