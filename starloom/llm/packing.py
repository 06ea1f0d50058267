"""Packing documents into sequences of a fixed length by parallel best fit.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
then placed in supersteps, the longest first, shorter ones from step to step. In
each superstep pieces and open gaps are range-sorted by size and numbered within
each size; a sweep from the longest length down gives every length the smallest
gaps that hold it (its successors); pieces and gaps of one size that compete are
matched by their numbers; and the gaps are updated for the next superstep.
Pieces that no gap holds, and no updated gap will, open new sequences.

The sweep sees only how many pieces and gaps there are of each size, which is at
most one row for each possible size and task, whatever the corpus. Rows stay with
the executors: a size that a third of all pieces share is spread over many tasks.
Each superstep starts from a written table.

Null texts count as empty and repeated ids keep all their rows; an empty table
gives no pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pieces import tokenizer_memo
from .words import BLOCK, slices

# Each superstep takes lengths down to this share of the step before's.
BAND = 0.25
SMALLEST_BAND = 64

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
MOVE = "length long, low long, high long, gap long, gap_low long, gap_high long, per long"


def cut_to_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Encode whole texts, append `end_id`, and cut only what is longer than `size`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = tokenizer_memo(tokenizer, spaced=False)
        for batch in batches:
            for part in slices(batch, "text", 3 * BLOCK):
                counts, ids = memo(part.column("text"))
                ends = np.cumsum(counts + 1)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                n = -(-(counts + 1) // size)
                doc = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * size
                length = np.minimum(size, (counts + 1)[doc] - start)
                low = (ends - counts - 1)[doc] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(low.tolist(), (low + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECE)


def _numbered(column: str):
    """Number the rows of each size in a task; rows come sorted by size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            size = batch.column(column).to_numpy()
            first = np.flatnonzero(np.diff(size, prepend=-1))
            rank = np.arange(len(size)) - np.repeat(first, np.diff(first, append=len(size)))
            if size[0] == last:
                rank[:first[1] if len(first) > 1 else None] += seen
            last, seen = size[-1], int(rank[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(size), task)), pa.array(rank)], [*batch.schema.names, "task", "rank"])

    return run


def write_sorted(rows: DataFrame, column: str, tie: str, path: str) -> None:
    """Write rows range-sorted by a size, each with its rank among those of its size in its task."""
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", task long, rank long"
    rows.repartitionByRange(column, tie).sortWithinPartitions(column, tie).mapInArrow(_numbered(column), schema).write.parquet(path)


def read_sorted(spark: SparkSession, path: str, column: str) -> tuple[DataFrame, dict[int, int]]:
    """Rows with `number`, counted from 0 within each size, and how many each size has."""
    rows = spark.read.parquet(path)
    # A row for each size and task that has it.
    counts = rows.groupBy(column, "task").agg(F.count(F.lit(1)).alias("n")).collect()
    totals: dict[int, int] = {}
    before = []
    for size, task, n in sorted(map(tuple, counts)):
        before.append((size, task, totals.get(size, 0)))
        totals[size] = totals.get(size, 0) + n
    offsets = spark.createDataFrame(before, f"{column} long, task long, before long")
    numbered = rows.join(F.broadcast(offsets), [column, "task"]).withColumn("number", F.col("rank") + F.col("before"))
    return numbered.drop("task", "rank", "before"), totals


class _Gaps:
    """How many gaps there are of each size."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.counts = dict(counts)
        self.sizes = sorted(size for size, n in counts.items() if n)

    def add(self, size: int, n: int) -> None:
        if size and n:
            if not self.counts.get(size):
                insort(self.sizes, size)
            self.counts[size] = self.counts.get(size, 0) + n

    def fill(self, length: int, n: int) -> Iterator[tuple[int, int, int]]:
        """Put up to `n` pieces in the smallest gaps that hold them: (size, gaps taken, pieces)."""
        at = bisect_left(self.sizes, length)
        while n and at < len(self.sizes):
            size = self.sizes[at]
            take = min(self.counts[size], -(-n // (size // length)))
            put = min(n, take * (size // length))
            self.counts[size] -= take
            if not self.counts[size]:
                self.sizes.pop(at)
            n -= put
            yield size, take, put


def sweep(waiting: dict[int, tuple[int, int]], gaps: dict[int, int], size: int) -> tuple[list[tuple[int, ...]], int]:
    """Match pieces with gaps, longest pieces first, smallest gaps first.

    `waiting` has the range of numbers that still have no place, for each length. In one
    sweep a gap takes pieces of one length. What finds no gap waits for what this sweep
    leaves of gaps, if that has room for it; else it opens new sequences. Returns moves
    (pieces `low` to `high` of a length go, `per` in each, to gaps `gap_low` to `gap_high`
    of a size, or of new sequences where that is 0) and how many sequences open.
    """
    now, later, used = _Gaps(gaps), _Gaps({}), dict.fromkeys([0, *gaps], 0)
    moves = []

    def leave(gap: int, length: int, take: int, put: int, to: _Gaps) -> None:
        per = gap // length
        to.add(gap - per * length, take - 1)
        to.add(gap - (put - (take - 1) * per) * length, 1)

    def move(length: int, low: int, gap: int, take: int, put: int) -> None:
        key = 0 if gap == size else gap
        moves.append((length, low, low + put, key, used[key], used[key] + take, gap // length))
        used[key] += take
        leave(gap, length, take, put, later)

    for length in sorted(waiting, reverse=True):
        low, high = waiting[length]
        for gap, take, put in now.fill(length, high - low):
            move(length, low, gap, take, put)
            low += put
        rest = high - low
        for gap, take, put in list(later.fill(length, rest)):
            leave(gap, length, take, put, later)
            rest -= put
        if rest:
            move(length, low, size, -(-rest // (size // length)), rest)
            low += rest
        waiting[length] = low, high
    return moves, used[0]


def bands(size: int) -> Iterator[int]:
    """The shortest lengths that the supersteps take, down to 1 from then on."""
    low = size // 2
    while low > SMALLEST_BAND:
        yield low + 1
        low = int(low * BAND)
    while True:
        yield 1


def pack(pieces: DataFrame, path: str, size: int) -> DataFrame:
    """Give each piece (any columns, with `length` from 1 to `size`) a `sequence_id` and
    its `offset` there. `path` is a new shared folder for the tables between supersteps."""
    spark = pieces.sparkSession
    # Written first: range-sorting reads its input twice, and the row numbers must stay.
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/cut")
    write_sorted(spark.read.parquet(f"{path}/cut").select("row", "length"), "length", "row", f"{path}/pieces")
    rows, lengths = read_sorted(spark, f"{path}/pieces", "length")
    waiting = {length: (0, n) for length, n in lengths.items()}
    gaps, gap_counts, sequences, placed = None, {}, 0, []
    for step, least in enumerate(bands(size)):
        band = {length: numbers for length, numbers in waiting.items() if length >= least and numbers[0] < numbers[1]}
        if not band:
            if least == 1:
                break
            continue
        moves, opened = sweep(band, gap_counts, size)
        waiting.update(band)
        # About one move for each length and each size of gap.
        moves = F.broadcast(spark.createDataFrame(moves, MOVE))
        new = spark.range(opened).select(
            F.lit(0).cast("long").alias("gap"), F.lit(size).cast("long").alias("free"),
            (F.col("id") + sequences).alias("sequence_id"), F.col("id").alias("number"))
        open_gaps = new if gaps is None else gaps.select("gap", F.col("gap").alias("free"), "sequence_id", "number").unionByName(new)
        sequences += opened
        own = F.col("number") - F.col("low")
        moved = (rows.filter(F.col("length").between(min(band), max(band))).join(moves, "length")
                 .filter((F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
                 .select("row", "length", "gap", (F.col("gap_low") + F.floor(own / F.col("per"))).alias("number"),
                         (own % F.col("per")).alias("place")))
        (moved.join(open_gaps, ["gap", "number"])
         .select("row", "sequence_id", (size - F.col("free") + F.col("place") * F.col("length")).alias("offset"))
         .write.parquet(f"{path}/placed-{step}"))
        placed.append(f"{path}/placed-{step}")
        filled = open_gaps.join(moves.withColumnRenamed("gap", "to"), (F.col("gap") == F.col("to"))
                                & (F.col("number") >= F.col("gap_low")) & (F.col("number") < F.col("gap_high")), "left")
        held = F.least("per", F.col("high") - F.col("low") - (F.col("number") - F.col("gap_low")) * F.col("per"))
        rest = filled.select("sequence_id", (F.col("free") - F.coalesce(held * F.col("length"), F.lit(0))).alias("gap"))
        write_sorted(rest.filter("gap > 0"), "gap", "sequence_id", f"{path}/gaps-{step}")
        gaps, gap_counts = read_sorted(spark, f"{path}/gaps-{step}", "gap")
    if not placed:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return spark.read.parquet(f"{path}/cut").join(spark.read.parquet(*placed), "row").drop("row")


def packed_documents(docs: DataFrame, path: str, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut and pack `docs` (doc_id, text) into sequences of at most `size` tokens."""
    placed = pack(cut_to_pieces(docs, tokenizer, size, end_id), path, size)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
