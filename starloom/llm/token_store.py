"""A compressed store of token ids, coded by a range asymmetric numeral system.

The store is a Parquet table with one row for each segment: some whole documents
in ascending order of their id. A segment has one static frequency table, shared
by its blocks of up to 2**18 ids. A block interleaves 1,024 coders that take the
ids in turn and share one stream of 16-bit words. At each checkpoint the states
of all its coders and their place in the stream are kept, so every stretch
between checkpoints can be decoded by itself, and a reader decodes all stretches
of a segment at once. A CRC-32 guards each segment's ids.

Null texts count as empty; a repeated document id keeps all its rows; an empty
table gives an empty store. Rows with a null id come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import tokenizer_memo
from .words import BLOCK, slices

SCALE = 16                # bits of the frequencies' sum
LANES = 1024              # interleaved coders of a block
STEPS = 256               # ids that each coder takes in a block
STRETCH = 128             # steps from one checkpoint to the next
SEGMENT_IDS = 2_000_000   # a segment ends with the document that reaches this

SEGMENT = ("part long, first_id long, ids_before long, n_ids long, doc_ids array<long>, "
           "doc_sizes array<long>, symbols binary, frequencies binary, states binary, "
           "places binary, words binary, crc32 long")


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and frequencies, 1 at least, that add up to 2**SCALE."""
    symbols, counts = np.unique(ids, return_counts=True)
    spare = (1 << SCALE) - len(symbols)
    if spare < 0:
        raise ValueError("a segment can hold at most 65,536 different ids")
    shares = 1 + counts * spare // max(1, counts.sum())
    shares[np.argmax(shares)] += (1 << SCALE) - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode(ids: np.ndarray) -> dict[str, bytes]:
    """Code ids; see the module's text for the layout."""
    if not len(ids):
        return dict.fromkeys(("symbols", "frequencies", "states", "places", "words"), b"")
    symbols, shares = frequencies(ids)
    code = np.full(-(-len(ids) // LANES) * LANES, np.argmax(shares), np.int64)
    number = np.zeros(int(symbols[-1]) + 1, np.int64)  # ids are places in a vocabulary, so small
    number[symbols] = np.arange(len(symbols))
    code[:len(ids)] = number[ids]
    # Rows are steps; blocks lie side by side, so all coders of a segment step together.
    rows = code.reshape(-1, LANES)
    blocks = -(-len(rows) // STEPS)
    steps = -(-len(rows) // blocks)
    grid = np.full((blocks * steps, LANES), np.argmax(shares), np.int64)
    grid[:len(rows)] = rows
    grid = np.ascontiguousarray(grid.reshape(blocks, steps, LANES).transpose(1, 0, 2))
    share = shares.astype(np.uint64)
    below = np.cumsum(share) - share
    spread = np.uint64(1 << SCALE) - share
    state = np.full((blocks, LANES), 1 << SCALE, np.uint64)
    full = np.zeros(grid.shape, bool)
    out = np.zeros(grid.shape, np.uint16)
    states = np.zeros((-(-steps // STRETCH), blocks, LANES), np.uint32)
    limits, divisors = share << np.uint64(16), share.astype(np.float64)
    for t in range(steps - 1, -1, -1):  # coders run backwards, so that readers run forwards
        g = grid[t]
        np.greater_equal(state, limits[g], out=full[t])
        out[t] = state
        state >>= full[t].astype(np.uint64) << np.uint64(4)
        # Doubles hold the quotient of a 32-bit and a 16-bit number exactly enough to cut it.
        whole = (state / divisors[g]).astype(np.uint64)
        state += whole * spread[g] + below[g]
        if t % STRETCH == 0:
            states[t // STRETCH] = state
    by_block = full.transpose(1, 0, 2)
    words = out.transpose(1, 0, 2)[by_block]
    sizes = by_block.reshape(blocks, steps, LANES).sum(2)
    before = (np.cumsum(sizes.ravel()) - sizes.ravel()).reshape(blocks, steps)
    return {"symbols": symbols.tobytes(), "frequencies": shares.astype(np.uint32).tobytes(), "states": states.tobytes(),
            "places": before[:, ::STRETCH].T.astype(np.int64).tobytes(), "words": words.tobytes()}


def decode(n: int, symbols: bytes, frequencies: bytes, states: bytes, places: bytes, words: bytes) -> np.ndarray:
    """The `n` ids of a segment."""
    if not n:
        return np.zeros(0, np.uint32)
    symbol, share = np.frombuffer(symbols, np.uint32), np.frombuffer(frequencies, np.uint32)
    owner = np.repeat(np.arange(len(symbol)), share)
    share = share.astype(np.uint64)
    below = np.cumsum(share) - share
    rows = -(-n // LANES)
    blocks = -(-rows // STEPS)
    steps = -(-rows // blocks)
    stretches = -(-steps // STRETCH)
    state = np.frombuffer(states, np.uint32).astype(np.uint64).reshape(stretches * blocks, LANES)
    place = np.frombuffer(places, np.int64).copy()
    stream = np.concatenate([np.frombuffer(words, np.uint16), np.zeros(1, np.uint16)]).astype(np.uint64)
    out = np.zeros((stretches, blocks, min(STRETCH, steps), LANES), np.int64)
    low = np.uint64((1 << SCALE) - 1)
    for t in range(out.shape[2]):
        if t and steps % STRETCH == t:  # the last stretch may be shorter
            state, place = state[:-blocks], place[:-blocks]
        if not len(state):
            break
        slot = state & low
        s = owner[slot]
        out.reshape(stretches * blocks, -1, LANES)[:len(s), t] = s
        state = share[s] * (state >> np.uint64(SCALE)) + slot - below[s]
        need = state < 1 << SCALE
        upto = np.cumsum(need, axis=1)
        word = stream[np.where(need, place[:, None] + upto - 1, len(stream) - 1)]
        state = np.where(need, state << np.uint64(16) | word, state)
        place = place + upto[:, -1]
    ids = out.transpose(1, 0, 2, 3).reshape(blocks, -1, LANES)[:, :steps].reshape(-1)[:n]
    return symbol[ids]


def _segments(tokenizer: str, end_id: int):
    """Turn sorted documents into coded segments, one in memory at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = tokenizer_memo(tokenizer, spaced=True)
        schema = None
        docs: list = []
        sizes: list[np.ndarray] = []
        parts: list[np.ndarray] = []
        state = {"part": None, "before": 0}

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            if state["part"] is None:
                state["part"] = -2**63 if docs[0] is None else docs[0]
            row = {"part": state["part"], "first_id": docs[0], "ids_before": state["before"], "n_ids": len(ids),
                   "doc_ids": list(docs), "doc_sizes": np.concatenate(sizes), **encode(ids), "crc32": zlib.crc32(ids.tobytes())}
            state["before"] += len(ids)
            docs.clear(), sizes.clear(), parts.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([
            ("part", pa.int64()), ("first_id", pa.int64()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())),
            *[(c, pa.binary()) for c in ("symbols", "frequencies", "states", "places", "words")], ("crc32", pa.int64())])
        for batch in batches:
            for piece in slices(batch, "text", 3 * BLOCK):
                counts, ids = memo(piece.column("text"))
                ends = np.cumsum(counts)
                parts.append(np.insert(ids, ends, end_id).astype(np.uint32))
                sizes.append(counts + 1)
                docs += piece.column("doc_id").to_pylist()
                if sum(map(len, parts)) >= SEGMENT_IDS:
                    yield segment()
        if docs:
            yield segment()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text of `docs` (doc_id, text), append `end_id` to each, and
    write the ids in ascending order of doc_id to a new store at `path`."""
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_segments(tokenizer, end_id), SEGMENT)
     .write.option("compression", "zstd").parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode(row["n_ids"], *(row[c] for c in ("symbols", "frequencies", "states", "places", "words")))
            if zlib.crc32(ids.tobytes()) != row["crc32"]:
                raise ValueError(f"damaged segment: its first document is {row['first_id']}")
            sizes = np.array(row["doc_sizes"], np.int64)
            ends = np.cumsum(sizes)
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(sizes), row["part"])),
                 pa.array(row["ids_before"] + ends - sizes), pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int64)))],
                ["doc_id", "part", "place", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read(batches):
        lists = batch.column("ids")
        bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
        crcs = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(np.diff(bounds).astype(np.int64)), pa.array(crcs, pa.int64())],
            ["doc_id", "part", "place", "n_tokens", "ids_crc32"])


def _placed(store: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace a document's place in its part by `start`, its place in the store."""
    # One row for each task that wrote the store.
    totals = store.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (docs.join(starts, "part").withColumn("start", F.col("before") + F.col("place"))
            .drop("part", "place", "before"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and the array `ids`."""
    store = spark.read.parquet(path)
    return _placed(store, store.mapInArrow(_read, "doc_id long, part long, place long, ids array<long>"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store; return doc_id, start, n_tokens and the ids' CRC-32 for each document."""
    store = spark.read.parquet(path)
    return _placed(store, store.mapInArrow(
        _digests, "doc_id long, part long, place long, n_tokens long, ids_crc32 long")
    ).select("doc_id", "start", "n_tokens", "ids_crc32")
