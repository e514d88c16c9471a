"""Token ids in compact binary files that many readers can decode in parallel.

A file row holds consecutive documents of one part, the number of ids before them in the
part, their token counts and one payload. A payload is
a frequency table and independent blocks of BLOCK ids, compressed with a range asymmetric
numeral system. Every block has its start states, its offset in the data (a checkpoint to
start decoding from) and a checksum. All blocks advance together as numpy vectors.

Payload, little-endian: magic, ids, table size and blocks (4 x uint64); zlib-compressed
uint32 table; per block LANES uint64 states, then uint32 word count and uint32 crc32 of
its ids; uint32 data words.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.llm.token_pieces import json_column_encoder, tokenizer_folder
from tamperscope.session import run_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
LANES, STEPS = 256, 256
BLOCK = LANES * STEPS
#: A row is closed once its documents hold this many ids.
ROW_IDS = 2_000_000
MAGIC = 0x314B5054
SCALE = 20
_LOW = np.uint64(1 << 31)
_U32 = np.uint64(32)


def frequencies(ids: np.ndarray) -> np.ndarray:
    """How often each id occurs, scaled so that all add up to 2**SCALE and none that occurs is 0."""
    counts = np.bincount(ids)
    scaled = np.where(counts > 0, np.maximum(1, counts * ((1 << SCALE) - np.count_nonzero(counts)) // len(ids)), 0)
    scaled[counts.argmax()] += (1 << SCALE) - scaled.sum()
    return scaled.astype(np.uint32)


def pack(ids: np.ndarray) -> bytes:
    """Compress ids (below 2**SCALE / 2) into a payload; an empty array is allowed."""
    if not len(ids):
        return np.array([MAGIC, 0, 0, 0], dtype="<u8").tobytes()
    table = frequencies(ids)
    blocks = -(-len(ids) // BLOCK)
    filled = np.concatenate((ids, np.full(blocks * BLOCK - len(ids), ids[-1], dtype=ids.dtype)))
    steps = np.ascontiguousarray(filled.reshape(blocks, STEPS, LANES).transpose(1, 0, 2))
    share = table.astype(np.uint64)
    start = np.cumsum(share) - share
    state = np.full((blocks, LANES), _LOW)
    words = np.empty((STEPS, blocks, LANES), dtype=np.uint32)
    out = np.empty((STEPS, blocks, LANES), dtype=bool)
    for step in range(STEPS - 1, -1, -1):
        f = share[steps[step]]
        full = state >= (f << np.uint64(63 - SCALE))
        words[step], out[step] = state, full
        state = np.where(full, state >> _U32, state)
        times = state // f
        state = (times << np.uint64(SCALE)) + (state - times * f) + start[steps[step]]
    data = words.transpose(1, 0, 2)[out.transpose(1, 0, 2)]
    sums = [zlib.crc32(part.astype("<u4").tobytes()) for part in np.split(ids, range(BLOCK, len(ids), BLOCK))]
    packed_table = zlib.compress(table.astype("<u4").tobytes(), 1)
    return b"".join([np.array([MAGIC, len(ids), len(packed_table), blocks], dtype="<u8").tobytes(), packed_table,
                     state.astype("<u8").tobytes(), out.sum(axis=(0, 2)).astype("<u4").tobytes(),
                     np.array(sums, dtype="<u4").tobytes(), data.astype("<u4").tobytes()])


def unpack(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a payload, or only those of its blocks ``first`` to ``last`` - 1.

    Raises ValueError when the payload is not one or a block fails its checksum.
    """
    magic, total, table_size, blocks = (int(x) for x in np.frombuffer(payload, "<u8", 4))
    if magic != MAGIC:
        raise ValueError("not a token payload")
    if not total:
        return np.zeros(0, dtype=np.uint32)
    at = 32 + table_size
    table = np.frombuffer(zlib.decompress(payload[32:at]), "<u4")
    states = np.frombuffer(payload, "<u8", blocks * LANES, at).reshape(blocks, LANES)
    at += 8 * blocks * LANES
    counts, sums = np.frombuffer(payload, "<u4", 2 * blocks, at).reshape(2, blocks)
    data = np.concatenate((np.frombuffer(payload, "<u4", offset=at + 8 * blocks), np.zeros(1, np.uint32)))
    last = blocks if last is None else min(last, blocks)
    share = table.astype(np.uint64)
    start = np.cumsum(share) - share
    symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)
    state = states[first:last].astype(np.uint64)
    place = (np.cumsum(counts, dtype=np.int64) - counts)[first:last]
    found = np.empty((STEPS, last - first, LANES), dtype=np.uint32)
    mask = np.uint64((1 << SCALE) - 1)
    for step in range(STEPS):
        slot = state & mask
        ids = symbol[slot]
        found[step] = ids
        state = share[ids] * (state >> np.uint64(SCALE)) + slot - start[ids]
        short = state < _LOW
        reads = np.cumsum(short, axis=1)
        words = data[np.where(short, place[:, None] + reads - 1, len(data) - 1)]
        state = np.where(short, (state << _U32) | words, state)
        place = place + reads[:, -1]
    flat = found.transpose(1, 0, 2).reshape(-1)[:min(total, last * BLOCK) - first * BLOCK]
    for number, part in enumerate(np.split(flat, range(BLOCK, len(flat), BLOCK)), first):
        if zlib.crc32(part.astype("<u4").tobytes()) != sums[number]:
            raise ValueError(f"block {number} fails its checksum")
    return flat


_ROW = "part int, first bigint, n_ids bigint, doc_ids array<bigint>, counts array<bigint>, payload binary"


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = json_column_encoder(tokenizer)
    docs: list = []
    parts: list[np.ndarray] = []
    counts: list[np.ndarray] = []
    size = first = part = 0

    def row() -> pa.RecordBatch:
        ids = np.concatenate(parts)
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()),
            pa.array([docs], pa.list_(pa.int64())), pa.array([np.concatenate(counts)], pa.list_(pa.int64())),
            pa.array([pack(ids)], pa.binary())], names=["part", "first", "n_ids", "doc_ids", "counts", "payload"])

    for batch in batches:
        if not len(batch):
            continue
        part = batch["part"][0].as_py()
        for start, end, ids, offsets in encoder.slices(batch["text"]):
            some = np.diff(offsets)
            closed = np.full(len(ids) + len(some), END_ID, dtype=np.uint32)
            closed[np.arange(len(ids)) + np.repeat(np.arange(len(some)), some)] = ids
            edges = offsets + np.arange(len(offsets))
            low = 0
            while low < len(some):
                high = min(max(int(np.searchsorted(edges, edges[low] + ROW_IDS - size)), low + 1), len(some))
                parts.append(closed[edges[low]:edges[high]])
                counts.append(some[low:high] + 1)
                docs += batch["doc_id"].slice(start + low, high - low).to_pylist()
                size += len(parts[-1])
                if size >= ROW_IDS:
                    yield row()
                    docs, parts, counts, size, first = [], [], [], 0, first + size
                low = high
    if docs:
        yield row()


def write_tokens(docs: DataFrame, target: str, folder: str | None = None) -> None:
    """Encode every text, end it with END_ID and write all ids to ``target`` in doc_id order.

    A null text counts as empty. Rows without doc_id come first; repeated ids stay side by side.
    """
    with open(os.path.join(tokenizer_folder(folder), TOKENIZER), encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    (ordered.withColumn("part", F.spark_partition_id())
     .mapInArrow(lambda batches: _packed(batches, tokenizer.value), _ROW).write.parquet(target))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number in range(len(batch)):
            row = batch.slice(number, 1).to_pylist()[0]
            ids = unpack(row["payload"])
            ends = np.cumsum(row["counts"])
            starts = np.concatenate(([0], ends[:-1]))
            raw = ids.astype("<u4").tobytes()
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts, pa.int64()),
                 pa.array(row["counts"], pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_tokens(spark: SparkSession, target: str) -> DataFrame:
    """Decode the files: per document its place among all ids, token count and crc32."""
    rows = spark.read.parquet(target)
    totals = sorted(rows.groupBy("part").agg(F.sum("n_ids")).collect())
    befores, before = [], 0
    for part, total in totals:
        befores.append((part, before))
        before += total
    offsets = spark.createDataFrame(befores, "part int, before bigint")
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_ids", "counts", "payload", (F.col("before") + F.col("first")).alias("first"))
            .mapInArrow(_unpacked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def packed_token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of ``documents`` to files below the checkpoint folder and read them back."""
    target = run_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), target)
    return read_tokens(spark, target)
