"""Byte-level BPE encoding and decoding; long texts are encoded in overlapping chunks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.llm.arrays import gives_back_memory
from tamperscope.llm.token_pieces import rank_column_encoder, tokenizer_folder

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Characters that a chunk owns, and those it shares with the next one.
CHUNK, OVERLAP = 50_000, 2_000
#: Here every way to pre-tokenise a text has a boundary, so neighbouring chunks meet here.
MEETING = r"[!-~][ \t-\r]"
_MEETING = re.compile(r"(?<=[!-~])[ \t-\r]")


def _binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column from the bytes of ``flat`` and byte offsets."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(flat))]).cast(pa.binary())


class Decoder:
    """Turns ids back into bytes by concatenating the bytes of every id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(token) for token in tokens], dtype=np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bytes, and the byte offset of every id and of the end."""
        sizes = self.sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return self.flat[np.arange(ends[-1]) + np.repeat(self.firsts[ids] - ends[:-1], sizes)], ends


def _own_part(text: str, number: int, last: bool) -> str:
    """What chunk ``number`` encodes: from its first meeting point to that of the next chunk."""
    start = _MEETING.search(text, 1).start() if number else 0
    return text[start:] if last else text[start:_MEETING.search(text, CHUNK + 1).start()]


@gives_back_memory
def _encoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    encoder, tokens = rank_column_encoder(ranks)
    decoder = Decoder(tokens)
    for batch in batches:
        if "number" in batch.schema.names:
            texts = pa.array(map(_own_part, batch["text"].to_pylist(), batch["number"].to_pylist(),
                                 batch["last"].to_pylist()), pa.large_string())
        else:
            texts = batch["text"]
        others = [name for name in batch.schema.names if name not in ("text", "last")]
        for start, end, ids, offsets in encoder.slices(texts):
            # A bounded number of rows at a time: ids and bytes together outweigh the text.
            step = max(1, (end - start) // 4)
            for low in range(0, end - start, step):
                edge = offsets[low:min(low + step, end - start) + 1]
                some = ids[edge[0]:edge[-1]]
                plain, ends = decoder.decode(some)
                edge = edge - edge[0]
                yield pa.RecordBatch.from_arrays(
                    [batch[name].slice(start + low, len(edge) - 1) for name in others]
                    + [_binary(some.view(np.uint8), edge * 4), _binary(plain, ends[edge])],
                    names=[*others, "ids", "decoded"])


def _joined(parts: str, field: str):
    """The binary ``field`` of all parts, one after the other."""
    return F.unhex(F.array_join(F.transform(parts, lambda part: F.hex(part[field])), ""))


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """One row per document: doc_id, ids (little-endian 32-bit) and the bytes decoded from them.

    ``ranks`` is the content of a .tiktoken file. Every text is encoded whole, without
    special tokens; null counts as empty; repeated rows stay repeated. A text of more than
    CHUNK characters becomes chunks that overlap by OVERLAP characters. Each chunk finds
    the meeting points in its two overlaps by itself, so chunks of one text are encoded in
    parallel and their ids only need to be put in order. A long text with a stretch of
    OVERLAP characters without a meeting point is encoded in one piece.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)
    length = F.char_length("text")
    chunked = F.coalesce((length > CHUNK) & (F.array_max(
        F.transform(F.split("text", MEETING), F.char_length)) < OVERLAP - 3), F.lit(False))
    rows = docs.select("doc_id", "text")
    whole = rows.filter(~chunked).mapInArrow(
        lambda batches: _encoded(batches, held.value), "doc_id bigint, ids binary, decoded binary")
    last = F.floor((length - OVERLAP - 1) / CHUNK).cast("int")
    chunks = (rows.filter(chunked)
              .select("doc_id", F.xxhash64("text").alias("copy"), "text", last.alias("final"),
                      F.explode(F.sequence(F.lit(0), last)).alias("number"))
              .select("doc_id", "copy", "number", (F.col("number") == F.col("final")).alias("last"),
                      F.substring("text", F.col("number") * CHUNK + 1, CHUNK + OVERLAP).alias("text"))
              .repartition("doc_id", "copy", "number")
              .mapInArrow(lambda batches: _encoded(batches, held.value),
                          "doc_id bigint, copy bigint, number int, ids binary, decoded binary"))
    stitched = (chunks.groupBy("doc_id", "copy")
                .agg(F.array_sort(F.collect_set(F.struct("number", "ids", "decoded"))).alias("parts"),
                     F.count_if(F.col("number") == 0).cast("int").alias("times"))
                .select("doc_id", _joined("parts", "ids").alias("ids"), _joined("parts", "decoded").alias("decoded"),
                        F.explode(F.sequence(F.lit(1), "times")).alias("time")).drop("time"))
    return whole.unionByName(stitched)


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and of the bytes decoded from them."""
    with open(os.path.join(tokenizer_folder(folder), RANKS), "rb") as file:
        ranks = file.read()
    return encode_and_decode(docs, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_pair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"))
