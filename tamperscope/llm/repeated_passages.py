"""Remove passages that occur more than once, by level-wise doubling of repeated windows.

A passage of WINDOW words can only occur twice if the half-length windows in it do. So
half-length windows are counted first, and only those found twice are extended to full
length and counted again. Of the half-length windows inside a full one, the one with the
smallest hash stands for all: both occurrences of a repeated window choose the same one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.llm.arrays import Texts, ragged, slices
from tamperscope.llm.components import stored

WINDOW = 35
_TOP = np.iinfo(np.uint64).max


def _sliding(values: np.ndarray, length: int, fold: np.ufunc, fill: int) -> np.ndarray:
    """fold over values[i:i + length] for every i; past the end counts as ``fill``."""
    done, result = 1, values
    while done < length:
        step = min(done, length - done)
        ahead = np.concatenate((result[step:], np.full(min(step, len(result)), fill, dtype=values.dtype)))
        result = fold(result, ahead)
        done += step
    return result


def _halves(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the half-length windows, the smallest inside each full window, the full windows' starts."""
    half = (window + 1) // 2
    hashes = np.full(len(texts.starts), _TOP, dtype=np.uint64)
    starts, found = texts.windows(half)
    hashes[starts] = found
    full, _ = texts.windows(window)
    return hashes, _sliding(hashes, window - half + 1, np.minimum, _TOP)[full], full


def _representatives(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """All occurrences of half-length windows that stand for a full one, per text."""
    span = window - (window + 1) // 2 + 1
    for batch in batches:
        for start, end, texts in slices(batch["text"]):
            hashes, smallest, full = _halves(texts, window)
            highest = np.zeros(len(hashes), dtype=np.uint64)
            highest[full] = smallest
            chosen = np.flatnonzero((_sliding(highest[::-1], span, np.maximum, 0)[::-1] == hashes) & (hashes < _TOP))
            yield pa.RecordBatch.from_arrays(
                [*(batch[name].slice(start, end - start) for name in ("owner", "tag")),
                 ragged(hashes[chosen].view(np.int64), np.searchsorted(chosen, texts.first), pa.int64())],
                names=["owner", "tag", "hashes"])


def _flat(column: pa.Array) -> np.ndarray:
    """All values of a list column of 64-bit hashes, each once."""
    return np.unique(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _extended(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Full windows whose half-length windows are repeated; texts without any need no second look."""
    for batch in batches:
        for start, end, texts in slices(batch["text"]):
            part = batch.slice(start, end - start)
            _, smallest, full = _halves(texts, window)
            going = _among(smallest, _flat(part["repeated"]))
            starts, hashes = texts.windows(window)
            offsets = np.searchsorted(starts[going], texts.first)
            counts, digests = _kept(texts, np.zeros(len(texts.starts), dtype=bool))
            open_texts = np.diff(offsets) > 0
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["owner"], part["tag"], pa.array(np.diff(texts.first), pa.int64()),
                 pa.array([None if later else digest for later, digest in zip(open_texts, digests)], pa.string()),
                 pa.array([text if later else None for later, text in zip(open_texts, part["text"].to_pylist())],
                          pa.string()),
                 ragged(hashes[going].view(np.int64), offsets, pa.int64())],
                names=["doc_id", "owner", "tag", "n_words", "kept_sha256", "text", "hashes"])


def _kept(texts: Texts, removed: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Removed words per text, and sha256 of the other words joined by one space."""
    keep = ~removed
    edges = np.zeros(len(texts.data) + 1, dtype=np.int8)
    edges[texts.starts[keep]] += 1
    edges[texts.ends[keep]] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    before = np.concatenate(([0], np.cumsum(keep)))
    owner_end = np.repeat(before[texts.first[1:]], np.diff(texts.first))
    gaps = texts.ends[keep & (before[1:] < owner_end)]
    touching = inside.copy()
    touching[gaps] = True
    data = texts.data.copy()
    data[gaps] = 32
    sizes = np.concatenate(([0], np.cumsum(touching)))[texts.offsets]
    plain = data[touching].tobytes()
    digests = [hashlib.sha256(plain[a:b]).hexdigest() for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist())]
    totals = np.concatenate(([0], np.cumsum(removed)))[texts.first]
    return np.diff(totals), digests


def _cleaned(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in slices(batch["text"]):
            part = batch.slice(start, end - start)
            starts, hashes = texts.windows(window)
            found = starts[_among(hashes, _flat(part["repeated"]))]
            change = np.zeros(len(texts.starts) + 1, dtype=np.int64)
            change[found] += 1
            np.subtract.at(change, found + window, 1)
            counts, digests = _kept(texts, np.cumsum(change[:-1]) > 0)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["n_words"], pa.array(counts, pa.int64()), pa.array(digests)],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def _repeated(found: DataFrame) -> DataFrame:
    """Per text (owner, tag), those of its ``hashes`` that occur twice or more anywhere."""
    single = found.select("owner", "tag", F.explode("hashes").alias("hash"))
    twice = single.groupBy("hash").agg(F.count("*").alias("times")).filter("times > 1").select("hash")
    return (single.join(twice, "hash", "left_semi").groupBy("owner", "tag")
            .agg(F.collect_set("hash").alias("repeated")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256.

    A word goes if it lies in a window of ``window`` words that also starts elsewhere, in
    the same text or another; every occurrence goes. Null and empty texts have no words;
    texts shorter than a window lose none; repeated rows remove each other. Texts are
    known by doc_id and a hash, so repeated ids do no harm. Windows are compared by
    64-bit hashes.
    """
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("owner"), F.hash("text").alias("tag"))
    first = stored(rows.mapInArrow(lambda batches: _representatives(batches, window),
                                   "owner bigint, tag int, hashes array<bigint>"), "windows")
    looked = stored(rows.join(_repeated(first), ["owner", "tag"], "left").mapInArrow(
        lambda batches: _extended(batches, window),
        "doc_id bigint, owner bigint, tag int, n_words bigint, kept_sha256 string, text string, hashes array<bigint>"),
        "passages")
    later = looked.filter("text is not null")
    cleaned = (later.select("doc_id", "owner", "tag", "n_words", "text").join(_repeated(later), ["owner", "tag"], "left")
               .mapInArrow(lambda batches: _cleaned(batches, window),
                           "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"))
    done = looked.filter("text is null").select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept_sha256")
    return done.unionByName(cleaned)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of ``documents`` that lie in passages of 35 words found more than once."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
