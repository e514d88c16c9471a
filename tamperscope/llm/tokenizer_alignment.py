"""Align the tokens of two tokenizers over a corpus and count which of them meet.

Most groups of tokens that cover the same bytes are one token of each side with equal
bytes. Those are counted in vectors as long as the vocabulary; only other pairs are
aggregated by a shuffle.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.llm.arrays import ragged
from tamperscope.llm.components import frozen, stored
from tamperscope.llm.token_links import PAIR, counted, ranges, token_links
from tamperscope.llm.token_pieces import tokenizer_folder

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: The counts of so many pairs, the most frequent ones, go to every task; others are joined.
HEAD = 400_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "exact array<int>, exact_times array<bigint>, pairs array<bigint>, pair_times array<bigint>")


def _aligned(batches: Iterator[pa.RecordBatch], files: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    """Sizes and a digest of every text's groups, and its distinct links with how often each occurs."""
    links = token_links(*files)
    for batch in batches:
        for start, end, pieces, offsets in links.slices(batch["text"]):
            n = end - start
            doc = np.repeat(np.arange(n), np.diff(offsets))
            sums = [np.bincount(doc, links.counts[pieces, i], n).astype(np.int64) for i in range(5)]
            lost = sums[4] > 0
            sums = [np.where(lost, 0, some) for some in sums[:4]]
            shown = [links.shown[i] for i in pieces.tolist()]
            digests = ["" if gone or low == high else hashlib.sha256(b"".join(shown[low:high])[:-1]).hexdigest()
                       for gone, low, high in zip(lost, offsets, offsets[1:])]
            good = ~lost[doc]
            keys, times = counted(doc[good] << 32 | pieces[good], np.ones(np.count_nonzero(good), np.int64))
            doc, pieces = keys >> 32, keys & 0xFFFFFFFF
            sizes = np.diff(links.pair_ends)[pieces]
            at = ranges(links.pair_ends[pieces], sizes)
            pairs, pair_doc, pair_times = links.pairs[at], np.repeat(doc, sizes), links.times[at] * np.repeat(times, sizes)
            sizes = np.diff(links.exact_ends)[pieces]
            exact = links.exact[ranges(links.exact_ends[pieces], sizes)]
            # Tokens with equal bytes can also meet in a larger group.
            same = links.same[pairs // PAIR] == pairs % PAIR
            exact_keys, exact_times = counted(
                np.concatenate((np.repeat(doc, sizes), pair_doc[same])) << 32 | np.concatenate((exact, pairs[same] // PAIR)),
                np.concatenate((np.repeat(times, sizes), pair_times[same])))
            order = np.lexsort((pairs[~same], pair_doc[~same]))
            pairs, pair_doc, pair_times = pairs[~same][order], pair_doc[~same][order], pair_times[~same][order]
            first = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(pair_doc, prepend=-1))
            pair_times = np.add.reduceat(pair_times, first) if len(first) else pair_times
            exact_edges = np.searchsorted(exact_keys, np.arange(n + 1) << 32)
            pair_edges = np.searchsorted(pair_doc[first], np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(start, n), *map(pa.array, sums), pa.array(digests, pa.string()),
                 ragged((exact_keys & 0xFFFFFFFF).astype(np.int32), exact_edges, pa.int32()),
                 ragged(exact_times, exact_edges, pa.int64()),
                 ragged(pairs[first], pair_edges, pa.int64()), ragged(pair_times, pair_edges, pa.int64())],
                names=["doc_id", *COUNTS, "groups_sha256", "exact", "exact_times", "pairs", "pair_times"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's documents each link occurs; -1 - id stands for equal tokens."""
    vector, pairs, docs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.int64())], names=["link", "docs"])
    for batch in batches:
        found = np.bincount(batch["exact"].flatten().to_numpy(), minlength=len(vector))
        found[:len(vector)] += vector
        vector = found
        new = batch["pairs"].flatten().to_numpy()
        pairs, docs = counted(np.concatenate((pairs, new)), np.concatenate((docs, np.ones(len(new), np.int64))))
        if len(pairs) > 2_000_000:
            yield rows(pairs, docs)
            pairs, docs = pairs[:0], docs[:0]
    some = np.flatnonzero(vector)
    yield rows(-1 - some, vector[some])
    yield rows(pairs, docs)


def _valued(batches: Iterator[pa.RecordBatch], exact_docs: np.ndarray, best: np.ndarray,
            head: np.ndarray, head_docs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's sums over the links whose counts are known here, and the other links."""
    for batch in batches:
        n = len(batch)
        exact, pairs = batch["exact"], batch["pairs"]
        owner = np.repeat(np.arange(n), exact.value_lengths().to_numpy())
        ids, times = exact.flatten().to_numpy(), batch["exact_times"].flatten().to_numpy()
        found = exact_docs[ids]
        sums = np.bincount(owner, found * times, n), np.bincount(owner, (found == best[ids]) * times, n)
        owner = np.repeat(np.arange(n), pairs.value_lengths().to_numpy())
        ids, times = pairs.flatten().to_numpy(), batch["pair_times"].flatten().to_numpy()
        at = np.minimum(np.searchsorted(head, ids), max(len(head) - 1, 0))
        known = head[at] == ids if len(head) else np.zeros(len(ids), dtype=bool)
        found, some = head_docs[at[known]], times[known]
        sums = (sums[0] + np.bincount(owner[known], found * some, n),
                sums[1] + np.bincount(owner[known], (found == best[ids[known] // PAIR]) * some, n))
        edges = np.searchsorted(owner[~known], np.arange(n + 1))
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in ("row", "doc_id", *COUNTS, "groups_sha256")),
             *(pa.array(some.astype(np.int64)) for some in sums),
             ragged(ids[~known], edges, pa.int64()), ragged(times[~known], edges, pa.int64())],
            names=["row", "doc_id", *COUNTS, "groups_sha256", "count_sum", "n_best", "rest", "rest_times"])


def align_tokenizers(docs: DataFrame, tokenizer_json: str, piece_model: bytes, head: int = HEAD) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``docs`` has doc_id and text; other columns are ignored. Every text, with a space in
    front, is encoded by both tokenizers. Byte positions where tokens of both end cut them
    into groups, and the tokens of a group are linked. A link's count is the number of
    documents that have it; count_sum adds these up over all links, and n_best says how
    many links have the highest count of their first token. groups_sha256 is a digest of
    the groups as text. Null and empty texts, and those from whose tokens the text can't be
    put together again, have no tokens: zeros and an empty digest. Repeated rows stay and
    count as documents of their own. Long texts are aligned whole.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((tokenizer_json, piece_model))
    aligned = stored(docs.select(F.col("doc_id").cast("bigint"), "text")
                     .mapInArrow(lambda batches: _aligned(batches, files.value), ALIGNED)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = frozen(aligned.select("exact", "pairs").mapInArrow(_document_counts, "link bigint, docs bigint")
                    .groupBy("link").agg(F.sum("docs").alias("docs")))
    first = F.when(F.col("link") < 0, -1 - F.col("link")).otherwise(F.floor(F.col("link") / PAIR))
    # One row for each id of the first vocabulary.
    tops = counts.groupBy(first.alias("id")).agg(
        F.max("docs").alias("best"), F.coalesce(F.max(F.when(F.col("link") < 0, F.col("docs"))), F.lit(0)).alias("exact")).toPandas()
    size = int(tops["id"].max()) + 1 if len(tops) else 1
    best, exact = np.zeros(size, np.int64), np.zeros(size, np.int64)
    best[tops["id"]], exact[tops["id"]] = tops["best"], tops["exact"]
    pairs = counts.filter("link >= 0")
    common = pairs.orderBy(F.desc("docs"), "link").limit(head).toPandas().sort_values("link")
    known = spark.sparkContext.broadcast((exact, best, common["link"].to_numpy(), common["docs"].to_numpy()))
    valued = aligned.mapInArrow(
        lambda batches: _valued(batches, *known.value),
        "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "count_sum bigint, n_best bigint, rest array<bigint>, rest_times array<bigint>")
    if len(common) == head:
        valued = stored(valued, "valued-tokens")
        tops = spark.createDataFrame(tops[["id", "best"]])
        rest = (valued.select("row", F.explode(F.arrays_zip("rest", "rest_times")).alias("found"))
                .select("row", F.col("found.rest").alias("link"), F.col("found.rest_times").alias("times"))
                .join(pairs, "link").join(F.broadcast(tops), F.floor(F.col("link") / PAIR) == F.col("id"))
                .groupBy("row").agg(F.sum(F.col("times") * F.col("docs")).alias("more"),
                                    F.sum(F.when(F.col("docs") == F.col("best"), F.col("times"))).alias("more_best")))
        valued = (valued.join(rest, "row", "left")
                  .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
                  .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0))))
    return valued.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align two public tokenizers over the texts of ``documents``."""
    files = tokenizer_folder(tokenizers)
    with open(os.path.join(files, FIRST), encoding="utf-8") as first, open(os.path.join(files, SECOND), "rb") as second:
        return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), first.read(), second.read())
