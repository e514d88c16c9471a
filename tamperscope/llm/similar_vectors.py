"""Links between similar vectors by cross-polytope hashing with fast Hadamard rotations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.llm.arrays import ragged
from tamperscope.llm.components import connected_components, frozen, stored
from tamperscope.operators.joins import sized_for_broadcast

#: At cosine 0.9 two vectors of 64 dimensions share a bucket with a chance of 99 %.
TABLES, HASHES = 5, 2
#: Vectors of a bucket that are compared in one go; larger buckets are split into blocks.
BLOCK = 1024
#: What the vectors that are compared with each other have in common.
GROUP = ["size", "table", "key", "low", "high"]


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of sign flips and a fast Hadamard transform.

    The number of columns is a power of two.
    """
    rng = np.random.default_rng(seed)
    for _ in range(3):
        vectors = vectors * rng.choice((-1.0, 1.0), vectors.shape[1])
        width = 1
        while width < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, width)
            vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(vectors), -1)
            width *= 2
        vectors = vectors / np.sqrt(vectors.shape[1])
    return vectors


def bucket_keys(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Buckets of unit vectors in each table, shape (n, tables, 1 + HASHES).

    A hash is the signed axis closest to the rotated vector. A vector lies in the bucket
    of its HASHES nearest axes, and in those where one of them is replaced by the second
    nearest (multiprobe).
    """
    n, dims = vectors.shape
    size = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :dims] = vectors
    keys = np.empty((n, tables, 1 + HASHES), dtype=np.int32)
    rows = np.arange(n)
    for table in range(tables):
        best, second = [], []
        for number in range(HASHES):
            turned = rotate(padded, table * HASHES + number)
            far = np.abs(turned)
            axes = np.argpartition(far, -2, axis=1)[:, -2:]
            swap = far[rows, axes[:, 0]] > far[rows, axes[:, 1]]
            first, other = np.where(swap, axes[:, 0], axes[:, 1]), np.where(swap, axes[:, 1], axes[:, 0])
            best.append(2 * first + (turned[rows, first] > 0))
            second.append(2 * other + (turned[rows, other] > 0))
        for probe in range(1 + HASHES):
            key = np.zeros(n, dtype=np.int64)
            for number in range(HASHES):
                key = key * (2 * size) + (second if probe == number + 1 else best)[number]
            keys[:, table, probe] = key % (2 ** 31 - 1)  # no change up to 16,384 dimensions
    return keys


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; not finite where there is none."""
    vectors = vectors.astype(np.float64)
    with np.errstate(all="ignore"):
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
        for dims in np.unique(lengths[lengths > 0]):
            part = batch.filter(pa.array(lengths == dims))
            stored = part["embedding"].flatten().to_numpy().reshape(len(part), -1)
            vectors = unit(stored)
            good = np.isfinite(vectors).all(axis=1)
            keys = bucket_keys(vectors[good])
            part, stored = part.filter(pa.array(good)), stored[good]
            yield pa.RecordBatch.from_arrays(
                [part["rep"], part["times"], pa.array([row.tobytes() for row in stored], pa.binary()),
                 ragged(keys.ravel(), np.arange(len(keys) + 1) * TABLES * (1 + HASHES), pa.int32())],
                names=["rep", "times", "vector", "keys"])


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Table and key of the first bucket that pairs of vectors share, from their keys (m, tables, probes)."""
    found = np.full((len(a), 2), -1, dtype=np.int64)
    for table in range(a.shape[1] - 1, -1, -1):
        for i in range(a.shape[2] - 1, -1, -1):
            shared = (a[:, table, i, None] == b[:, table]).any(axis=1)
            found[shared, 0], found[shared, 1] = table, a[shared, table, i]
    return found


def _compared(rows: dict[str, np.ndarray], table: int, key: int, least: float) -> pa.RecordBatch | None:
    """Links among the vectors of a bucket, or between its blocks ``low`` and ``high``."""
    vectors, reps, side = rows["vector"], rows["rep"], rows["block"]
    close = vectors @ vectors.T >= least
    if rows["low"][0] != rows["high"][0]:
        close &= side[:, None] != side[None, :]
    np.fill_diagonal(close, False)
    a, b = np.nonzero(np.triu(close))
    if not len(a):
        return None
    # Vectors can share several buckets; a link counts in the first one only.
    own = _first_meeting(rows["keys"][np.where(reps[a] < reps[b], a, b)], rows["keys"][np.where(reps[a] < reps[b], b, a)])
    own = (own == (table, key)).all(axis=1)
    links = (np.bincount(a[own], rows["times"][b[own]], len(reps)) + np.bincount(b[own], rows["times"][a[own]], len(reps)))
    root = reps.copy()
    while True:
        lower = np.minimum(root, np.where(close, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    some = close.any(axis=1)
    return pa.RecordBatch.from_arrays(
        [pa.array(reps[some]), pa.array(root[some]), pa.array(links[some].astype(np.int64))], names=["a", "b", "links"])


def _linked(batches: Iterator[pa.RecordBatch], least: float, kind: str) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each bucket; rows come sorted by GROUP. ``kind`` is the type of stored components."""
    held: pa.Table | None = None

    def groups(table: pa.Table, final: bool) -> tuple[list[pa.RecordBatch], pa.Table | None]:
        marks = np.stack([table[name].to_numpy() for name in GROUP])
        edges = np.concatenate(([0], np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1, [table.num_rows]))
        last = len(edges) - 1 if final else len(edges) - 2
        found = []
        for start, end in zip(edges[:last], edges[1:last + 1]):
            if end - start < 2:
                continue
            part = table.slice(start, end - start)
            rows = {name: part[name].to_numpy() for name in ("rep", "times", "block", "low", "high")}
            rows["vector"] = unit(np.frombuffer(b"".join(part["vector"].to_pylist()), dtype=kind).reshape(end - start, -1))
            rows["keys"] = np.array(part["keys"].combine_chunks().flatten()).reshape(end - start, TABLES, 1 + HASHES)
            result = _compared(rows, int(marks[1, start]), int(marks[2, start]), least)
            if result is not None:
                found.append(result)
        return found, None if final else table.slice(edges[last])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        found, held = groups(table, False) if table.num_rows else ([], held)
        yield from found
    if held is not None and held.num_rows:
        yield from groups(held, True)[0]


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id and embedding. Two vectors are linked when they share a bucket
    and their cosine, in double precision, is at least ``least``. Equal vectors are
    hashed once and counted as often as they occur, repeated rows included. Vectors that
    are null, zero, of another length, or hold null or non-finite components have no
    links. component_id is the smallest vec_id reachable over links. Large buckets are
    split into blocks that are compared with each other in separate tasks.
    """
    prints = [F.xxhash64("embedding").alias("print_a"), F.xxhash64(F.lit(1), "embedding").alias("print_b")]
    usable = (F.col("embedding").isNotNull() & (F.size("embedding") > 0)
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding", *prints, F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = stored(rows.filter("usable and vec_id is not null").groupBy("print_a", "print_b").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("times"), F.any_value("embedding").alias("embedding")), "vectors")
    kind = "float32" if dict(classes.dtypes)["embedding"] == "array<float>" else "float64"
    hashed = (classes.select("rep", "times", "embedding")
              .mapInArrow(_hashed, "rep bigint, times bigint, vector binary, keys array<int>"))
    hashed = stored(hashed, "hashes")
    bucket = ["size", "table", "key"]
    met = hashed.select("*", F.octet_length("vector").alias("size"), F.posexplode("keys").alias("place", "key")).withColumn(
        "table", F.floor(F.col("place") / (1 + HASHES)).cast("int")).drop("place")
    large = (met.groupBy(*bucket).agg(F.count("*").alias("members")).filter(F.col("members") > BLOCK)
             .select(*bucket, F.ceil(F.col("members") / (BLOCK // 2)).cast("int").alias("blocks")))
    placed = (met.join(sized_for_broadcast(large), bucket, "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(*bucket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "rep", "times", "vector", "keys"))
    found = frozen(placed.repartition(*GROUP).sortWithinPartitions(*GROUP)
                   .mapInArrow(lambda batches: _linked(batches, least, kind), "a bigint, b bigint, links bigint"))
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    named = (classes.drop("embedding").join(links, "rep", "left").join(components, "rep", "left")
             .select("print_a", "print_b", F.lit(True).alias("usable"), F.coalesce("component", "rep").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("links")))
    return (rows.drop("embedding").join(named, ["print_a", "print_b", "usable"], "left")
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links at cosine 0.9 among all rows of ``embeddings``."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
