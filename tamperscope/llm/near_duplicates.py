"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.llm.arrays import gives_back_memory, mix, ragged, shingles, slices
from tamperscope.llm.components import connected_components, frozen
from tamperscope.operators.joins import sized_for_broadcast

BANDS, ROWS = 24, 5
#: Bits of every signature slot in a sketch: two 64-bit words for the first bits of all slots, and so on.
SKETCH_BITS = 4
#: 64-bit words of the parity bits of a set.
PARITY_WORDS = 16
#: Buckets of up to this many texts are compared pair by pair, larger ones through hubs first.
PAIRWISE = 12
#: Ids of documents to leave out that are broadcast; more are joined by a shuffle.
MOST_CHANGED = 2_000_000


def superminhash(hashes: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures of the sets hashes[offsets[i]:offsets[i + 1]].

    Every element visits the slots in an order of its own; on its j-th visit it offers
    j plus a random fraction, so an element's offers are correlated and no slot stays
    empty. A set is done once all its slots hold less than the next visit could offer:
    after few visits for large sets, after all for a set of one.
    """
    sets = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    best = np.full((len(offsets) - 1, slots), np.iinfo(np.uint64).max, dtype=np.uint64)
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(hashes), 1))
    low = np.uint64(0xFFFFFFFF)
    for j in range(slots):
        draw = mix(hashes + np.uint64((j + 1) * 0x632BE59BD9B4E019 % 2 ** 64))
        pick = j + (((draw >> np.uint64(32)) * np.uint64(slots - j)) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(hashes))
        slot = order[rows, pick].astype(np.int64)
        order[rows, pick] = order[:, j]
        np.minimum.at(best.reshape(-1), sets * slots + slot, np.uint64(j << 32) | (draw & low))
        going = (best.max(axis=1) >= np.uint64((j + 1) << 32))[sets]
        if not going.any():
            break
        if not going.all():
            hashes, sets, order = hashes[going], sets[going], order[going]
    return best


def parities(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Parity bits of the sets hashes[offsets[i]:offsets[i + 1]], PARITY_WORDS words for each.

    Every element flips one bit, so two sets differ in at least as many elements as bits.
    For sets of up to about a thousand elements the two numbers are close.
    """
    words = np.zeros((len(offsets) - 1) * PARITY_WORDS, dtype=np.uint64)
    sets = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    word = (hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(words, sets * PARITY_WORDS + word.astype(np.int64), np.uint64(1) << (hashes & np.uint64(63)))
    return words


@gives_back_memory
def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in slices(batch["text"], lower=True):
            sets, offsets = shingles(texts, size)
            counts = np.diff(offsets)
            best = superminhash(sets, offsets, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), best.shape[:2]).copy()
            for row in range(ROWS):
                keys = mix(keys * np.uint64(31) + best[:, :, row])
            bits = np.zeros((len(counts), SKETCH_BITS, 128), dtype=np.uint8)
            for bit in range(SKETCH_BITS):
                bits[:, bit, :BANDS * ROWS] = (best >> np.uint64(bit) & np.uint64(1)).reshape(len(counts), -1)
            sketches = np.packbits(bits.reshape(len(counts), -1), axis=1).view(np.int64)
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x)))
                    for x in (mix(sets), mix(sets ^ np.uint64(0x5BF03635AA1F3F2D)))]
            prints = [(x[offsets[1:]] - x[offsets[:-1]]).view(np.int64) for x in sums]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(start, end - start), pa.array(counts, pa.int64()),
                 pa.array(prints[0]), pa.array(prints[1]),
                 ragged(sketches.reshape(-1), np.arange(len(counts) + 1) * 2 * SKETCH_BITS, pa.int64()),
                 ragged(parities(sets, offsets).view(np.int64), np.arange(len(counts) + 1) * PARITY_WORDS, pa.int64()),
                 ragged(keys.reshape(-1).view(np.int64), np.arange(len(counts) + 1) * BANDS, pa.int64())],
                names=["doc_id", "n_shingles", "print_a", "print_b", "sketch", "parity", "bands"])


@gives_back_memory
def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in slices(batch["text"], lower=True):
            sets, offsets = shingles(texts, size)
            yield pa.RecordBatch.from_arrays(
                [batch["rep"].slice(start, end - start), ragged(sets.view(np.int64), offsets, pa.int64())],
                names=["rep", "shingles"])


@gives_back_memory
def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b) whose sorted sets share at least this percentage."""
    for batch in batches:
        good = np.zeros(len(batch), dtype=bool)
        left, right = batch["set_a"], batch["set_b"]
        for i in range(len(batch)):
            x, y = (side[i].values.to_numpy() for side in (left, right))
            both = np.concatenate((x, y))
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            good[i] = 100 * common >= percent * (len(both) - common)
        yield batch.select(["a", "b"]).filter(pa.array(good))


def shared_buckets(classes: DataFrame) -> DataFrame:
    """Rows (key, rep, size) of all buckets that hold several texts."""
    buckets = classes.select(F.explode("bands").alias("key"), "rep")
    sizes = buckets.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    return frozen(buckets.join(sizes, "key"))


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) to compare first.

    In a small bucket all pairs are candidates. In a large one every member is paired
    with the bucket's hub, the member that shares most buckets with other texts: near
    copies of one text are all closer to it than to each other. The number of pairs is
    therefore linear in the number of texts. Each text meets up to BANDS different hubs.
    """
    weight = shared.groupBy("rep").agg(F.sum("size").alias("weight"))
    large = shared.filter(F.col("size") > PAIRWISE).join(weight, "rep")
    hubs = large.groupBy("key").agg(F.max(F.struct("weight", -F.col("rep"))).alias("hub"))
    spokes = (large.join(hubs, "key")
              .select(F.col("rep").alias("a"), (-F.col("hub.col2")).alias("b")))
    small = (shared.filter(F.col("size") <= PAIRWISE).groupBy("key")
             .agg(F.array_sort(F.collect_set("rep")).alias("reps"))
             .select("reps", F.posexplode("reps").alias("i", "a"))
             .select("a", F.explode(F.slice("reps", F.col("i") + 2, PAIRWISE)).alias("b")))
    return _ordered_pairs(spokes.unionByName(small).filter("a <> b"))


def most_differing_slots(percent: int) -> int:
    """In how many slots the sketches of linked texts may differ.

    Five standard deviations above what the lowest similarity of a link leads to expect;
    a few slots with different values have the same bits.
    """
    share = (1 - percent / 100) * (1 - 0.5 ** SKETCH_BITS)
    slots = BANDS * ROWS
    return int(np.ceil(slots * share + 5 * np.sqrt(slots * share * (1 - share))))


def differing_slots(left: str, right: str) -> Column:
    """The number of slots in which two sketches, columns ``sketch_0`` and so on, differ."""
    words = [F.col(f"{left}.sketch_{i}").bitwiseXOR(F.col(f"{right}.sketch_{i}")) for i in range(2 * SKETCH_BITS)]
    return sum(F.bit_count(reduce(Column.bitwiseOR, words[half::2])) for half in range(2))


def differing_parities(left: str, right: str) -> Column:
    """In how many elements two sets differ at least, by their columns ``parity_0`` and so on."""
    return sum(F.bit_count(F.col(f"{left}.parity_{i}").bitwiseXOR(F.col(f"{right}.parity_{i}")))
               for i in range(PARITY_WORDS))


def unsettled_pairs(shared: DataFrame, classes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of large buckets that could still join two of the ``components``.

    A large bucket is settled once its members are all in one component. In any other,
    the members outside its most frequent component meet the members of other components;
    pairs whose set sizes, parity bits or signature sketches rule out a link are left out as
    they meet. Parity bits are sharp for short and middling texts, sketches work for any length.
    Near copies of one text are in one component by then, so a bucket of many copies
    costs one pass for each of its few outsiders.
    """
    members = (shared.filter(F.col("size") > PAIRWISE).join(components, "rep", "left")
               .select("key", "rep", F.coalesce("component", "rep").alias("component")))
    main = (members.groupBy("key", "component").agg(F.count("*").alias("n"))
            .groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
            .filter("parts > 1").select("key", F.col("top.component").alias("main")))
    members = frozen(members.join(main, "key").join(
        classes.select(
            "rep", "n_shingles", *[F.col("sketch")[i].alias(f"sketch_{i}") for i in range(2 * SKETCH_BITS)],
            *[F.col("parity")[i].alias(f"parity_{i}") for i in range(PARITY_WORDS)]), "rep"))
    x, y = members.filter("component <> main").alias("x"), members.alias("y")
    possible = ((F.col("x.component") != F.col("y.component"))
                & (100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
                & ((100 + percent) * differing_parities("x", "y")
                   <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles")))
                & (differing_slots("x", "y") <= most_differing_slots(percent)))
    return _ordered_pairs(x.join(y, (F.col("x.key") == F.col("y.key")) & possible)
                          .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")))


def marked_rows(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is in ``ids``, and few others; ``rows`` are not shuffled.

    Every id sets one of 2**27 bits. The 64-bit words with a bit set are broadcast, 2**21
    of them at most. With very many ids more of the other rows stay.
    """
    place = F.xxhash64(key)
    word = F.shiftrightunsigned(place, 43).alias("word")
    bit = F.expr(f"shiftleft(1L, CAST(xxhash64({key}) & 63 AS INT))")
    words = ids.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    found = rows.withColumn("word", word).join(F.broadcast(words), "word")
    return found.filter(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)


def confirmed_links(docs: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets share at least ``percent`` of their union."""
    pairs = frozen(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("rep")).distinct()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("rep"), "text")
    sets = frozen(marked_rows(texts, wanted, "rep").mapInArrow(
        lambda batches: _shingle_sets(batches, shingle_words), "rep bigint, shingles array<bigint>")
        .groupBy("rep").agg(F.max("shingles").alias("shingles")))
    return (pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInArrow(lambda batches: _linked(batches, percent), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` has doc_id and text; other columns are ignored. Texts are lower-cased (A-Z)
    and compared as sets of word shingles; two are linked when they share at least
    ``percent`` of their union, which is always confirmed on the full sets. Texts with
    equal sets form one class and are compared once. component_id is the smallest doc_id
    reachable over links. Null, empty and blank texts have no shingles and stay alone;
    repeated rows share a component; where one doc_id has several texts, links are
    confirmed on one of them, always the same. Rows without a doc_id have a null component
    and are kept.
    """
    kinds = "n_shingles bigint, print_a bigint, print_b bigint, sketch array<bigint>, parity array<bigint>, bands array<bigint>"
    signed = frozen(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _signed(batches, shingle_words), f"doc_id bigint, {kinds}"))
    prints = ["n_shingles", "print_a", "print_b"]
    classes = (signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*prints)
               .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("rep"),
                    F.min_by("sketch", "doc_id").alias("sketch"), F.min_by("parity", "doc_id").alias("parity")))
    classes = frozen(classes)
    shared = shared_buckets(classes)
    found = connected_components(confirmed_links(docs, candidate_pairs(shared), shingle_words, percent))
    found = found.withColumnRenamed("node", "rep")
    more = confirmed_links(docs, unsettled_pairs(shared, classes, found, percent), shingle_words, percent)
    found = connected_components(found.toDF("a", "b").unionByName(more)).withColumnRenamed("node", "rep")
    named = (classes.select(*prints, "rep").join(found, "rep", "left")
             .select(*prints, F.coalesce("component", "rep").alias("class_component")))
    return (signed.drop("bands", "sketch", "parity").join(named, prints, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller doc_id.

    All columns stay. Of rows that repeat a doc_id one stays; rows without one all stay.
    """
    ids = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    # Texts are not shuffled while the ids that need a change are few enough to broadcast.
    changed = sized_for_broadcast(ids.filter("doc_id is not null and (not kept or rows > 1)").select(
        F.col("doc_id").alias("changed"), "kept"), MOST_CHANGED)
    same = F.col("doc_id") == F.col("changed")
    repeated = changed.filter("kept")
    rest = docs.join(changed.select("changed"), same, "left_anti")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated.select("changed"), same, "left_semi").dropDuplicates(["doc_id"]))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on 3-word shingles at 85 % similarity."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 3, 85)
