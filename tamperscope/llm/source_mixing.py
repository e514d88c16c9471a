"""Sample documents so that sources, languages and topics reach target shares of the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamperscope.llm.arrays import gives_back_memory, slices
from tamperscope.llm.components import stored

BUCKETS, TOPICS = 64, 8
#: Different (source, language, topic) combinations; more are an error, not a cut.
MAX_CELLS = 200_000
#: Shares of languages in the mix; languages that are not named keep their own share.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
#: How far a share of the mix may be off its target.
TOLERANCE = 0.001
#: Sources get shares in proportion to their tokens raised to this power, languages and
#: topics without given shares keep theirs: the smallest topics are mostly odd texts.
FLATTEN = (0.9, 1.0, 1.0)

Shares = dict[str | int | None, float]
Topics = tuple[dict[str | None, np.ndarray], np.ndarray]


@gives_back_memory
def _profiles(batches: Iterator[pa.RecordBatch], topics: Topics | None,
              names: tuple[str, ...] | None = None) -> Iterator[pa.RecordBatch]:
    """Adds token counts, and either word-hash profiles or the nearest topic centre.

    Only the columns ``names`` of the rows go back to Spark, all of them by default.
    """
    for batch in batches:
        whole = batch["row"]
        back = whole if names is None else pa.StructArray.from_arrays([whole.field(name) for name in names], names=names)
        for start, end, texts in slices(whole.field("text"), lower=True):
            counts = np.diff(texts.first)
            owner = np.repeat(np.arange(end - start), counts)
            cells = owner * BUCKETS + (texts.hashes % np.uint64(BUCKETS)).astype(np.int64)
            profile = np.sqrt(np.bincount(cells, minlength=(end - start) * BUCKETS).reshape(-1, BUCKETS))
            profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)
            if topics is None:
                found = pa.ListArray.from_arrays(pa.array(np.arange(end - start + 1) * BUCKETS, pa.int32()), pa.array(profile.ravel()))
            else:
                usual, centres = topics
                languages = whole.field("lang").slice(start, end - start).to_pylist()
                profile -= np.array([usual.get(lang, np.zeros(BUCKETS)) for lang in languages])
                found = pa.array((profile @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [back.slice(start, end - start), pa.array(counts, pa.int64()), found],
                names=["row", "tokens", "found" if topics is None else "topic"])


def _schema(rows: DataFrame, more: str) -> StructType:
    return StructType(rows.schema.fields + StructType.fromDDL(more).fields)


def topic_centres(docs: DataFrame, topics: int = TOPICS) -> Topics:
    """The mean word profile of each language, and centres of ``topics`` clusters of how
    the profiles of all documents with words differ from it. Without the means the
    clusters would be the languages.
    """
    rows = docs.select(F.struct("text", "lang").alias("row"))
    back = docs.select(F.struct("lang").alias("row"))
    # Stored, not cached: the clustering keeps its own copy in memory.
    profiles = stored(rows.mapInArrow(lambda batches: _profiles(batches, None, ("lang",)), _schema(back, "tokens bigint, found array<double>"))
                      .filter("tokens > 0").select("row.lang", "found"), "profiles")
    if profiles.count() <= topics:
        return {}, np.zeros((1, BUCKETS))
    means = profiles.groupBy("lang").agg(vector_to_array(Summarizer.mean(array_to_vector("found"))).alias("usual"))
    usual = {row["lang"]: np.array(row["usual"]) for row in means.collect()}
    differing = profiles.alias("p").join(F.broadcast(means.alias("m")), F.col("p.lang").eqNullSafe(F.col("m.lang"))).select(
        array_to_vector(F.zip_with("found", "usual", lambda x, y: x - y)).alias("features"))
    # The block solver fails when there are fewer different profiles than topics.
    return usual, np.array(KMeans(k=topics, seed=7, maxIter=10, solver="row").fit(differing).clusterCenters())


def rake(tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray],
         rounds: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Factors for cells that bring every grouping to its target shares.

    Iterative proportional fitting: ``groups[k][i]`` is the category of cell i in grouping
    k, ``targets[k]`` its categories' shares. One grouping after the other is scaled to its
    shares until none is off by more than ``tolerance``. Targets that contradict each
    other end in a compromise after ``rounds``; categories without tokens are skipped.
    """
    weight = tokens / max(tokens.sum(), 1e-300)
    for _ in range(rounds):
        off = 0.0
        for group, target in zip(groups, targets):
            have = np.bincount(group, weights=weight, minlength=len(target))
            off = max(off, float(np.abs(have - target).max(initial=0)))
            weight = weight * np.divide(target, have, out=np.zeros_like(have), where=have > 0)[group]
        if off < tolerance:
            break
    return weight * tokens.sum() / np.maximum(tokens, 1e-300)


def _targets(names: list, group: np.ndarray, tokens: np.ndarray, shares: Shares | None, flatten: float) -> np.ndarray:
    have = np.bincount(group, weights=tokens, minlength=len(names))
    have = have / have.sum()
    if shares is None:
        wanted = have ** flatten
    else:
        named = np.array([name in shares for name in names])
        wanted = have.copy()
        if named.any():
            given = np.array([shares.get(name, 0.0) for name in names])
            wanted[named] = given[named] / max(given[named].sum(), 1e-300) * have[named].sum()
    return wanted / wanted.sum()


def _capped(tokens: np.ndarray, factors: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray],
            keep: float, rounds: int = 300) -> np.ndarray | None:
    """Chances of at most 1 that keep a share ``keep`` of the tokens at the target shares, if there are any.

    Raking in which a cell that is kept whole stays so and the rest of its category makes up for it.
    """
    factors, total = factors * keep, tokens.sum()
    for _ in range(rounds):
        for group, target in zip(groups, targets):
            wanted = keep * target * total
            whole = factors >= 1
            held, free, plain = (np.bincount(group, weights=weights, minlength=len(target)) for weights in (
                tokens * whole, tokens * factors * ~whole, tokens * factors))
            step = np.maximum(np.divide(wanted - held, free, out=np.zeros_like(free), where=free > 0),
                              np.divide(wanted, plain, out=np.zeros_like(free), where=plain > 0))
            factors = np.minimum(factors * step[group], 1e12)
        chances = np.minimum(1, factors)
        if all(np.abs(np.bincount(group, weights=chances * tokens, minlength=len(target)) / (keep * total) - target).max() < TOLERANCE
               for group, target in zip(groups, targets)):
            return chances
    return None


def keep_probabilities(cells: list, shares: tuple[Shares | None, Shares | None, Shares | None],
                       keep: float = 1.0) -> list[float]:
    """For rows (source, lang, topic, tokens): the chance to keep a document of each cell.

    As many tokens are expected to stay as the target shares allow, but no more than a
    share ``keep`` of them. No document is taken twice. Targets that contradict each other
    are replaced by the compromise that raking ends in.
    """
    tokens = np.array([cell[3] for cell in cells], dtype=float)
    if not tokens.sum() or keep <= 0:
        return [float(keep > 0)] * len(cells)
    groups, targets = [], []
    for k in range(3):
        names = sorted({cell[k] for cell in cells}, key=lambda name: (name is None, str(name)))
        number = {name: i for i, name in enumerate(names)}
        groups.append(np.array([number[cell[k]] for cell in cells]))
        targets.append(_targets(names, groups[-1], tokens, shares[k], FLATTEN[k]))
    factors = rake(tokens, groups, targets)
    factors[tokens == 0] = 0
    factors *= tokens.sum() / (factors * tokens).sum()
    reached = [np.bincount(group, weights=factors * tokens) / tokens.sum() for group in groups]
    low = min(keep, 1 / factors.max())
    chances, high = factors * low, keep
    share = high
    while high - low > TOLERANCE:
        found = _capped(tokens, factors, groups, reached, share)
        if found is None:
            high = share
        else:
            low, chances = share, found
        share = (low + high) / 2
    return np.where(tokens == 0, 1.0, np.minimum(1, chances)).tolist()


def mixed(docs: DataFrame, sources: Shares | None = None, languages: Shares | None = LANGUAGE_SHARES,
          topics: Shares | None = None, seed: int = 0, keep: float = 1.0) -> DataFrame:
    """(row, tokens, topic, probability, kept) for every row of ``docs``.

    ``row`` holds all columns of ``docs``, which needs doc_id, text, source and lang.
    Tokens are words. Null sources and languages are categories of their own. Documents
    without words weigh nothing and are kept. A document is kept when a hash of its
    id and text falls below its probability, so a rerun and repeated rows agree. The mix
    is as large as its target shares allow; ``keep`` limits its share of all tokens.
    """
    spark = docs.sparkSession
    centres = topic_centres(docs)
    rows = docs.select(F.struct("*").alias("row"))
    profiled = rows.mapInArrow(lambda batches: _profiles(batches, centres), _schema(rows, "tokens bigint, topic int"))
    narrow = docs.select("source", "lang", "text").select(F.struct("*").alias("row"))
    back = docs.select(F.struct("source", "lang").alias("row"))
    cells = (narrow.mapInArrow(lambda batches: _profiles(batches, centres, ("source", "lang")), _schema(back, "tokens bigint, topic int"))
             .groupBy("row.source", "row.lang", "topic").agg(F.sum("tokens").alias("tokens"))
             .limit(MAX_CELLS + 1).collect())
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of source, language and topic: group the sources first")
    chances = keep_probabilities(cells, (sources, languages, topics), keep)
    table = spark.createDataFrame(
        [(c[0], c[1], c[2], p) for c, p in zip(cells, chances)], "source string, lang string, topic int, probability double")
    same = (F.col("row.source").eqNullSafe(F.col("cell.source")) & F.col("row.lang").eqNullSafe(F.col("cell.lang"))
            & (F.col("profiled.topic") == F.col("cell.topic")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), F.lit(1 << 53)) / float(1 << 53)
    return (profiled.alias("profiled").join(F.broadcast(table.alias("cell")), same, "left")
            .select("row", "tokens", "profiled.topic", F.coalesce("probability", F.lit(1.0)).alias("probability"))
            .withColumn("kept", (F.col("tokens") == 0) | (draw < F.col("probability"))))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns."""
    return mixed(docs).filter("kept").select("row.*")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Topic, keep probability and decision for every document."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "row.doc_id", "row.source", "row.lang", "topic", "tokens", "probability", "kept")
