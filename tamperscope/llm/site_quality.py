"""Chance of every document to be of low quality or toxic, from its text and its site.

Hierarchical empirical Bayes: labelled documents give every source and every language
section of it a rate of bad documents. A section with few labels leans on its source, a
source with few labels on the whole corpus; how strongly is estimated from how much the
sources differ. The rate is the prior that the evidence of the text is added to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.llm.arrays import Texts, mix, slices

TARGETS = ["low", "toxic"]
#: Labelled documents that the text evidence is learned from, and telling marks kept, at most.
FIT_ROWS, MARKS = 20_000, 20_000
#: Share and number of a language's bad texts that a telling mark is in, at least.
COMMON, LEAST = 0.03, 3
_STEPS = [0.005, 0.02, 0.05, 0.1, 0.15, 0.25, 0.5, 1.0]
_SYMBOLS, _CAPITALS, _SHOUTS = (np.isin(np.arange(256), list(chars)) for chars in (b"#*$%&|<>", range(65, 91), b"!"))
#: ASCII punctuation and digits become spaces, so that a word is known beside a comma too.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


def text_marks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct marks of every text, (text number, mark): its words and the shape of its text."""
    counts = np.diff(texts.first)
    letters = Texts(_LETTERS[texts.data], texts.offsets, lower=True)
    owner = np.repeat(np.arange(len(counts)), np.diff(letters.first))
    order = np.lexsort((letters.hashes, owner))
    owner, words = owner[order], letters.hashes[order]
    fresh = np.ones(len(words), dtype=bool)
    fresh[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    owner, words = owner[fresh], words[fresh]
    distinct = np.bincount(owner, minlength=len(counts))
    per_word = [np.diff(np.concatenate(([0], np.cumsum(kind[texts.data])))[texts.offsets])
                for kind in (_SYMBOLS, _CAPITALS, _SHOUTS)]
    shapes = [x / np.maximum(counts, 1) for x in (*per_word, distinct)]
    levels = [np.digitize(shape, _STEPS) for shape in shapes] + [np.log2(counts + 1).astype(np.int64)]
    marks = [mix(np.uint64(1000 * number + 77) + level.astype(np.uint64)) for number, level in enumerate(levels)]
    return (np.concatenate((owner, np.tile(np.arange(len(counts)), len(marks)))), np.concatenate((words, *marks)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in slices(batch["text"]):
            owner, marks = text_marks(texts)
            part = batch.slice(start, end - start)
            known, which = np.unique(marks, return_inverse=True)
            langs = part["lang"].dictionary_encode(null_encoding="encode")
            pairs, which = np.unique(langs.indices.to_numpy()[owner].astype(np.int64) * len(known) + which, return_inverse=True)
            labels = [part[name].to_numpy(zero_copy_only=False)[owner] for name in TARGETS]
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pairs // max(len(known), 1))),
                 pa.array(known[pairs % max(len(known), 1)].view(np.int64)), pa.array(np.bincount(which).astype(np.int64)),
                 *(pa.array(np.bincount(which, label).astype(np.int64)) for label in labels)],
                names=["lang", "mark", "docs", *TARGETS])


def fit_evidence(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Marks, sorted, and for each the log likelihood ratio of both targets.

    A mark speaks against a text when more bad texts have it than the rates of their
    languages explain, by 5 standard errors and a factor of e, and when a share of COMMON
    of the bad texts of one language has it: the words of a small language are rare among
    all texts. Copies count once, so that they cannot teach their own words. Other ratios
    are 0: the many ordinary words of a long text must not outweigh one telling mark.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    sums = [F.sum(name).alias(name) for name in ("docs", *TARGETS)]
    rows = (docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("lang", "text").agg(*[F.max(name).alias(name) for name in TARGETS]).cache())
    try:
        totals = rows.groupBy(F.col("lang").alias("of")).agg(
            F.count("*").alias("n"), *[F.sum(name).alias(f"{name}_n") for name in TARGETS])
        counts = (rows.mapInArrow(_counted, "lang string, mark bigint, docs bigint, low bigint, toxic bigint")
                  .groupBy("lang", "mark").agg(*sums).join(F.broadcast(totals), F.col("lang").eqNullSafe(F.col("of"))))
        parts, ratios = [], []
        for name in TARGETS:
            bad, rate = F.col(name), (F.col(f"{name}_n") + 0.5) / (F.col("n") + 1)
            parts += [F.sum(F.col("docs") * rate).alias(f"{name}_expected"),
                      F.sum(F.col("docs") * rate * (1 - rate)).alias(f"{name}_variance"),
                      F.max((bad >= COMMON * F.col(f"{name}_n")) & (bad >= LEAST)).alias(f"{name}_common")]
            expected = F.col(f"{name}_expected")
            ratio = F.log((bad + 0.1) / (expected + 0.1)) - F.log((F.col("docs") - bad + 0.1) / (F.col("docs") - expected + 0.1))
            off = (bad - expected) / F.sqrt(f"{name}_variance")
            ratios.append(F.when((off > 5) & (ratio > 1) & F.col(f"{name}_common"), ratio).otherwise(0.0).alias(f"{name}_ratio"))
        found = (counts.groupBy("mark").agg(*sums, *parts).filter("docs >= 5").select("mark", "docs", *ratios)
                 .filter("low_ratio <> 0 or toxic_ratio <> 0").orderBy(F.desc("docs"), "mark").limit(MARKS).collect())
    finally:
        rows.unpersist()
    marks = np.array([row["mark"] for row in found], dtype=np.int64).view(np.uint64)
    order = np.argsort(marks)
    weights = np.array([[row["low_ratio"], row["toxic_ratio"]] for row in found]).reshape(-1, 2)
    return marks[order], weights[order]


def _weighed(batches: Iterator[pa.RecordBatch], marks: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in slices(batch["text"]):
            owner, found = text_marks(texts)
            scores = np.zeros((end - start, 2))
            if len(marks):
                at = np.minimum(np.searchsorted(marks, found), len(marks) - 1)
                hit = marks[at] == found
                for k in (0, 1):
                    scores[:, k] = np.bincount(owner[hit], weights[at[hit], k], end - start)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name].slice(start, end - start) for name in ("doc_id", "source", "lang")),
                 pa.array(scores[:, 0]), pa.array(scores[:, 1])],
                names=["doc_id", "source", "lang", "low_evidence", "toxic_evidence"])


def site_rates(labelled: DataFrame) -> DataFrame:
    """(source, lang, low_rate, toxic_rate) of every section with labels, shrunk twice.

    ``labelled`` has source, lang, low and toxic (0 or 1). The weight of a prior, in
    documents, follows from the spread of the source rates beyond what chance explains.
    """
    sums = [F.count("*").alias("n"), *[F.sum(name).alias(name) for name in TARGETS]]
    sections = labelled.groupBy("source", "lang").agg(*sums)
    sources = sections.groupBy(F.col("source").alias("host")).agg(*[F.sum(name).alias(f"source_{name}") for name in ("n", *TARGETS)])
    moments = sources.agg(
        F.coalesce(F.sum("source_n"), F.lit(0)).alias("n"), F.count("*").alias("sources"),
        *[F.coalesce(F.sum(f"source_{t}"), F.lit(0)).alias(t) for t in TARGETS],
        *[F.coalesce(F.sum(F.col(f"source_{t}") * F.col(f"source_{t}") / F.col("source_n")), F.lit(0.0)).alias(f"{t}_squares")
          for t in TARGETS]).first()
    joined = sections.join(sources, F.col("source").eqNullSafe(F.col("host")))
    rates = []
    for name in TARGETS:
        rate = (moments[name] + 1) / (moments["n"] + 2)
        between = (moments[f"{name}_squares"] - moments["n"] * rate * rate - (moments["sources"] - 1) * rate * (1 - rate)) / max(moments["n"], 1)
        weight = float(min(1e4, max(2.0, rate * (1 - rate) / max(between, 1e-9))))
        of_source: Column = (F.col(f"source_{name}") + weight * rate) / (F.col("source_n") + weight)
        rates.append(((F.col(name) + weight * of_source) / (F.col("n") + weight)).alias(f"{name}_rate"))
    return joined.select("source", "lang", *rates)


def judge_sites_and_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, low_chance, toxic_chance, kept.

    ``docs`` has doc_id, text, source and lang; ``labels`` doc_id, quality and toxic.
    Null and empty texts are judged by shape and site alone. Null sources and languages
    are sites of their own; sites without labels get the overall rate. Without labels the
    chances are even or lower and all documents are kept.
    """
    clean = (labels.filter("doc_id is not null").groupBy("doc_id")
             .agg((1 - F.min("quality")).cast("int").alias("low"), F.max("toxic").cast("int").alias("toxic")).na.fill(0, TARGETS))
    marks, weights = fit_evidence(docs, clean)
    rates = site_rates(docs.select("doc_id", "source", "lang").join(clean, "doc_id"))
    overall = clean.agg(*[((F.coalesce(F.sum(name), F.lit(0)) + 1) / (F.count("*") + 2)).alias(name) for name in TARGETS]).first()
    scored = docs.select("doc_id", "source", "lang", "text").mapInArrow(
        lambda batches: _weighed(batches, marks, weights),
        "doc_id bigint, source string, lang string, low_evidence double, toxic_evidence double")
    same = scored["source"].eqNullSafe(rates["source"]) & scored["lang"].eqNullSafe(rates["lang"])
    chances = []
    for name in TARGETS:
        rate = F.coalesce(F.col(f"{name}_rate"), F.lit(float(overall[name])))
        chances.append((1 / (1 + F.exp(-(F.log(rate / (1 - rate)) + F.col(f"{name}_evidence"))))).alias(f"{name}_chance"))
    return scored.join(rates, same, "left").select("doc_id", *chances).withColumn(
        "kept", (F.col("low_chance") <= 0.5) & (F.col("toxic_chance") <= 0.5))


def site_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Chances of low quality and toxicity for every document, learned from ``labels``."""
    return judge_sites_and_texts(spark.read.parquet(f"{folder}/documents.parquet"),
                                 spark.read.parquet(f"{folder}/labels.parquet"))
