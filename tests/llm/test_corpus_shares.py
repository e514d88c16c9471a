"""What mixing and the corpus pipeline keep of a larger corpus."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from tamperscope.llm.source_mixing import FLATTEN, LANGUAGE_SHARES, mixed


def test_the_mix_keeps_what_its_targets_allow(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    rows = mixed(docs).select("row.source", "row.lang", "tokens", (F.col("tokens") * F.col("probability")).alias("expected")).cache()
    total, left = rows.agg(F.sum("tokens"), F.sum("expected")).first()
    assert left >= 0.7 * total
    languages = {r.lang: r.n / left for r in rows.groupBy("lang").agg(F.sum("expected").alias("n")).collect()}
    assert all(abs(languages[lang] - share) < 0.005 for lang, share in LANGUAGE_SHARES.items())
    sources = rows.groupBy("source").agg(F.sum("tokens").alias("had"), F.sum("expected").alias("n")).collect()
    weights = sum(r.had ** FLATTEN[0] for r in sources)
    assert all(abs(r.n / left - r.had ** FLATTEN[0] / weights) < 0.005 for r in sources)


def test_what_each_stage_of_the_pipeline_keeps(spark):
    """Shares of the characters that came in: junk and copies go, the mix is smaller."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet").cache(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder).cache()
        assert result.columns == docs.columns
        kept[name] = result.agg(F.sum("n_chars")).first()[0] / docs.agg(F.sum("n_chars")).first()[0]
        docs = result
    assert 0.7 < kept["quality rules"] < 1 and 0.7 < kept["near duplicates"] < 1
    assert 0.98 < kept["private data"] < 1.02 and kept["source mixing"] > 0.6
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()
