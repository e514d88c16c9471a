"""From raw documents to token digests: filter, deduplicate, pseudonymise, mix, encode.

    python -c "import corpus_pipeline as p; p.run(spark, folder)"

Every stage reads what the one before it has written, so a run can be followed and a
failed stage repeated from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.llm.byte_pairs import token_digests
from tamperscope.llm.near_duplicates import keep_one_per_group
from tamperscope.llm.private_data import hide_private_data
from tamperscope.llm.quality_rules import keep_good_documents
from tamperscope.llm.source_mixing import mix_documents
from tamperscope.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from ``labels``."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_one_per_group(docs)


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with pseudonyms for private data."""
    return hide_private_data(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose tokens have the target shares of sources, languages and topics."""
    return mix_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count and digests of every document."""
    return token_digests(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("private data", private_documents),
    ("source mixing", mixed_documents),
    ("byte pairs", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``, storing the result of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
