"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.session import checkpoint_root, run_folder


def frozen(df: DataFrame) -> DataFrame:
    """Write to the shared checkpoint folder and go on from there, so that a lost
    executor costs no recomputation of what came before."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``frozen``, but as compressed Parquet, for wide or text rows."""
    target = run_folder(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    The component is the smallest node reachable. Distributed union-find: every node
    hands its larger neighbours to its smallest one, then its smaller neighbours to the
    smallest, until all hang on their root; the rounds grow with the logarithm of the
    longest path. A node with very many neighbours is reduced by partial aggregation and
    split by adaptive skew handling. Loops and repeated edges are harmless.
    """
    stars = frozen(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.filter("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(roots, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b"))
        )).alias("e")).select("e.*").filter("a <> b").distinct())
        stars = frozen(small)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())

