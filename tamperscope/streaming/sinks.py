"""Idempotent writes used inside ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tamperscope.session import checkpoint_root

#: Hash buckets of a keyed table; a micro-batch rewrites only the buckets it touches.
KEY_BUCKETS = 64
BUCKET = "key_bucket"
#: Rows one task writes when a large partition is split.
ROWS_PER_FILE = 500_000


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace the rows a micro-batch wrote to ``table`` (partition batch_id=<id>)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def write_current(df: DataFrame, table: str) -> None:
    """Replace a small table that holds the current state of a stream.

    Used with complete-mode aggregates, whose every micro-batch carries the
    whole state; a batch replayed after a failure writes the same rows.
    """
    df.write.mode("overwrite").parquet(table)


def replace_partitions(df: DataFrame, table: str, partition_by: list[str],
                       split_by: str | None = None) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    The rows are first rebalanced on the partition columns, so a partition is
    written by one task or, when it holds much more than the others, split
    by adaptive execution across several; without it every task would write
    a small file into every partition it holds a row of. Micro-batches of a
    stream run without adaptive execution, which ignores the rebalance hint;
    there the rows are hash-partitioned on the partition columns instead, and
    on a hash of ``split_by`` where one partition can hold a whole micro-batch:
    one task then writes about ROWS_PER_FILE rows. ``df`` is counted for that, so
    it should be persisted.
    """
    aqe = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    if aqe:
        spread = df.hint("rebalance", *partition_by)
    elif split_by is None:
        spread = df.repartition(*partition_by)
    else:
        files = -(-df.count() // ROWS_PER_FILE) or 1
        spread = df.repartition(files, *partition_by, F.pmod(F.xxhash64(split_by), F.lit(files)))
    (spread.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table))


def upsert_by_key(updates: DataFrame, table: str, key: str, buckets: int = KEY_BUCKETS) -> None:
    """Replace the rows of ``table`` whose ``key`` occurs in ``updates``.

    The table holds one row per key, partitioned by a hash bucket of the key.
    Only the buckets that the updates touch are read, merged (rows of other
    keys kept, updated keys replaced; NULL is a key like any other) and
    overwritten, so the table grows with the number of keys, not with the
    number of micro-batches. The merged buckets are frozen in the shared
    checkpoint folder before the folder they were read from is overwritten.
    A replayed batch writes the same rows again.
    """
    spark = updates.sparkSession
    checkpoint_root(spark)
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    fresh = updates.withColumn(BUCKET, bucket).checkpoint(eager=True)
    if fresh.isEmpty():
        return
    merged = fresh
    try:
        old = spark.read.parquet(table)
    except AnalysisException:
        old = None
    if old is not None:
        # At most ``buckets`` numbers reach the driver.
        touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
        keys = fresh.select(F.col(key).alias("_key")).distinct()
        kept = (old.filter(F.col(BUCKET).isin(touched))
                .join(keys, old[key].eqNullSafe(keys["_key"]), "left_anti"))
        merged = kept.unionByName(fresh).checkpoint(eager=True)
    replace_partitions(merged, table, [BUCKET])


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    """A table written by :func:`upsert_by_key`, without its bucket column."""
    return spark.read.parquet(table).drop(BUCKET)
