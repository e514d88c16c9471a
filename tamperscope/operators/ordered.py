"""Scans that depend on a global row order, split evenly across tasks.

A running count over all rows in a global order cannot use an unpartitioned
window: that would move every row into one task. Instead the rows are range
partitioned on the full sort key (so even a single hot key value is split
across partitions), the partitioning is frozen with a reliable checkpoint in
the shared checkpoint folder, and each partition's scan starts from the
total of all earlier partitions. The per-partition totals are one row per
partition, so broadcasting them is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamperscope.session import checkpoint_root

PART = "_scan_part"


def range_frozen(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range partition on ``order``, tag each row with its partition number and
    checkpoint, so that partition numbers are stable for every later use."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.repartitionByRange(n, *order).withColumn(PART, F.spark_partition_id())
    return staged.checkpoint(eager=True)


def running_count(df: DataFrame, hit: Column, order: Sequence[str], out: str = "k",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = number of rows with ``hit`` true up to and including this
    row, in ``order`` (which must be a total order). NULL counts as false."""
    staged = range_frozen(df.withColumn("_hit", F.coalesce(hit, F.lit(False)).cast("long")),
                          order, partitions)
    per_part = staged.groupBy(PART).agg(F.sum("_hit").alias("_hits"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(PART, F.coalesce(F.sum("_hits").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (staged.join(F.broadcast(offsets), PART)
            .withColumn(out, (F.col("_offset") + F.sum("_hit").over(within)).cast("long"))
            .drop("_hit", "_offset", PART))


def counter_increase(updates: DataFrame, series: Sequence[str], ts: str = "updated_at",
                     value: str = "value", partitions: int | None = None) -> DataFrame:
    """Total increase of counters that reset to a small value on restart.

    Per series (the ``series`` columns, NULL being its own value), updates
    are ordered by (ts, value). increase = first value + sum over consecutive
    pairs (prev, v) of (v - prev when v >= prev, else v); resets counts pairs
    with v < prev; last_value is the value of the last update.

    Pairs inside a range partition are scored with a window over that
    partition's slice of the series; pairs that straddle two partitions are
    scored from each slice's first and last value.
    """
    order = [*series, ts, value]
    staged = range_frozen(updates.select(*series, ts, value), order, partitions)
    key = [PART, *series]
    spec = Window.partitionBy(*key).orderBy(ts, value)
    prev = F.lag(value).over(spec)
    scored = staged.withColumns({
        "_gain": F.when(prev.isNull(), F.lit(0.0))
                  .when(F.col(value) >= prev, F.col(value) - prev)
                  .otherwise(F.col(value)),
        "_reset": F.when(prev.isNotNull() & (F.col(value) < prev), 1).otherwise(0),
    })
    sort_key = F.struct(ts, value)
    slices = scored.groupBy(*key).agg(
        F.min_by(value, sort_key).alias("_first"),
        F.max_by(value, sort_key).alias("_last"),
        F.sum("_gain").alias("_gain"),
        F.sum("_reset").alias("_resets"),
    )
    across = Window.partitionBy(*series).orderBy(PART)
    prev_last = F.lag("_last").over(across)
    edges = slices.withColumns({
        "_edge_gain": F.when(prev_last.isNull(), F.col("_first"))
                       .when(F.col("_first") >= prev_last, F.col("_first") - prev_last)
                       .otherwise(F.col("_first")),
        "_edge_reset": F.when(prev_last.isNotNull() & (F.col("_first") < prev_last), 1).otherwise(0),
    })
    return edges.groupBy(*series).agg(
        F.sum(F.col("_gain") + F.col("_edge_gain")).alias("increase"),
        F.sum(F.col("_resets") + F.col("_edge_reset")).cast("long").alias("resets"),
        F.max_by("_last", PART).alias("last_value"),
    )
