"""Streams over the transaction archive: running gate totals, each user's
latest accepted values, drift per event-time window and watermarked counts
(of closed windows, or of every window kept current)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.operators import gates as G
from tamperscope.operators import kpis as K
from tamperscope.operators.windows import FIELDS, HOUR, clean_measures, tumble
from tamperscope.streaming.runner import start
from tamperscope.streaming.sinks import read_keyed, upsert_by_key, write_current

#: How far behind the latest event time a row may arrive and still be counted.
COUNT_LATENESS = "10 minutes"


def start_gate_totals(tx: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Running totals of gate outcomes; each micro-batch rewrites the current
    totals (every outcome, zero counts included), a table of a few rows."""
    gated = G.repaired_and_gated(tx)
    counts = gated.groupBy(F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("records"))

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        zeros = spark.createDataFrame([(o, 0) for o in G.OUTCOMES], "outcome string, records long")
        totals = batch.unionByName(zeros).groupBy("outcome").agg(F.sum("records").alias("records"))
        write_current(totals, out)

    return start(counts.writeStream.outputMode("complete").foreachBatch(each), checkpoint, trigger)


def start_latest_by_user(tx: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Each user's last accepted row by (event_time, tx_id, row_key), kept in
    streaming state, so a late row with an older event time never wins.

    In update mode a micro-batch emits only the users whose latest row
    changed, and only those users' rows of the table are replaced.
    """
    accepted, _ = G.split(G.repaired_and_gated(tx))
    latest = G.latest_by_user(accepted)

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, out, "user_id")

    return start(latest.writeStream.outputMode("update").foreachBatch(each), checkpoint, trigger)


def start_stream_drift(tx: DataFrame, stats_table: str, drift_table: str, checkpoint: str,
                       width_seconds: int = HOUR, trigger: dict | None = None):
    """Drift per event-time window, kept current as rows (late ones included) arrive.

    Streaming state holds the running count and mean of each window (one row
    per window). In complete mode every micro-batch carries all windows, so
    it rewrites the statistics table keyed by window and recomputes drift
    from it; a restarted or replayed batch writes the same rows again.
    """
    rows = tumble(clean_measures(tx.select("event_time", *FIELDS)), width_seconds)
    means = rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.coalesce(F.avg(F.col(f).cast("double")), F.lit(0.0)).alias(f"mean_{f}") for f in FIELDS])

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_current(batch, stats_table)
        current = spark.read.parquet(stats_table)
        drifted = K.with_drift(current, "window_start")
        long = drifted.select("window_start", F.inline(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"drift_{f}").alias("value"),
                     K.alert_flag(F.col(f"drift_{f}"), F.lit(K.DRIFT_THRESHOLD)).alias("is_anomaly"))
            for f in FIELDS])))
        write_current(long, drift_table)

    return start(means.writeStream.outputMode("complete").foreachBatch(each), checkpoint, trigger)


def start_window_counts(tx: DataFrame, out: str, checkpoint: str, width: str = "90 seconds",
                        lateness: str = COUNT_LATENESS, trigger: dict | None = None):
    """Transactions per event-time window. A window is emitted once the
    watermark passes its end; rows behind the watermark are dropped."""
    counts = (tx.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", width)).agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "n"))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out)
    return start(writer, checkpoint, trigger)


def start_window_counts_final(tx: DataFrame, out: str, checkpoint: str, width: str = "90 seconds",
                              lateness: str = COUNT_LATENESS, trigger: dict | None = None):
    """Transactions per event-time window, open windows included.

    In update mode a micro-batch emits only the windows whose count changed;
    they replace their rows in a table keyed by window start, so the table
    always holds the latest count of every window, whether or not the
    watermark has passed it. Rows behind the watermark are dropped, and the
    state of windows it has passed is released.
    """
    counts = (tx.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", width)).agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "n"))

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, out, "window_start")

    return start(counts.writeStream.outputMode("update").foreachBatch(each), checkpoint, trigger)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The table of each user's latest accepted row."""
    return read_keyed(spark, table)
