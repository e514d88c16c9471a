"""The integrity monitor as a stream.

Two forms share the batch operators:

* per micro-batch: every micro-batch is one window (keyed by batch_id), as
  the original monitor did. Drift history is read from a statistics table
  holding only earlier batches, so a replayed batch sees the same history.
* per event-time window: rows are assigned to hourly windows on their own
  event time, so the result does not depend on arrival order. A micro-batch
  recomputes the windows it touched from the archive, then drift and KPIs of
  every window from the earliest touched day onwards.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tamperscope.functions.columns import utc_day
from tamperscope.operators import kpis as K
from tamperscope.operators.windows import FIELDS, HOUR, clean_measures, tumble
from tamperscope.session import checkpoint_root
from tamperscope.sources.tables import path_exists
from tamperscope.streaming.ingest import dedup_deliveries, ingest_batch
from tamperscope.streaming.runner import start
from tamperscope.streaming.sinks import replace_partitions, write_batch

MICROS_PER_SECOND = 1_000_000


#: Batch statistics are stored in folders of this many consecutive batch ids,
#: so a batch reads its drift history from one or two folders instead of
#: listing every batch the monitor ever ran.
STATS_GROUP = 1000


def recent_batches(spark: SparkSession, table: str, batch_id: int, count: int) -> DataFrame:
    """The ``count`` statistics rows with the largest batch ids <= ``batch_id``.

    Folders are read from the batch's own group backwards until they hold
    enough rows; empty batches write no row, so a long idle spell only adds
    folders to read, never changes the answer.
    """
    folders = []
    group = batch_id // STATS_GROUP
    while group >= 0:
        folder = f"{table}/batch_group={group}"
        if path_exists(spark, folder):
            folders.append(folder)
            rows = (spark.read.option("basePath", table).parquet(*folders)
                    .filter(F.col("batch_id") <= batch_id))
            if group == 0 or rows.limit(count).count() >= count:
                return rows.orderBy(F.desc("batch_id")).limit(count).drop("batch_group")
        group -= 1
    raise FileNotFoundError(f"no statistics up to batch {batch_id} under {table}")


def start_batch_monitor(messages: DataFrame, root: str, trigger: dict | None = None):
    """Archive each micro-batch and append its six KPIs (window = micro-batch).

    Tables under ``root``: archive, quarantine, batch_stats, kpis and
    observations (one processing-time observation per non-empty batch).
    An empty batch writes nothing and leaves the drift history unchanged.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t0 = time.time()
        started = dt.datetime.now(dt.timezone.utc)
        accepted = ingest_batch(batch, batch_id, f"{root}/archive", f"{root}/quarantine")
        if accepted.isEmpty():
            accepted.unpersist()
            return
        rows = clean_measures(accepted.select(*FIELDS)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        profile = K.window_profile(rows, "batch_id")
        stats = f"{root}/batch_stats"
        write_batch(profile.drop("batch_id"), f"{stats}/batch_group={batch_id // STATS_GROUP}",
                    batch_id)
        # Only this batch and the batches before it, so a replay sees the same
        # history; drift needs no more than DRIFT_HISTORY of them.
        history = recent_batches(spark, stats, batch_id, K.DRIFT_HISTORY + 1)
        drifted = K.with_drift(history, "batch_id").filter(F.col("batch_id") == batch_id)
        kpis = K.to_long_form(K.with_kpi_values(drifted), ["batch_id"])
        stamped = kpis.drop("batch_id").withColumns({
            "computed_at": F.current_timestamp(),
            "processing_start": F.lit(started),
            "processing_end": F.current_timestamp(),
        })
        write_batch(stamped, f"{root}/kpis", batch_id)
        accepted.unpersist()
        obs = spark.createDataFrame(
            [("window", dt.datetime.now(dt.timezone.utc), time.time() - t0)],
            "metric string, observed_at timestamp, seconds double")
        write_batch(obs, f"{root}/observations", batch_id)

    writer = dedup_deliveries(messages).writeStream.foreachBatch(each)
    return start(writer, f"{root}/_checkpoint", trigger)


def replace_windows(fresh: DataFrame, table: str, days: list[dt.date]) -> None:
    """Put the window rows ``fresh`` into a table partitioned by window_day.

    Rows of other windows on the same days are kept: the touched day
    partitions are read, merged with the new rows and frozen in the shared
    checkpoint folder before they are overwritten. One row per window, so a
    day holds at most a few thousand rows.
    """
    spark = fresh.sparkSession
    checkpoint_root(spark)
    merged = fresh
    try:
        old = spark.read.parquet(table).filter(F.col("window_day").isin(days))
    except AnalysisException:
        old = None
    if old is not None:
        kept = old.join(fresh.select("window_start"), "window_start", "left_anti")
        merged = kept.unionByName(fresh).checkpoint(eager=True)
    replace_partitions(merged, table, ["window_day"])


def start_event_window_monitor(messages: DataFrame, root: str, width_seconds: int = HOUR,
                               trigger: dict | None = None):
    """Keep integrity KPIs per event-time window current as messages arrive.

    Tables under ``root``: archive (by event day, then batch), quarantine,
    window_profile (one row per window) and kpis (six rows per window), the
    last two partitioned by UTC day. A micro-batch recomputes the profiles of
    the windows its rows fall in, reading only the archive folders of their
    days and, through the pushed-down time range, mostly the files of those
    windows; then it recomputes drift and KPIs from the earliest touched day
    onwards, over the per-window profiles.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = ingest_batch(batch, batch_id, f"{root}/archive", f"{root}/quarantine",
                                by_event_day=True)
        # The windows one micro-batch touches span its rows' event times, a
        # bounded set of hours; as literals they prune the archive scan.
        touched = (tumble(accepted.select("event_day", "event_time"), width_seconds)
                   .select("event_day", F.unix_micros("window_start").alias("start")).distinct().collect())
        accepted.unpersist()
        if not touched:
            return
        days = sorted({r["event_day"] for r in touched})
        # Microseconds since 1970: datetimes would pass through the driver's time zone.
        windows = sorted({r["start"] for r in touched})
        day_folders = [f"{root}/archive/event_day={d.isoformat()}" for d in days]
        archive = spark.read.option("basePath", f"{root}/archive").parquet(*day_folders)
        last_end = windows[-1] + width_seconds * MICROS_PER_SECOND
        in_range = ((F.col("event_time") >= F.timestamp_micros(F.lit(windows[0])))
                    & (F.col("event_time") < F.timestamp_micros(F.lit(last_end))))
        rows = tumble(clean_measures(archive.filter(in_range).select("event_time", *FIELDS)),
                      width_seconds).filter(F.unix_micros("window_start").isin(windows))
        fresh = K.window_profile(rows, "window_start").withColumn(
            "window_day", utc_day("window_start"))
        replace_windows(fresh, f"{root}/window_profile", days)
        profiles = spark.read.parquet(f"{root}/window_profile").drop("window_day")
        wide = K.with_kpi_values(K.with_drift(profiles, "window_start"))
        changed = wide.filter(utc_day("window_start") >= F.lit(days[0]))
        kpis = K.to_long_form(changed, ["window_start"]).withColumns({
            "window_end": F.timestamp_micros(F.unix_micros("window_start")
                                             + F.lit(width_seconds * MICROS_PER_SECOND)),
            "window_day": utc_day("window_start"),
        })
        replace_partitions(kpis, f"{root}/kpis", ["window_day"])

    writer = dedup_deliveries(messages).writeStream.foreachBatch(each)
    return start(writer, f"{root}/_checkpoint", trigger)
