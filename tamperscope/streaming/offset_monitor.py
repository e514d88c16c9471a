"""A monitor whose windows are fixed ranges of message offsets, so it can be replayed.

A batch is a range of consecutive offsets of every topic partition. Its KPIs depend on the
messages alone, not on how they are spread over files or in which order they arrive: a
message that comes late changes the batch it belongs to, and the drift of the batches that
use that one as history.

Nothing is ever overwritten but what the same micro-batch wrote before a restart. Each
micro-batch adds its own rows to every table, and readers take the latest row of a key, so
a stop at any point leaves whole tables. Whether a message came before is looked up in the
archive and the quarantine, by ranges of offsets, so no state grows with the stream.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamperscope.operators import kpis as K
from tamperscope.operators.windows import FIELDS, clean_measures
from tamperscope.sources.tables import folder_numbers
from tamperscope.streaming.ingest import MESSAGE_KEY, archive_rows, check, quarantine_rows
from tamperscope.streaming.runner import start
from tamperscope.streaming.sinks import replace_partitions, write_batch

BATCH_OFFSETS = 100
#: Batches whose rows share a folder, so a micro-batch reads only folders near its offsets.
GROUP_BATCHES = 1000
GROUP, VERSION = "batch_group", "micro_batch"


def latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows that the latest micro-batch wrote for each key."""
    others = [c for c in rows.columns if c not in key]
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*others), VERSION).alias("_row"))
            .select(*key, *[f"_row.{c}" for c in others]))


def current_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The KPI rows of every batch as they are now."""
    return latest(spark.read.parquet(f"{root}/kpis"), ["batch_id", "kpi_name"]).drop(GROUP, VERSION)


def _groups(spark: SparkSession, table: str, groups: Sequence[int]) -> DataFrame | None:
    """The rows in the folders of ``groups``, as far as there are any."""
    found = sorted(set(groups) & set(folder_numbers(spark, table, GROUP)))
    if not found:
        return None
    return spark.read.option("basePath", table).parquet(*[f"{table}/{GROUP}={g}" for g in found])


def _with_neighbours(spark: SparkSession, table: str, groups: Sequence[int], count: int) -> DataFrame:
    """Current profiles in ``groups`` and in as many groups around as hold ``count`` batches on each side."""
    known = sorted(folder_numbers(spark, table, GROUP))
    chosen = [g for g in known if groups[0] <= g <= groups[-1]]
    for side in ([g for g in reversed(known) if g < groups[0]], [g for g in known if g > groups[-1]]):
        near: list[int] = []
        for group in side:
            near.append(group)
            if _groups(spark, table, near).select("batch_id").distinct().limit(count).count() == count:
                break
        chosen += near
    return latest(_groups(spark, table, chosen), ["batch_id"])


def start_offset_monitor(messages: DataFrame, root: str, batch_offsets: int = BATCH_OFFSETS,
                         trigger: dict | None = None):
    """Archive messages once each and keep the six KPIs of every batch of offsets current.

    Tables under ``root``: archive, quarantine (with reasons), profiles (statistics of a
    batch), kpis and observations (one processing time for each micro-batch with accepted
    rows). Read the KPIs with ``current_kpis``. Batches without accepted rows have none and
    are left out of the drift history.
    """
    def each(batch: DataFrame, micro_batch: int) -> None:
        spark = batch.sparkSession
        began, started = time.time(), dt.datetime.now(dt.timezone.utc)
        batch_id = F.floor(F.col("msg_offset") / batch_offsets).cast("bigint")
        place = {"batch_id": batch_id, GROUP: F.floor(batch_id / GROUP_BATCHES).cast("bigint"),
                 VERSION: F.lit(micro_batch).cast("bigint")}
        received = batch.dropDuplicates(MESSAGE_KEY).persist()
        # A micro-batch of n messages touches n folders at most.
        touched = sorted(r[0] for r in received.select(place[GROUP]).distinct().collect())
        stored = {table: rows.filter(F.col(VERSION) != micro_batch) for table in ("archive", "quarantine")
                  if (rows := _groups(spark, f"{root}/{table}", touched)) is not None}
        new = received
        for rows in stored.values():
            new = new.join(rows.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        checked = check(new).persist()
        replace_partitions(quarantine_rows(checked).withColumns(place), f"{root}/quarantine", [GROUP, VERSION])
        accepted = archive_rows(checked, keep=MESSAGE_KEY).withColumns(place).persist()
        replace_partitions(accepted, f"{root}/archive", [GROUP, VERSION], split_by="row_key")
        used = [accepted, checked, received]
        if not accepted.isEmpty():
            # Profiles go over their rows twice. Those just archived are still at hand, so only
            # earlier ones of the same batches are read back, once.
            rows = accepted.select("batch_id", *FIELDS)
            if "archive" in stored:
                changed = rows.select("batch_id").distinct()
                earlier = stored["archive"].select("batch_id", *FIELDS).join(changed, "batch_id", "left_semi").persist()
                used.insert(0, earlier)
                rows = rows.unionByName(earlier)
            profiles = K.window_profile(clean_measures(rows), "batch_id")
            fresh = profiles.withColumns({GROUP: F.floor(F.col("batch_id") / GROUP_BATCHES).cast("bigint"), VERSION: place[VERSION]})
            replace_partitions(fresh, f"{root}/profiles", [GROUP, VERSION])
            # One row per batch: those that changed, and those that have a changed one as history.
            around = _with_neighbours(spark, f"{root}/profiles", touched, K.DRIFT_HISTORY)
            history = Window.orderBy("batch_id").rowsBetween(-K.DRIFT_HISTORY, 0)
            affected = (K.with_drift(around, "batch_id")
                        .withColumn("_affected", F.max(F.col(VERSION) == micro_batch).over(history)).filter("_affected"))
            kpis = K.to_long_form(K.with_kpi_values(affected), ["batch_id", GROUP]).withColumns({
                VERSION: place[VERSION], "computed_at": F.current_timestamp(),
                "processing_start": F.lit(started), "processing_end": F.current_timestamp()})
            replace_partitions(kpis, f"{root}/kpis", [GROUP, VERSION])
            seconds = spark.range(1).select(
                F.lit("window").alias("metric"), F.current_timestamp().alias("observed_at"), F.lit(time.time() - began).alias("seconds"))
            write_batch(seconds, f"{root}/observations", micro_batch)
        for frame in used:
            frame.unpersist()

    return start(messages.writeStream.foreachBatch(each), f"{root}/_checkpoint", trigger)
