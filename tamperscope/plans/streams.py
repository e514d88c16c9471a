"""Streaming jobs run to completion over the tables of a folder.

Each job streams a table (file by file), drains it with an available-now
trigger into a fresh folder below the session's checkpoint folder, and
returns the final state of its output table. The same ``start_*``
functions run continuously against a live source with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.session import run_folder, use_utc
from tamperscope.sources.tables import ARCHIVE, MESSAGES, read_table, stream_table
from tamperscope.streaming import archive_streams as S
from tamperscope.streaming import ingest as I
from tamperscope.streaming import monitor as MON
from tamperscope.streaming import offset_monitor as OM
from tamperscope.streaming import scoring as SC
from tamperscope.streaming.runner import finish
from tamperscope.streaming.sinks import read_keyed

KPI_COLUMNS = ["window_start", "window_end", "kpi_name", "kpi_value", "threshold", "is_anomaly"]


def _source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, folder, table)


def follow_messages(spark: SparkSession, folder: str, stream: str, root: str) -> None:
    """Process the messages that are new since the last run on ``root``.

    ``stream`` is ingest, event-monitor, batch-monitor or offset-monitor; its tables and its progress stay
    under ``root``, which all executors must share.
    """
    messages = _source(spark, folder, MESSAGES)
    if stream == "ingest":
        I.run_ingest(spark, messages, root)
    else:
        starts = {"event-monitor": MON.start_event_window_monitor, "batch-monitor": MON.start_batch_monitor,
                  "offset-monitor": OM.start_offset_monitor}
        finish(starts[stream](messages, root))


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message once, as written by the deduplicating message stream."""
    root = run_folder(spark, "dedup-messages")
    finish(I.start_dedup(_source(spark, folder, MESSAGES), f"{root}/messages", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/messages").select(
        "topic_partition", "msg_offset", "msg_timestamp", "value")


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows appended by the ingest stream (accepted messages, once each)."""
    root = run_folder(spark, "ingest")
    archive = I.run_ingest(spark, _source(spark, folder, MESSAGES), root)
    return archive.select("row_key", "tx_id", "user_id", "event_time", "price", "quantity",
                          "category", "is_poisoned", "attack_type", "ingested_at")


def stream_gate_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Gate outcome totals after the archive stream is drained."""
    root = run_folder(spark, "gate-totals")
    finish(S.start_gate_totals(_source(spark, folder, ARCHIVE), f"{root}/totals", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/totals").select(
        "outcome", F.col("records").cast("bigint").alias("records"))


def stream_latest_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest accepted values after the archive stream is drained."""
    root = run_folder(spark, "latest-by-user")
    finish(S.start_latest_by_user(_source(spark, folder, ARCHIVE), f"{root}/latest", f"{root}/_checkpoint"))
    return S.read_latest(spark, f"{root}/latest").select(
        "user_id", "event_time", "row_key", "price", "quantity")


def stream_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift per hourly window after the archive stream is drained."""
    root = run_folder(spark, "stream-drift")
    finish(S.start_stream_drift(_source(spark, folder, ARCHIVE), f"{root}/window_stats",
                                f"{root}/drift", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/drift").select("window_start", "field", "value", "is_anomaly")


def stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per 90-second event-time window closed by the watermark."""
    root = run_folder(spark, "window-counts")
    finish(S.start_window_counts(_source(spark, folder, ARCHIVE), f"{root}/counts", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/counts")


def stream_window_counts_final(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per 90-second event-time window once the stream is drained,
    windows still open included; rows behind the watermark are not counted."""
    root = run_folder(spark, "window-counts-final")
    finish(S.start_window_counts_final(_source(spark, folder, ARCHIVE), f"{root}/counts",
                                       f"{root}/_checkpoint"))
    return read_keyed(spark, f"{root}/counts").select("window_start", "window_end", "n")


def monitor_event_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly integrity KPIs kept by the replayable event-time monitor."""
    root = run_folder(spark, "event-monitor")
    finish(MON.start_event_window_monitor(_source(spark, folder, MESSAGES), root))
    return spark.read.parquet(f"{root}/kpis").select(*KPI_COLUMNS)


def monitor_transaction_stream(spark: SparkSession, folder: str) -> DataFrame:
    """KPI rows appended by the per-micro-batch monitor."""
    root = run_folder(spark, "batch-monitor")
    finish(MON.start_batch_monitor(_source(spark, folder, MESSAGES), root))
    return spark.read.parquet(f"{root}/kpis").select(
        "batch_id", "kpi_name", "kpi_value", "threshold", "is_anomaly", "computed_at",
        "processing_start", "processing_end")


def monitor_batch_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Six integrity KPIs of every 100 message offsets, kept by the replayable monitor."""
    root = run_folder(spark, "offset-monitor")
    finish(OM.start_offset_monitor(_source(spark, folder, MESSAGES), root))
    return OM.current_kpis(spark, root).select(
        "batch_id", "kpi_name", "kpi_value", "threshold", "is_anomaly", "computed_at")


def score_transaction_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of being poisoned of each accepted message, learned from the labelled archive."""
    root = run_folder(spark, "scoring")
    messages = _source(spark, folder, MESSAGES)
    model = SC.train_message_model(read_table(spark, folder, ARCHIVE), f"{root}/model")
    finish(SC.start_scoring(messages, model, f"{root}/scores", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/scores")
