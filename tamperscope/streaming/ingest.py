"""Message ingestion: deduplicate deliveries, decode, check, quarantine, archive.

Repeated deliveries (same topic partition and offset, identical rows) are
dropped by Spark's streaming deduplication, whose keys are kept in the
checkpoint. Keys never expire: partitions are read at different speeds and a
restart can read far back, so no broker time tells that a message is a repeat.
Each micro-batch then writes its quarantined and accepted rows into its own
batch partition, so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.functions.columns import utc_day
from tamperscope.sources import messages as M
from tamperscope.streaming.runner import finish, start
from tamperscope.streaming.sinks import replace_partitions, write_batch

MESSAGE_KEY = ["topic_partition", "msg_offset"]


def dedup_deliveries(messages: DataFrame) -> DataFrame:
    """Keep each (topic_partition, msg_offset) once, in a stream or a table, in any order.

    A stream keeps one key per message in its state; for long-running streams choose the
    RocksDB state store, which holds it on disk.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def check(messages: DataFrame) -> DataFrame:
    """Decode and add the first failed archive rule (reject_reason)."""
    decoded = M.decode(messages, keep=(*MESSAGE_KEY, "msg_timestamp", "value"))
    return decoded.withColumn("reject_reason", M.archive_reject_reason(decoded))


def archive_rows(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted messages as archive rows keyed by source coordinates; ``keep`` names further columns."""
    return M.stamp_ingest(checked.filter(F.col("reject_reason").isNull()), keep=keep)


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rejected messages with their reason and the raw text."""
    return checked.filter(F.col("reject_reason").isNotNull()).select(
        *MESSAGE_KEY, "msg_timestamp", "value", "reject_reason")


def ingest_batch(batch: DataFrame, batch_id: int, archive: str, quarantine: str,
                 by_event_day: bool = False) -> DataFrame:
    """Write one micro-batch: quarantine and archive partitions of this batch.

    With ``by_event_day`` the archive is laid out by the UTC day of
    event_time first (``event_day=<day>/batch_id=<id>``) and the batch
    replaces exactly the (day, batch) partitions it holds, so a later read of
    a few days lists and scans only their folders (the returned rows then
    carry event_day and batch_id). Returns the accepted rows (persisted) for
    callers that compute more.
    """
    checked = check(batch).persist()
    write_batch(quarantine_rows(checked), quarantine, batch_id)
    accepted = archive_rows(checked)
    if by_event_day:
        accepted = accepted.withColumns({
            "event_day": utc_day("event_time"),
            "batch_id": F.lit(batch_id).cast("long"),
        }).persist()
        replace_partitions(accepted, archive, ["event_day", "batch_id"], split_by="row_key")
    else:
        accepted = accepted.persist()
        write_batch(accepted, archive, batch_id)
    checked.unpersist()
    return accepted


def start_ingest(messages: DataFrame, archive: str, quarantine: str, checkpoint: str,
                 trigger: dict | None = None):
    """Start the ingest stream over a streaming message DataFrame."""
    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, archive, quarantine).unpersist()

    writer = dedup_deliveries(messages).writeStream.foreachBatch(each)
    return start(writer, checkpoint, trigger)


def start_dedup(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start a stream that writes each message once to a Parquet table."""
    writer = dedup_deliveries(messages).writeStream.format("parquet").option("path", out)
    return start(writer, checkpoint, trigger)


def run_ingest(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Drain a message stream into ``root``/archive and ``root``/quarantine."""
    finish(start_ingest(messages, f"{root}/archive", f"{root}/quarantine", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/archive").drop("batch_id")
