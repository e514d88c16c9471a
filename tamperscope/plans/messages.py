"""Jobs over the raw message table: decode, check, stamp, quarantine, encode.

A message is identified by (topic_partition, msg_offset); a repeated
delivery is an identical row. Checks that report per message decode first
and then drop repeats, so the shuffle carries only the small decoded result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.functions.columns import utc_day
from tamperscope.session import use_utc
from tamperscope.sources import messages as M
from tamperscope.sources.tables import ARCHIVE, MESSAGES, read_table, spread

MESSAGE_KEY = ["topic_partition", "msg_offset"]
DECODED_COLUMNS = [*MESSAGE_KEY, *M.FIELD_NAMES, "corrupt"]

#: Ingest instant used when stamping decoded messages without a live clock.
DEFAULT_INGEST_INSTANT = dt.datetime(2025, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, folder, MESSAGES))


def decoded_messages(spark: SparkSession, folder: str, keep: tuple[str, ...] = tuple(MESSAGE_KEY)) -> DataFrame:
    """Every delivery decoded, with the internal not-an-object marker."""
    return M.decode(_messages(spark, folder), keep=keep)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The eight typed fields of every delivery, with a corrupt-record flag."""
    return decoded_messages(spark, folder).select(*DECODED_COLUMNS)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON message per archived row, explicit nulls, microsecond UTC time."""
    use_utc(spark)
    return M.encode(read_table(spark, folder, ARCHIVE))


def stamp_ingest(spark: SparkSession, folder: str,
                 ingested_at: dt.datetime = DEFAULT_INGEST_INSTANT) -> DataFrame:
    """Decoded deliveries with a storage key from source coordinates and an ingest time."""
    return M.stamp_ingest(decoded_messages(spark, folder), F.lit(ingested_at))


def check_archive_contract(spark: SparkSession, folder: str) -> DataFrame:
    """First failed rule of the archive contract per distinct message (NULL = passes)."""
    use_utc(spark)
    decoded = decoded_messages(spark, folder)
    reason = decoded.select(*MESSAGE_KEY, M.archive_reject_reason(decoded).alias("reject_reason"))
    return reason.dropDuplicates(MESSAGE_KEY)


def quarantine(checked: DataFrame) -> DataFrame:
    """Messages that failed the contract, with their reason."""
    return checked.filter(F.col("reject_reason").isNotNull())


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of quarantined messages by reason (UTC day of receipt)."""
    decoded = decoded_messages(spark, folder, keep=(*MESSAGE_KEY, "msg_timestamp"))
    reason = decoded.select(*MESSAGE_KEY, "msg_timestamp",
                            M.archive_reject_reason(decoded).alias("reason"))
    distinct = reason.filter(F.col("reason").isNotNull()).dropDuplicates(MESSAGE_KEY)
    return (distinct.groupBy(utc_day("msg_timestamp").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def accepted_messages(checked: DataFrame, ingested_at=None) -> DataFrame:
    """Archive rows for messages that pass the contract, keyed by source coordinates."""
    passed = checked.filter(F.col("reject_reason").isNull())
    return M.stamp_ingest(passed, ingested_at)


def ingest_messages_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted archive rows of all distinct messages (batch form of the ingest job)."""
    decoded = decoded_messages(spark, folder)
    checked = decoded.withColumn("reject_reason", M.archive_reject_reason(decoded))
    return accepted_messages(checked.dropDuplicates(MESSAGE_KEY))
