"""Monitoring queries over the stored KPI history (dashboard panels and audits).

Panels answer as of an explicit instant; a replayed batch counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.functions.columns import severity, trimmed
from tamperscope.operators import history as H
from tamperscope.session import use_utc
from tamperscope.sources.tables import KPI_HISTORY, read_table

#: The instant the dashboard answers for, and its trailing range.
AS_OF = dt.datetime(2025, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
LOOKBACK = dt.timedelta(days=1)
#: The day looked up by the lookup job.
LOOKUP_START = dt.datetime(2025, 3, 10, 0, 0, 0, tzinfo=dt.timezone.utc)
LOOKUP_END = dt.datetime(2025, 3, 11, 0, 0, 0, tzinfo=dt.timezone.utc)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, KPI_HISTORY)


def _current(spark: SparkSession, folder: str, as_of: dt.datetime | None = AS_OF,
             after: dt.datetime | None = None) -> DataFrame:
    """Current rows as of an instant, optionally only those written after another.

    The latest write of a key is kept, so older writes can be left out before it is sought.
    """
    rows = _history(spark, folder)
    if after is not None:
        rows = rows.filter(F.col("computed_at") > F.lit(after))
    return H.current_rows(rows, as_of)


def dedup_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """One current stored row per feed, batch and KPI (latest write), as stored."""
    return _current(spark, folder, None).select(*H.STORED_COLUMNS)


def current_anomaly_pct(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Latest anomaly rate per feed in percent, with a traffic-light severity."""
    last = H.latest_per_feed(_current(spark, folder, as_of), "anomaly_rate")
    pct = H.nan_null(F.col("kpi_value") * 100)
    return last.select("feed", "batch_id", pct.alias("anomaly_pct"),
                       severity(pct, H.ANOMALY_PCT_BANDS).alias("severity"))


def current_volume(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rows in the latest non-empty stored batch of each feed."""
    last = H.latest_per_feed(_current(spark, folder, as_of), "data_volume")
    return last.select("feed", "batch_id", F.col("kpi_value").alias("volume"))


def records_processed(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Total rows processed per feed from current volume KPIs."""
    vol = _current(spark, folder, as_of).filter(F.col("name") == "data_volume")
    return vol.groupBy("feed").agg(F.sum("kpi_value").cast("bigint").alias("records"))


def total_alerts(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Cumulative current alerts per feed with a severity band."""
    current = _current(spark, folder, as_of)
    alerts = current.groupBy("feed").agg(F.count_if(F.col("is_anomaly")).alias("alerts"))
    return alerts.select("feed", "alerts",
                         severity(F.col("alerts"), H.TOTAL_ALERT_BANDS).alias("severity"))


def _series(spark: SparkSession, folder: str, names: dict[str, str],
            as_of: dt.datetime = AS_OF, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    current = _current(spark, folder, as_of, as_of - lookback)
    field = F.lit(None).cast("string")
    for name, label in names.items():
        field = F.when(F.col("name") == name, F.lit(label)).otherwise(field)
    rows = current.filter(F.col("name").isin(list(names)))
    return rows.select("feed", "batch_id", field.alias("field"), F.col("computed_at").alias("ts"),
                       H.nan_null("kpi_value").alias("value"))


def zscore_series(spark: SparkSession, folder: str) -> DataFrame:
    """Stored max z-score of price and quantity over the last day."""
    return _series(spark, folder, {"zscore_max_price": "price", "zscore_max_quantity": "quantity"})


def drift_series(spark: SparkSession, folder: str) -> DataFrame:
    """Stored drift of price and quantity over the last day."""
    return _series(spark, folder, {"drift_price": "price", "drift_quantity": "quantity"})


def alert_breakdown(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Current alerts per feed and KPI name, with a severity band."""
    current = _current(spark, folder, as_of).filter(F.col("is_anomaly"))
    counts = current.groupBy("feed", F.col("name").alias("kpi_name")).agg(
        F.count(F.lit(1)).alias("alerts"))
    return counts.withColumn("severity", severity(F.col("alerts"), H.ALERT_BREAKDOWN_BANDS))


def anomaly_pct_series(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF,
                       lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Stored anomaly rate in percent over the last day, with severity."""
    rows = _current(spark, folder, as_of, as_of - lookback).filter(F.col("name") == "anomaly_rate")
    pct = H.nan_null(F.col("kpi_value") * 100)
    return rows.select("feed", "batch_id", F.col("computed_at").alias("ts"), pct.alias("pct"),
                       severity(pct, H.ANOMALY_PCT_SERIES_BANDS).alias("severity"))


def severity_band(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-light severity of every stored anomaly-rate row, replays included."""
    rows = _history(spark, folder).filter(trimmed("kpi_name") == "anomaly_rate")
    pct = F.col("kpi_value") * 100
    band = F.when(F.isnan(pct), F.lit(None)).otherwise(severity(pct, H.ANOMALY_PCT_BANDS))
    return rows.select("row_key", pct.alias("pct"), band.alias("severity"))


def flag_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Alert flag recomputed from value and (stored or default) threshold."""
    rows = H.recomputed_flag(_history(spark, folder))
    return rows.select("row_key", F.col("expected_threshold").alias("threshold"),
                       F.col("expected").alias("is_anomaly"))


def kpi_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose alert flag is missing or disagrees with the recomputed one."""
    rows = H.recomputed_flag(_history(spark, folder))
    bad = F.col("is_anomaly").isNull() | (F.col("is_anomaly") != F.col("expected"))
    return rows.filter(bad).select("row_key", "feed", "batch_id", "kpi_name", "kpi_value",
                                   F.col("is_anomaly").alias("stored"), "expected")


def check_kpi_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Stored KPI rows failing the KPI table's rules, with the first failed rule."""
    rows = _history(spark, folder)
    reason = H.kpi_contract_reason(rows)
    return rows.select("row_key", reason.alias("reject_reason")).filter(
        F.col("reject_reason").isNotNull())


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive alerting batches per feed and KPI."""
    return H.alert_episodes(_current(spark, folder, None)).select(
        "feed", "kpi_name", "first_batch_id", "last_batch_id", "batches", "start_at", "end_at")


def lookup_kpi_history(spark: SparkSession, folder: str, start: dt.datetime = LOOKUP_START,
                       end: dt.datetime = LOOKUP_END) -> DataFrame:
    """Stored alerting KPI rows of one day, by time and alert flag (pushed to the scan)."""
    rows = _history(spark, folder)
    return rows.filter((F.col("computed_at") >= F.lit(start)) & (F.col("computed_at") < F.lit(end))
                       & (F.col("is_anomaly") == F.lit(True)))
