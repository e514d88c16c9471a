"""Queries over stored KPI rows.

A restarted monitor writes its last batch again, so "current" rows keep,
per (feed, batch_id, KPI name with edge white space removed), only the
latest write (ties to the larger row_key). Collapsing uses ``max_by``, a
partial aggregate, so a feed or batch with many rewrites is reduced on the
map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamperscope.functions.columns import trimmed, utc_day
from tamperscope.operators.joins import sized_for_broadcast
from tamperscope.operators.kpis import DEFAULT_THRESHOLDS, VOLUME_KPI, alert_flag
from tamperscope.operators.ordered import PART, range_frozen

STORED_COLUMNS = ["row_key", "feed", "batch_id", "computed_at", "kpi_name", "kpi_value",
                  "threshold", "is_anomaly"]

#: Severity bands of the dashboard panels: (lower bound, colour), ascending.
ANOMALY_PCT_BANDS = [(0.0, "green"), (10.0, "yellow"), (20.0, "red")]
ANOMALY_PCT_SERIES_BANDS = [(0.0, "green"), (20.0, "red")]
TOTAL_ALERT_BANDS = [(0.0, "green"), (5.0, "orange"), (15.0, "red")]
ALERT_BREAKDOWN_BANDS = [(0.0, "green"), (3.0, "orange"), (10.0, "red")]

#: Longest KPI name the KPI table accepts.
MAX_KPI_NAME_LENGTH = 100


def current_rows(history: DataFrame, as_of: dt.datetime | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Latest write per (feed, batch_id, trimmed name), optionally as of an instant.

    Adds ``name`` (the trimmed KPI name); other columns are as stored.
    """
    cols = columns or STORED_COLUMNS
    rows = history if as_of is None else history.filter(F.col("computed_at") <= F.lit(as_of))
    rows = rows.withColumn("name", trimmed("kpi_name"))
    latest = F.max_by(F.struct(*cols), F.struct("computed_at", "row_key"))
    return (rows.groupBy("feed", "batch_id", "name").agg(latest.alias("_row"))
            .select("name", *[F.col(f"_row.{c}").alias(c) for c in cols if c not in ("name",)]))


def nan_null(c: str | Column) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def latest_per_feed(current: DataFrame, name: str) -> DataFrame:
    """Per feed, the current row of KPI ``name`` with the largest batch_id."""
    rows = current.filter(F.col("name") == name)
    last = F.max_by(F.struct("batch_id", "kpi_value", "computed_at"), F.col("batch_id"))
    return rows.groupBy("feed").agg(last.alias("_r")).select(
        "feed", "_r.batch_id", "_r.kpi_value", "_r.computed_at")


def recomputed_flag(history: DataFrame) -> DataFrame:
    """Add ``expected_threshold`` (stored, else the name's default) and
    ``expected`` (value rounded to 9 decimals > threshold; false for volume,
    NaN or a missing threshold)."""
    name = trimmed("kpi_name")
    default = F.lit(None).cast("double")
    for kpi, thr in DEFAULT_THRESHOLDS.items():
        default = F.when(name == kpi, F.lit(float(thr))).otherwise(default)
    thr = F.coalesce(F.col("threshold"), default)
    flag = F.when(name == VOLUME_KPI, F.lit(False)).otherwise(alert_flag(F.col("kpi_value"), thr))
    return history.withColumns({"expected_threshold": thr, "expected": flag})


def kpi_contract_reason(history: DataFrame) -> Column:
    """First failed rule of the KPI table contract, or NULL."""
    v = F.col("kpi_value")
    missing = F.col("computed_at").isNull() | F.col("kpi_name").isNull() | v.isNull()
    return (F.when(missing, F.lit("missing_field"))
            .when(F.char_length("kpi_name") > MAX_KPI_NAME_LENGTH, F.lit("too_long"))
            .when(F.isnan(v) | (F.abs(v) == float("inf")), F.lit("non_finite_value")))


def alert_episodes(current: DataFrame, partitions: int | None = None) -> DataFrame:
    """Maximal runs of consecutive alerting rows per feed and KPI name.

    Gaps and islands: along a (feed, name) ordered by batch_id, a row's
    ordinal minus its ordinal among alerting rows is constant within a run
    of alerts. Both ordinals are two-level prefix counts, so no single task
    holds a whole feed: the rows are range partitioned on (feed, name,
    batch_id), and each partition starts from the counts of the same KPI in
    earlier partitions (one row per partition and KPI). A run cut by a
    partition edge gets the same run number on both sides and is joined up
    by the final grouping.
    """
    flagged = current.select(
        "feed", "name", "batch_id", "computed_at",
        F.coalesce(F.col("is_anomaly"), F.lit(False)).cast("long").alias("_alert"))
    staged = range_frozen(flagged, ["feed", "name", "batch_id"], partitions)
    per_part = staged.groupBy(PART, "feed", "name").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_alert").alias("_alerts"))
    before = Window.partitionBy("feed", "name").orderBy(PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sized_for_broadcast(per_part.select(
        F.col(PART).alias("_part"), F.col("feed").alias("_feed"), F.col("name").alias("_name"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_off"),
        F.coalesce(F.sum("_alerts").over(before), F.lit(0)).alias("_alert_off")))
    same = ((staged[PART] == offsets["_part"]) & staged["feed"].eqNullSafe(offsets["_feed"])
            & staged["name"].eqNullSafe(offsets["_name"]))
    within = Window.partitionBy(PART, "feed", "name").orderBy("batch_id")
    ordinals = staged.join(offsets, same).withColumn(
        "_run", (F.col("_row_off") + F.row_number().over(within))
        - (F.col("_alert_off") + F.sum("_alert").over(
            within.rowsBetween(Window.unboundedPreceding, 0))))
    runs = ordinals.filter(F.col("_alert") == 1)
    return runs.groupBy("feed", F.col("name").alias("kpi_name"), "_run").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count(F.lit(1)).alias("batches"),
        F.min_by("computed_at", "batch_id").alias("start_at"),
        F.max_by("computed_at", "batch_id").alias("end_at"),
    ).drop("_run")


def alerts_by_day(current: DataFrame) -> DataFrame:
    """Current alerting rows per feed and UTC day of computed_at."""
    return (current.filter(F.col("is_anomaly"))
            .groupBy("feed", utc_day("computed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts")))
