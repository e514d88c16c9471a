"""Integrity KPIs over the transaction archive, per hourly event-time window.

All archived rows count, replayed copies included, because the detector
watches what was stored. NaN prices are treated as missing. Windows are
1-hour tumbling windows on event_time in UTC; only windows with rows exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamperscope.functions.columns import MICROS_PER_SECOND, utc_day
from tamperscope.operators import kpis as K
from tamperscope.operators.windows import FIELDS, HOUR, clean_measures, data_volume, tumble, window_stats
from tamperscope.session import checkpoint_root, use_utc
from tamperscope.sources.tables import ARCHIVE, is_folder, read_table
from tamperscope.streaming.sinks import replace_partitions

KPI_COLUMNS = ["window_start", "window_end", "kpi_name", "kpi_value", "threshold", "is_anomaly"]


def hourly_rows(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Archive rows with their hourly window and NaN prices as NULL."""
    use_utc(spark)
    tx = read_table(spark, folder, ARCHIVE).select(*extra, "event_time", *FIELDS)
    return tumble(clean_measures(tx), HOUR)


def add_window_end(df: DataFrame, width_seconds: int = HOUR) -> DataFrame:
    return df.withColumn("window_end", F.timestamp_micros(
        F.unix_micros("window_start") + F.lit(width_seconds * MICROS_PER_SECOND)))


def kpis_of_rows(rows: DataFrame) -> DataFrame:
    """The six KPI rows per hourly window of rows that carry window_start."""
    return add_window_end(K.integrity_kpis(rows, "window_start")).select(*KPI_COLUMNS)


def integrity_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Six integrity KPIs per hourly window, with thresholds and alert flags."""
    return kpis_of_rows(hourly_rows(spark, folder))


def category_integrity_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The six integrity KPIs per stored category and hourly window.

    An attack aimed at one category is diluted in the all-rows KPIs; here each
    category is scored against its own windows, and its drift compares a
    window only with the earlier windows of the same category. Categories are
    taken as stored (no case or space folding); a NULL category is a group of
    its own, keyed by a flag so the per-window statistics still join on plain
    equality. The statistics are partial aggregates, so a category holding
    most rows costs no more than its number of windows.
    """
    rows = hourly_rows(spark, folder, extra=("category",)).withColumns({
        "category_missing": F.col("category").isNull(),
        "category": F.coalesce(F.col("category"), F.lit("")),
    })
    group = ["category", "category_missing"]
    kpis = K.integrity_kpis(rows, [*group, "window_start"], order="window_start", partition=group)
    return add_window_end(kpis).select(
        F.when(~F.col("category_missing"), F.col("category")).alias("category"), *KPI_COLUMNS)


def window_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, mean, sample deviation and maximum of price and quantity per window."""
    stats = window_stats(hourly_rows(spark, folder), "window_start")
    return stats.select("window_start", "n", "mean_price", "sd_price", "max_price",
                        "mean_quantity", "sd_quantity", "max_quantity")


def data_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rows per hourly window."""
    return data_volume(hourly_rows(spark, folder), "window_start")


def _zscore_max(spark: SparkSession, folder: str, field: str) -> DataFrame:
    stats = window_stats(hourly_rows(spark, folder), "window_start")
    value = K.zscore_of_max(field)
    return stats.select("window_start", value.alias("value"),
                        K.alert_flag(value, F.lit(K.ZSCORE_THRESHOLD)).alias("is_anomaly"))


def zscore_max_price(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score of each hourly window's largest price."""
    return _zscore_max(spark, folder, "price")


def zscore_max_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score of each hourly window's largest quantity."""
    return _zscore_max(spark, folder, "quantity")


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sided z-score outliers per hourly window and field, zero counts included."""
    profile = K.window_profile(hourly_rows(spark, folder), "window_start")
    return profile.select("window_start", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"outliers_{f}").alias("outliers"))
        for f in FIELDS])))


def anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of outlying price and quantity cells per hourly window."""
    profile = K.window_profile(hourly_rows(spark, folder), "window_start")
    value = K.anomaly_rate()
    return profile.select("window_start", value.alias("value"),
                          K.alert_flag(value, F.lit(K.ANOMALY_RATE_THRESHOLD)).alias("is_anomaly"))


def _drift(spark: SparkSession, folder: str, field: str) -> DataFrame:
    stats = window_stats(hourly_rows(spark, folder), "window_start", [field])
    drifted = K.with_drift(stats, "window_start", fields=[field])
    value = F.col(f"drift_{field}")
    return drifted.select("window_start", value.alias("value"),
                          K.alert_flag(value, F.lit(K.DRIFT_THRESHOLD)).alias("is_anomaly"))


def drift_price(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of each hourly mean price against up to 19 earlier windows."""
    return _drift(spark, folder, "price")


def drift_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of each hourly mean quantity against up to 19 earlier windows."""
    return _drift(spark, folder, "quantity")


def scored_rows(spark: SparkSession, folder: str,
                extra: tuple[str, ...] = ("row_key",)) -> DataFrame:
    """Every archived row with its window statistics, z-scores and outlier flags."""
    rows = hourly_rows(spark, folder, extra=extra)
    stats = window_stats(rows.select("window_start", *FIELDS), "window_start")
    return K.flag_outliers(K.attach_window_stats(rows, stats, "window_start"))


def flag_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived row with its z-scores and two-sided outlier flags per field."""
    return scored_rows(spark, folder).select(
        "row_key", "window_start", "z_price", "z_quantity", "price_outlier", "quantity_outlier")


def attach_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived row with the mean and sample deviation of its window."""
    rows = hourly_rows(spark, folder, extra=("row_key",))
    stats = window_stats(rows.select("window_start", *FIELDS), "window_start")
    joined = K.attach_window_stats(rows.select("row_key", "window_start"), stats, "window_start")
    return joined.select("row_key", "window_start", "n", "mean_price", "sd_price",
                         "mean_quantity", "sd_quantity")


def alerts_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Number of alerting KPIs in each hourly window."""
    kpis = K.integrity_kpis(hourly_rows(spark, folder), "window_start")
    return kpis.groupBy("window_start").agg(F.count_if("is_anomaly").alias("alerts"))


def alerts_by_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Number of alerting windows per KPI name; KPIs that never alert are absent."""
    kpis = K.integrity_kpis(hourly_rows(spark, folder), "window_start")
    return kpis.filter("is_anomaly").groupBy("kpi_name").agg(F.count(F.lit(1)).alias("alerts"))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal of each non-empty hourly window and the running row total.

    The ordered window runs over the per-window counts (one row per window).
    """
    vol = data_volume(hourly_rows(spark, folder), "window_start")
    spec = Window.orderBy("window_start")
    return vol.select(
        "window_start",
        F.row_number().over(spec).cast("bigint").alias("window_no"),
        "n",
        F.sum("n").over(spec.rowsBetween(Window.unboundedPreceding, 0)).alias("total"))


def tumble_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived row with its 90-second tumbling window bounds."""
    use_utc(spark)
    tx = read_table(spark, folder, ARCHIVE).select("row_key", "event_time")
    return tumble(tx, 90).select("row_key", "window_start", "window_end")


def user_integrity_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user daily z-score of the largest price and quantity, with an alert flag."""
    use_utc(spark)
    tx = clean_measures(read_table(spark, folder, ARCHIVE)
                        .select("user_id", "event_time", *FIELDS))
    rows = tx.withColumn("day", utc_day("event_time"))
    return K.user_day_zscores(rows)




def save_kpis(kpis: DataFrame, table: str) -> None:
    """Store KPI rows, replacing the rows of the same windows on a rerun.

    The table is partitioned by the UTC day of window_start. Rows of the
    touched days whose windows are not in ``kpis`` are kept: they are read,
    merged with the new rows and frozen in a checkpoint before the touched
    day partitions are overwritten.
    """
    spark = kpis.sparkSession
    checkpoint_root(spark)
    fresh = kpis.withColumn("window_day", utc_day("window_start")).checkpoint(eager=True)
    try:
        exists = is_folder(spark, table)
    except Exception:
        exists = False
    merged = fresh
    if exists:
        days = [r[0] for r in fresh.select("window_day").distinct().collect()]
        old = spark.read.parquet(table).filter(F.col("window_day").isin(days))
        kept = old.join(fresh.select("window_start").distinct(), "window_start", "left_anti")
        merged = kept.unionByName(fresh).checkpoint(eager=True)
    replace_partitions(merged, table, ["window_day"])


def save_integrity_kpis(spark: SparkSession, folder: str, table: str) -> None:
    """Compute the hourly KPIs of the archive in ``folder`` and store them in ``table``."""
    save_kpis(integrity_kpis(spark, folder), table)
