"""Reports over the archive: labels, lateness, approximate profiles, lookups,
replay removal, detector quality and a learned poisoning score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.functions.columns import MICROS_PER_SECOND, nan_to_null, round9, utc_day
from tamperscope.operators.series import last_value_on_grid
from tamperscope.operators.windows import HOUR, tumble
from tamperscope.plans.archive_kpis import scored_rows
from tamperscope.plans.publishing import accepted_archive
from tamperscope.session import use_utc
from tamperscope.sources.tables import ARCHIVE, read_table

AS_OF = dt.datetime(2025, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
RECENT = dt.timedelta(minutes=15)
LOOKUP_START = dt.datetime(2025, 3, 10, 0, 0, 0, tzinfo=dt.timezone.utc)
LOOKUP_END = dt.datetime(2025, 3, 11, 0, 0, 0, tzinfo=dt.timezone.utc)
#: A row stored more than this many seconds after its event time is late.
LATE_AFTER_SECONDS = 300
#: Relative standard deviation of the distinct-user estimate.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
#: Candidate z-score thresholds for calibration: 2.0, 2.1, ..., 4.0.
CANDIDATE_THRESHOLDS = tuple(round(2.0 + 0.1 * i, 1) for i in range(21))
DUPLICATE_FIELDS = ["tx_id", "user_id", "event_time", "price", "quantity", "category",
                    "is_poisoned", "attack_type"]


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, ARCHIVE)


def daily_poison_share(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of labelled transactions that are poisoned."""
    tx = _archive(spark, folder)
    return (tx.groupBy(utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count("is_poisoned").alias("labelled"),
                 F.count_if(F.col("is_poisoned")).alias("poisoned"))
            .withColumn("share", F.when(F.col("labelled") > 0,
                                        F.col("poisoned") / F.col("labelled"))))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per UTC day (HyperLogLog++, 1% relative deviation)."""
    tx = _archive(spark, folder)
    return (tx.groupBy(utc_day("event_time").alias("day"))
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users")))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of price per hourly window."""
    tx = tumble(_archive(spark, folder).select("event_time", "price"), HOUR)
    q = F.percentile_approx(nan_to_null("price"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (tx.groupBy("window_start").agg(q.alias("_q"))
            .select("window_start", *[F.col("_q")[i].alias(n)
                                      for i, n in enumerate(("p50", "p90", "p99"))]))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily profile of how late rows reach the archive (UTC day of storage)."""
    tx = _archive(spark, folder).filter(F.col("ingested_at").isNotNull())
    lateness = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(float(MICROS_PER_SECOND))
    return (tx.groupBy(utc_day("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(lateness > LATE_AFTER_SECONDS).alias("late_rows"),
                 F.max(lateness).alias("max_lateness_seconds")))


def lookup_archive(spark: SparkSession, folder: str, start: dt.datetime = LOOKUP_START,
                   end: dt.datetime = LOOKUP_END) -> DataFrame:
    """Archived poisoned rows of one day; both predicates reach the Parquet scan."""
    tx = _archive(spark, folder)
    return tx.filter((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
                     & (F.col("is_poisoned") == F.lit(True)))


def recent_rows(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF,
                lookback: dt.timedelta = RECENT) -> DataFrame:
    """Archived rows of the trailing 15 minutes before an instant, both ends included."""
    tx = _archive(spark, folder)
    return tx.filter(F.col("event_time").between(F.lit(as_of - lookback), F.lit(as_of)))


def dedup_archive_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Remove rows appended twice by replayed batches, keeping the smallest row_key.

    Copies agree on all eight transaction fields (NULL equals NULL, NaN
    equals NaN, as grouping keys do); rows sharing only tx_id stay apart.
    The aggregate is partial, so a large group of copies is reduced on the
    map side.
    """
    tx = _archive(spark, folder)
    keep = F.min_by(F.struct("row_key", "ingested_at"), "row_key")
    return (tx.groupBy(*DUPLICATE_FIELDS).agg(keep.alias("_k"))
            .select("_k.row_key", *DUPLICATE_FIELDS, "_k.ingested_at"))


def _labelled_flags(spark: SparkSession, folder: str) -> DataFrame:
    flags = scored_rows(spark, folder, extra=("row_key", "is_poisoned", "attack_type")).select(
        "row_key", "is_poisoned", "attack_type", "z_price", "z_quantity",
        (F.col("price_outlier") | F.col("quantity_outlier")).alias("flagged"))
    return flags.filter(F.col("is_poisoned").isNotNull())


def detector_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each ground-truth group and how many the outlier flags catch."""
    rows = _labelled_flags(spark, folder)
    group = (F.when(~F.col("is_poisoned"), F.lit("clean"))
             .otherwise(F.coalesce("attack_type", F.lit("unknown"))))
    return (rows.groupBy(group.alias("label_group"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if("flagged").alias("flagged"))
            .withColumn("flagged_share", F.col("flagged") / F.col("row_count")))


def outlier_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the row outlier flags against stored labels."""
    rows = _labelled_flags(spark, folder)
    counts = rows.agg(F.count_if("flagged").alias("flagged"),
                      F.count_if("is_poisoned").alias("poisoned"),
                      F.count_if(F.col("flagged") & F.col("is_poisoned")).alias("true_positives"))
    return counts.select(
        "flagged", "poisoned", "true_positives",
        F.when(F.col("flagged") > 0, F.col("true_positives") / F.col("flagged")).alias("precision"),
        F.when(F.col("poisoned") > 0, F.col("true_positives") / F.col("poisoned")).alias("recall"))


def calibrate_zscore_threshold(spark: SparkSession, folder: str,
                               candidates: tuple[float, ...] = CANDIDATE_THRESHOLDS) -> DataFrame:
    """Per field, the z-score threshold with the best F1 against stored labels.

    One pass counts, for every candidate, flagged rows and flagged poisoned
    rows; the 21 x 2 candidate rows are then scored and the best kept (ties
    to the larger threshold).
    """
    rows = _labelled_flags(spark, folder)
    aggs = [F.count_if("is_poisoned").alias("poisoned")]
    for f in ("price", "quantity"):
        z = round9(F.col(f"z_{f}"))
        for i, t in enumerate(candidates):
            hit = F.coalesce(z > F.lit(t), F.lit(False))
            aggs += [F.count_if(hit).alias(f"{f}_f{i}"),
                     F.count_if(hit & F.col("is_poisoned")).alias(f"{f}_tp{i}")]
    counts = rows.agg(*aggs)
    cands = counts.select("poisoned", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.lit(float(t)).alias("threshold"),
                 F.col(f"{f}_f{i}").alias("flagged"), F.col(f"{f}_tp{i}").alias("tp"))
        for f in ("price", "quantity") for i, t in enumerate(candidates)])))
    precision = F.when(F.col("flagged") > 0, F.col("tp") / F.col("flagged")).otherwise(0.0)
    recall = F.when(F.col("poisoned") > 0, F.col("tp") / F.col("poisoned")).otherwise(0.0)
    scored = cands.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(0.0)
    scored = scored.withColumn("f1", f1)
    best = F.max_by(F.struct("threshold", "precision", "recall", "f1"), F.struct("f1", "threshold"))
    return scored.groupBy("field").agg(best.alias("_b")).select(
        "field", "_b.threshold", "_b.precision", "_b.recall", "_b.f1")


def _user_series(spark: SparkSession, folder: str, value: str, as_of: dt.datetime = AS_OF,
                 hours: int = 24) -> DataFrame:
    accepted = accepted_archive(spark, folder)
    order = F.struct("event_time", "tx_id", "row_key")
    return last_value_on_grid(accepted, ["user_id"], "event_time", order, [value],
                              as_of - dt.timedelta(hours=hours), as_of, 3600)


def user_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last accepted price at every hourly tick of the last day."""
    return _user_series(spark, folder, "price")


def user_quantity_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last accepted quantity at every hourly tick of the last day."""
    return _user_series(spark, folder, "quantity")


def train_poison_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a poisoning classifier on window features and stored labels, and
    score every archived row.

    Rows with a label in the training split (about four in five, by hash of
    the row key) train a logistic regression; every row gets a score, and
    ``split`` tells which rows were held out, so accuracy is measured on
    rows the model never saw.
    """
    from tamperscope.operators import classifier as C
    rows = tumble(_archive(spark, folder).select(
        "row_key", "event_time", nan_to_null("price").alias("price"), "quantity", "is_poisoned"), HOUR)
    features = C.row_features(rows).select(
        "row_key", "is_poisoned", C.split_column().alias("split"), *C.FEATURES).persist()
    model = C.fit(features.filter((F.col("split") == "train") & F.col("is_poisoned").isNotNull()))
    scored = C.score(model, features)
    return scored.select("row_key", "is_poisoned", "split", "score")


#: A window counts as attacked when at least this share of its labelled rows is poisoned.
ATTACKED_WINDOW_SHARE = 0.05


def window_alert_quality(spark: SparkSession, folder: str,
                         attacked_share: float = ATTACKED_WINDOW_SHARE) -> DataFrame:
    """How well each KPI's window alerts line up with attacked windows.

    A window is attacked when at least ``attacked_share`` of its labelled
    rows are poisoned. Per KPI (volume excluded): alerting windows, attacked
    windows, alerting attacked windows, precision and recall (NULL when
    undefined). Both sides are one row per window, joined on the window.
    """
    from tamperscope.operators import kpis as K
    from tamperscope.plans.archive_kpis import hourly_rows
    kpis = K.integrity_kpis(hourly_rows(spark, folder), "window_start").filter(
        F.col("kpi_name") != K.VOLUME_KPI)
    labels = tumble(_archive(spark, folder).select("event_time", "is_poisoned"), HOUR)
    attacked = labels.groupBy("window_start").agg(
        (F.coalesce(F.count_if("is_poisoned") / F.count("is_poisoned"), F.lit(0.0))
         >= F.lit(attacked_share)).alias("attacked"))
    joined = kpis.join(attacked, "window_start")
    counts = joined.groupBy("kpi_name").agg(
        F.count_if("is_anomaly").alias("alerts"),
        F.count_if("attacked").alias("attacked_windows"),
        F.count_if(F.col("is_anomaly") & F.col("attacked")).alias("true_alerts"))
    return counts.select(
        "kpi_name", "alerts", "attacked_windows", "true_alerts",
        F.when(F.col("alerts") > 0, F.col("true_alerts") / F.col("alerts")).alias("precision"),
        F.when(F.col("attacked_windows") > 0,
               F.col("true_alerts") / F.col("attacked_windows")).alias("recall"))


def user_alert_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well the per-user daily z-score alerts point at poisoned rows.

    The z-score KPI of a (user, day) singles out its largest value, so its
    alert is right when a row holding that largest value is poisoned. Per
    KPI (zscore_max_price, zscore_max_quantity): user-days, alerting
    user-days, user-days whose largest value sits on a poisoned row, alerts
    among those, precision and recall (NULL when undefined).

    The label of the largest value comes from the same map-side partial
    aggregate as the moments: a poisoned row holds the largest value exactly
    when the largest poisoned value equals the largest value. Both are plain
    maxima, so the aggregate stays a hash aggregate and a user holding a
    large share of rows is reduced before the shuffle like any other.
    """
    from tamperscope.operators import kpis as K
    from tamperscope.operators.windows import FIELDS, clean_measures, window_stats
    use_utc(spark)
    tx = clean_measures(_archive(spark, folder)
                        .select("user_id", "event_time", "is_poisoned", *FIELDS))
    rows = tx.withColumn("day", utc_day("event_time"))
    tops = [F.max(F.when(F.col("is_poisoned"), F.col(f))).alias(f"max_poisoned_{f}")
            for f in FIELDS]
    per_day = window_stats(rows, ["user_id", "day"], FIELDS, extra=tops)
    threshold = F.lit(K.ZSCORE_THRESHOLD)
    per_kpi = [F.struct(
        F.lit(f"zscore_max_{f}").alias("kpi_name"),
        K.alert_flag(K.zscore_of_max(f), threshold).alias("alert"),
        F.coalesce(F.col(f"max_poisoned_{f}") == F.col(f"max_{f}"), F.lit(False)).alias("attacked"))
        for f in FIELDS]
    scored = per_day.select(F.inline(F.array(*per_kpi)))
    counts = scored.groupBy("kpi_name").agg(
        F.count(F.lit(1)).alias("user_days"),
        F.count_if("alert").alias("alerts"),
        F.count_if("attacked").alias("attacked_user_days"),
        F.count_if(F.col("alert") & F.col("attacked")).alias("true_alerts"))
    return counts.select(
        "kpi_name", "user_days", "alerts", "attacked_user_days", "true_alerts",
        F.when(F.col("alerts") > 0, F.col("true_alerts") / F.col("alerts")).alias("precision"),
        F.when(F.col("attacked_user_days") > 0,
               F.col("true_alerts") / F.col("attacked_user_days")).alias("recall"))
