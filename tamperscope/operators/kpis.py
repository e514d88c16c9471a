"""Integrity KPIs per window.

The detector computes, per window and measured field, the z-score of the
window's largest value, the number of two-sided z-score outliers, the share
of outlying cells, the drift of the window mean against the means of the
preceding windows, and the window's row count. Each KPI is compared with a
threshold to raise an alert.

Outliers need two passes over the rows: one for the window moments, one to
score each row against them. The moments are one row per window, so they are
joined back to the rows (broadcast after a size check) instead of using a
window function partitioned by the window key, which would put a whole
window in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamperscope.functions.columns import round9, spread_ok
from tamperscope.operators.joins import sized_for_broadcast
from tamperscope.operators.windows import FIELDS, _keys, window_stats

#: Alert thresholds of the six KPIs, in the order the KPIs are emitted.
#: data_volume is stored with threshold 0 and never alerts.
ZSCORE_THRESHOLD = 2.5
ANOMALY_RATE_THRESHOLD = 0.20
DRIFT_THRESHOLD = 3.0
VOLUME_THRESHOLD = 0.0

#: A z-score is computed only for windows with at least this many rows.
MIN_ROWS = 6
#: Drift compares a window with the means of at most this many earlier windows...
DRIFT_HISTORY = 19
#: ...and needs at least this many of them.
DRIFT_MIN_HISTORY = 2

#: Default thresholds by KPI name, used when a stored threshold is missing.
DEFAULT_THRESHOLDS = {
    "zscore_max_price": 2.5,
    "zscore_max_quantity": 2.5,
    "anomaly_rate": 0.20,
    "drift_price": 3.0,
    "drift_quantity": 3.0,
    "data_volume": 0.0,
}
VOLUME_KPI = "data_volume"


def alert_flag(value: Column, threshold: Column) -> Column:
    """value rounded to 9 decimals > threshold; false for NaN or NULL inputs."""
    unusable = value.isNull() | F.isnan(value) | threshold.isNull()
    return F.when(unusable, F.lit(False)).otherwise(round9(value) > threshold)


def score_guard(field: str, min_rows: int = MIN_ROWS) -> Column:
    """A window's field can be scored when it has enough rows and a real spread."""
    return (F.col("n") >= min_rows) & spread_ok(F.col(f"sd_{field}"), F.col(f"mean_{field}"))


def zscore_of_max(field: str, min_rows: int = MIN_ROWS) -> Column:
    """|max - mean| / sd under the guard, else 0 (over window_stats columns).

    This is the z-score of the largest value, not the largest absolute
    z-score: a low outlier does not raise it.
    """
    mean, sd = F.col(f"mean_{field}"), F.col(f"sd_{field}")
    return (F.when(score_guard(field, min_rows),
                   F.abs(F.col(f"max_{field}").cast("double") - mean) / sd)
            .otherwise(F.lit(0.0)))


def attach_window_stats(rows: DataFrame, stats: DataFrame,
                        key: str | Sequence[str] = "window_start") -> DataFrame:
    """Each row with the statistics of its window.

    The statistics hold one row per window; they are broadcast when their
    row count is within the broadcast bound and shuffled otherwise.
    """
    return rows.join(sized_for_broadcast(stats), on=_keys(key), how="inner")


def flag_outliers(rows_with_stats: DataFrame, fields: Sequence[str] = FIELDS,
                  z: float = ZSCORE_THRESHOLD, min_rows: int = MIN_ROWS) -> DataFrame:
    """Add z_F and F_outlier per field to rows that carry their window's stats.

    z_F = |x - mean| / sd when the window can be scored and x is not NULL,
    else NULL. F_outlier = z_F rounded to 9 decimals > z, false when z_F is
    NULL. High and low values both count.
    """
    cols = {}
    for f in fields:
        x = F.col(f).cast("double")
        zf = F.when(score_guard(f, min_rows) & x.isNotNull(),
                    F.abs(x - F.col(f"mean_{f}")) / F.col(f"sd_{f}"))
        cols[f"z_{f}"] = zf
        cols[f"{f}_outlier"] = F.coalesce(round9(zf) > F.lit(z), F.lit(False))
    return rows_with_stats.withColumns(cols)


def window_profile(rows: DataFrame, key: str | Sequence[str] = "window_start",
                   fields: Sequence[str] = FIELDS, z: float = ZSCORE_THRESHOLD,
                   min_rows: int = MIN_ROWS) -> DataFrame:
    """Window statistics plus the outlier count of each field, one row per window.

    ``rows`` must already have NaN turned into NULL. Pass one computes the
    moments; pass two scores every row against its window and counts the
    outliers, carrying the moments through the same aggregate.
    """
    keys = _keys(key)
    narrow = rows.select(*keys, *fields)
    stats = window_stats(narrow, keys, fields)
    scored = flag_outliers(attach_window_stats(narrow, stats, keys), fields, z, min_rows)
    carried = ["n"] + [f"{s}_{f}" for f in fields for s in ("mean", "sd", "max")]
    return scored.groupBy(*keys).agg(
        *[F.any_value(c).alias(c) for c in carried],
        *[F.count_if(F.col(f"{f}_outlier")).alias(f"outliers_{f}") for f in fields],
    )


def with_drift(profile: DataFrame, order: str | Sequence[str] = "window_start",
               partition: Sequence[str] = (), fields: Sequence[str] = FIELDS,
               history: int = DRIFT_HISTORY, min_history: int = DRIFT_MIN_HISTORY) -> DataFrame:
    """Add drift_F: distance of mean_F from the means of earlier windows.

    H holds mean_F of up to ``history`` immediately preceding windows (in
    ``order``, within ``partition``); windows without rows do not exist, so
    they are skipped. drift = |mean - avg(H)| / stddev_pop(H) when H has at
    least ``min_history`` values and a real spread, else 0. Alerting windows
    stay in later histories.

    The frame runs over the per-window table, which has one row per window
    (a month of hourly windows is 720 rows), never over raw rows.
    """
    spec = Window.orderBy(*_keys(order)).rowsBetween(-history, -1)
    if partition:
        spec = Window.partitionBy(*partition).orderBy(*_keys(order)).rowsBetween(-history, -1)
    cols = {}
    for f in fields:
        m = F.col(f"mean_{f}")
        h_avg, h_sd, h_n = F.avg(m).over(spec), F.stddev_pop(m).over(spec), F.count(m).over(spec)
        cols[f"drift_{f}"] = (F.when((h_n >= min_history) & spread_ok(h_sd, h_avg),
                                     F.abs(m - h_avg) / h_sd)
                              .otherwise(F.lit(0.0)))
    return profile.withColumns(cols)


def anomaly_rate(fields: Sequence[str] = FIELDS) -> Column:
    """Outlying cells over all cells of the window: sum of outliers / (n * fields)."""
    total = sum((F.col(f"outliers_{f}") for f in fields[1:]), F.col(f"outliers_{fields[0]}"))
    return total.cast("double") / (F.col("n") * F.lit(len(fields)))


def with_kpi_values(profile: DataFrame, fields: Sequence[str] = FIELDS,
                    min_rows: int = MIN_ROWS) -> DataFrame:
    """Add the z-score-of-max and anomaly-rate columns to a drifted profile."""
    cols = {f"zscore_max_{f}": zscore_of_max(f, min_rows) for f in fields}
    cols["anomaly_rate"] = anomaly_rate(fields)
    return profile.withColumns(cols)


def kpi_names(fields: Sequence[str] = FIELDS) -> list[str]:
    """KPI names in emission order."""
    return ([f"zscore_max_{f}" for f in fields] + ["anomaly_rate"]
            + [f"drift_{f}" for f in fields] + [VOLUME_KPI])


def kpi_threshold(name: str, thresholds: dict[str, float] | None = None) -> float:
    if thresholds and name in thresholds:
        return thresholds[name]
    if name.startswith("zscore_max_"):
        return ZSCORE_THRESHOLD
    if name.startswith("drift_"):
        return DRIFT_THRESHOLD
    if name == "anomaly_rate":
        return ANOMALY_RATE_THRESHOLD
    return VOLUME_THRESHOLD


def to_long_form(wide: DataFrame, key: Sequence[str], fields: Sequence[str] = FIELDS,
                 thresholds: dict[str, float] | None = None) -> DataFrame:
    """Six KPI rows per window from one wide row per window.

    Columns: key..., kpi_name, kpi_value, threshold, is_anomaly. data_volume
    carries threshold 0 and never alerts.
    """
    structs = []
    for name in kpi_names(fields):
        value = (F.col("n") if name == VOLUME_KPI else F.col(name)).cast("double")
        thr = F.lit(float(kpi_threshold(name, thresholds)))
        flag = F.lit(False) if name == VOLUME_KPI else alert_flag(value, thr)
        structs.append(F.struct(F.lit(name).alias("kpi_name"), value.alias("kpi_value"),
                                thr.alias("threshold"), flag.alias("is_anomaly")))
    return wide.select(*key, F.inline(F.array(*structs)))


def integrity_kpis(rows: DataFrame, key: str | Sequence[str] = "window_start",
                   order: str | Sequence[str] | None = None, partition: Sequence[str] = (),
                   fields: Sequence[str] = FIELDS, thresholds: dict[str, float] | None = None,
                   min_rows: int = MIN_ROWS, history: int = DRIFT_HISTORY) -> DataFrame:
    """The six integrity KPIs per window in long form.

    ``rows`` must carry the window key and have NaN turned into NULL.
    ``order`` orders windows for drift (defaults to the key), ``partition``
    separates independent histories (for example one per feed).
    """
    keys = _keys(key)
    z = (thresholds or {}).get(f"zscore_max_{fields[0]}", ZSCORE_THRESHOLD)
    profile = window_profile(rows, keys, fields, z=z, min_rows=min_rows)
    drifted = with_drift(profile, order or keys, partition, fields, history=history)
    return to_long_form(with_kpi_values(drifted, fields, min_rows), keys, fields, thresholds)


def user_day_zscores(rows: DataFrame, fields: Sequence[str] = FIELDS,
                     z: float = ZSCORE_THRESHOLD, min_rows: int = MIN_ROWS) -> DataFrame:
    """Z-score of the largest value per (user_id, day) and field, with an alert flag.

    ``rows`` carry user_id, day and the fields with NaN as NULL. One
    aggregate, partial on the map side, so a user holding a large share of
    rows costs no more than the others.
    """
    stats = window_stats(rows, ["user_id", "day"], fields)
    scores = {f"zscore_max_{f}": zscore_of_max(f, min_rows) for f in fields}
    flagged = stats.withColumns(scores)
    any_alert = None
    for f in fields:
        c = round9(F.col(f"zscore_max_{f}")) > F.lit(z)
        any_alert = c if any_alert is None else (any_alert | c)
    return flagged.select("user_id", "day", "n", *scores.keys(), any_alert.alias("is_anomaly"))
