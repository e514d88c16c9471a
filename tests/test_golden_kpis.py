"""Small hand-computed cases for the z-score, outlier and drift rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tamperscope.operators import kpis as K
from tamperscope.operators.windows import window_stats

T0 = dt.datetime(2025, 3, 3, 0, 0, 0)


def one_window(spark, values):
    rows = [(T0, None if v is None else float(v), 1) for v in values]
    return spark.createDataFrame(rows, "window_start timestamp, price double, quantity int")


@pytest.mark.parametrize("values, z, alert, outliers", [
    ([10] * 4 + [1000], 0.0, False, 0),            # guard closed at 5 rows
    ([10] * 5 + [1000], 2.041241, False, 0),       # guard open at 6 rows
    ([10] * 7 + [1000], 2.474874, False, 0),       # no alert possible at 8 rows
    ([10] * 8 + [1000], 2.666667, True, 1),        # smallest alerting window
    ([1000] * 8 + [10], 0.333333, False, 1),       # low outlier counted, no alert
    ([10] * 9, 0.0, False, 0),                     # no spread
    ([10, 20, None, None, None, None], 0.707107, False, 0),  # NULL rows open the guard
])
def test_zscore_of_max_and_outliers(spark, values, z, alert, outliers):
    rows = one_window(spark, values)
    profile = K.window_profile(rows, "window_start").withColumn("z", K.zscore_of_max("price")).first()
    assert math.isclose(profile["z"], z, abs_tol=1e-6)
    assert (round(profile["z"], 9) > 2.5) == alert
    assert profile["outliers_price"] == outliers


def test_anomaly_rate_of_smallest_alerting_window(spark):
    rows = one_window(spark, [10] * 8 + [1000])
    profile = K.window_profile(rows, "window_start").select(K.anomaly_rate().alias("rate")).first()
    assert math.isclose(profile["rate"], 1 / 18)


def drift_of_means(spark, means):
    """Drift of the last window for a series of window means (None = all-NULL window)."""
    rows = []
    for i, m in enumerate(means):
        start = T0 + dt.timedelta(hours=i)
        rows.append((start, None if m is None else float(m), 1))
    df = spark.createDataFrame(rows, "window_start timestamp, price double, quantity int")
    stats = window_stats(df, "window_start", ["price"])
    drifted = K.with_drift(stats, "window_start", fields=["price"]).orderBy("window_start").collect()
    return drifted[-1]["drift_price"]


@pytest.mark.parametrize("means, expected", [
    ([10, 12], 0.0),                      # warm-up
    ([10, 12, 20], 9.0),                  # population deviation
    ([10, 12, 14], 3.0),                  # strict comparison: no alert
    ([10, 10, 999], 0.0),                 # flat history hides any jump
    ([10, 12, None], 11.0),               # a NULL mean becomes 0
    ([1000] + [10, 12] * 9 + [10, 20], 9.065196),  # history holds 19 windows
])
def test_drift(spark, means, expected):
    assert math.isclose(drift_of_means(spark, means), expected, abs_tol=1e-6)


def test_empty_windows_are_skipped(spark):
    # an hour without rows has no window, so it does not enter the history
    rows = [(T0, 10.0, 1), (T0 + dt.timedelta(hours=2), 12.0, 1), (T0 + dt.timedelta(hours=3), 20.0, 1)]
    df = spark.createDataFrame(rows, "window_start timestamp, price double, quantity int")
    stats = window_stats(df, "window_start", ["price"])
    last = K.with_drift(stats, "window_start", fields=["price"]).orderBy(F.desc("window_start")).first()
    assert math.isclose(last["drift_price"], 9.0)


def test_six_kpi_rows_and_volume_never_alerts(spark):
    rows = one_window(spark, [10] * 8 + [1000])
    kpis = K.integrity_kpis(rows, "window_start").collect()
    assert [r["kpi_name"] for r in kpis] == K.kpi_names()
    volume = [r for r in kpis if r["kpi_name"] == "data_volume"][0]
    assert volume["kpi_value"] == 9.0 and volume["is_anomaly"] is False


def test_nan_price_is_missing(spark):
    rows = one_window(spark, [10] * 8 + [1000])
    with_nan = rows.union(spark.createDataFrame([(T0, float("nan"), 1)], rows.schema))
    from tamperscope.operators.windows import clean_measures
    kpis = {r["kpi_name"]: r for r in K.integrity_kpis(clean_measures(with_nan), "window_start").collect()}
    assert kpis["data_volume"]["kpi_value"] == 10.0
    assert kpis["zscore_max_price"]["is_anomaly"] is True
