"""Per-user alert quality on small built tables, checked against plain Python."""

import datetime as dt
import math
import os
import statistics

from tamperscope.plans import archive_reports as AR
from tamperscope.sources.tables import ARCHIVE_SCHEMA

T0 = dt.datetime(2025, 3, 3, 8, 0, 0)


def build_archive(spark, folder, groups):
    """groups: {(user, day offset): [(price, quantity, poisoned), ...]}."""
    rows, key = [], 0
    for (user, day), values in groups.items():
        for i, (price, quantity, poisoned) in enumerate(values):
            key += 1
            at = T0 + dt.timedelta(days=day, seconds=i)
            rows.append((key, f"tx{key}", user, at, price, quantity, "books", poisoned, None, at))
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(os.path.join(folder, "tx_archive.parquet"))


def brute_force(groups):
    """The same rating computed row by row in Python."""
    out = {}
    for field, pos in (("price", 0), ("quantity", 1)):
        days = alerts = attacked = true_alerts = 0
        for values in groups.values():
            days += 1
            xs = [float(v[pos]) for v in values if v[pos] is not None and not math.isnan(v[pos])]
            z = 0.0
            if len(values) >= 6 and len(xs) >= 2:
                mean, sd = statistics.fmean(xs), statistics.stdev(xs)
                if sd > 1e-12 * max(1.0, abs(mean)):
                    z = abs(max(xs) - mean) / sd
            alert = round(z, 9) > 2.5
            top = max(xs) if xs else None
            hit = any(bool(v[2]) for v in values if v[pos] is not None and float(v[pos]) == top)
            alerts += alert
            attacked += hit
            true_alerts += alert and hit
        out[f"zscore_max_{field}"] = (days, alerts, attacked, true_alerts)
    return out


def test_user_alert_quality_matches_python(spark, scratch):
    clean = [(10.0, 2, False)] * 8
    groups = {
        # a tie at the largest price: one of the two tied rows is poisoned
        ("u1", 0): clean * 2 + [(1000.0, 2, False), (1000.0, 2, True)],
        # a high outlier that is not labelled poisoned: a false alert
        ("u1", 1): clean + [(1000.0, 900, False)],
        # too few rows for the guard, poisoned maximum: missed
        ("u2", 0): [(10.0, 1, False), (99.0, 50, True)],
        # missing price and label on some rows (made-up odd rows)
        ("u2", 1): [(None, 1, None), (float("nan"), 3, True)] + clean + [(500.0, 1, None)],
        # a NULL user is a group of its own
        (None, 0): clean + [(10.0, 700, True)],
    }
    build_archive(spark, scratch, groups)
    got = {r["kpi_name"]: r for r in AR.user_alert_quality(spark, scratch).collect()}
    expected = brute_force(groups)
    assert set(got) == set(expected)
    for kpi, (days, alerts, attacked, true_alerts) in expected.items():
        row = got[kpi]
        assert (row["user_days"], row["alerts"], row["attacked_user_days"], row["true_alerts"]) == \
            (days, alerts, attacked, true_alerts), kpi
        assert row["precision"] == (true_alerts / alerts if alerts else None)
        assert row["recall"] == (true_alerts / attacked if attacked else None)
    assert got["zscore_max_price"]["true_alerts"] == 1
    assert got["zscore_max_quantity"]["alerts"] >= 2
