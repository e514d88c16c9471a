"""Order-dependent scans against plain Python over built rows with a hot key."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tamperscope.operators.ordered import counter_increase, running_count

T0 = dt.datetime(2025, 3, 3)


def test_running_count_matches_python(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # a third of the rows share one event time, so one sort-key value is hot
        t = T0 if i % 3 == 0 else T0 + dt.timedelta(seconds=rng.randint(0, 5000))
        flag = rng.random() < 0.2 if i % 11 else None
        rows.append((i, str(rng.randint(0, 50)), t, flag))
    df = spark.createDataFrame(rows, "row_key long, tx_id string, event_time timestamp, is_poisoned boolean")
    got = {r["row_key"]: r["k"] for r in running_count(
        df, F.col("is_poisoned"), ["event_time", "tx_id", "row_key"], partitions=7).collect()}
    k = 0
    for r in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        k += 1 if r[3] else 0
        assert got[r[0]] == k


def brute_increase(values):
    total, resets, prev = 0.0, 0, None
    for v in values:
        if prev is None:
            total += v
        elif v >= prev:
            total += v - prev
        else:
            total += v
            resets += 1
        prev = v
    return total, resets, values[-1]


def test_counter_increase_matches_python(spark):
    rng = random.Random(3)
    rows = []
    for series, label, n in [("c", "feed=a", 2500), ("c", None, 40), ("d", "feed=b", 5)]:
        value = 0.0
        for i in range(n):
            if rng.random() < 0.02:
                value = float(rng.randint(0, 5))  # a process restart resets the counter
            else:
                value += rng.randint(0, 10)
            t = T0 + dt.timedelta(seconds=i // 2)  # pairs of updates share an instant
            rows.append((series, label, t, value))
            if rng.random() < 0.01:
                rows.append((series, label, t, value))  # an exact repeat
    df = spark.createDataFrame(rows, "series string, label string, updated_at timestamp, value double")
    got = {(r["series"], r["label"]): r for r in counter_increase(df, ["series", "label"], partitions=9).collect()}
    by_series = {}
    for s, lab, t, v in rows:
        by_series.setdefault((s, lab), []).append((t, v))
    for key, ups in by_series.items():
        total, resets, last = brute_increase([v for _, v in sorted(ups)])
        assert abs(got[key]["increase"] - total) < 1e-6
        assert got[key]["resets"] == resets
        assert got[key]["last_value"] == last


def brute_episodes(rows):
    """Runs of consecutive alerting rows per (feed, name), in batch order."""
    out = []
    groups = {}
    for feed, name, batch, at, alert in rows:
        groups.setdefault((feed, name), []).append((batch, at, bool(alert)))
    for (feed, name), items in groups.items():
        run = []
        for batch, at, alert in sorted(items) + [(None, None, False)]:
            if alert:
                run.append((batch, at))
            elif run:
                out.append((feed, name, run[0][0], run[-1][0], len(run), run[0][1], run[-1][1]))
                run = []
    return sorted(out, key=repr)


def test_alert_episodes_match_python_across_partitions(spark):
    from tamperscope.operators.history import alert_episodes
    rng = random.Random(11)
    rows = []
    for batch in range(2400):
        at = T0 + dt.timedelta(seconds=90 * batch)
        # one hot feed holds most rows; alerts come in runs that cross partition edges
        rows.append(("hot", "drift_price", batch, at, (batch // 37) % 3 == 0))
        if batch % 4 == 0:
            flag = rng.random() < 0.4 if batch % 13 else None
            rows.append(("cold", "zscore_max_price", batch, at, flag))
        if batch % 50 == 0:
            rows.append((None, "drift_price", batch, at, batch % 100 == 0))
    df = spark.createDataFrame(
        rows, "feed string, name string, batch_id long, computed_at timestamp, is_anomaly boolean")
    got = sorted((tuple(r) for r in alert_episodes(df, partitions=9).select(
        "feed", "kpi_name", "first_batch_id", "last_batch_id", "batches", "start_at", "end_at"
    ).collect()), key=repr)
    assert got == brute_episodes(rows)
    assert any(r[4] > 30 for r in got)
