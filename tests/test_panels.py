"""Panels for any instant, on built observations."""

import datetime as dt

from tamperscope.plans import observability as O


def test_latency_ticks_count_from_the_end_of_the_range(spark, scratch):
    as_of = dt.datetime(2025, 3, 5, 12, 34, 56, tzinfo=dt.timezone.utc)
    rows = [("window", as_of - dt.timedelta(minutes=7 * i, seconds=i), float(i)) for i in range(400)]
    (spark.createDataFrame(rows, "metric string, observed_at timestamp, seconds double")
     .write.parquet(f"{scratch}/latency_obs.parquet"))
    found = [r["mean_seconds"] for r in
             O._latency_series(spark, scratch, "window", 300, as_of=as_of).orderBy("ts").collect()]
    expected = []
    for hours in range(24, -1, -1):
        tick = as_of - dt.timedelta(hours=hours)
        near = [s for _, t, s in rows if tick - dt.timedelta(seconds=300) < t <= tick]
        expected.append(sum(near) / len(near) if near else None)
    assert found == expected and sum(x is not None for x in found) > 5


def test_gauges_hold_their_last_value_at_any_instant(spark, scratch):
    as_of = dt.datetime(2025, 3, 5, 12, 34, 56, tzinfo=dt.timezone.utc)
    ups = [("g", "", "gauge", as_of - dt.timedelta(seconds=17 * i + 3), float(i)) for i in range(80)]
    (spark.createDataFrame(ups, "series string, label string, kind string, updated_at timestamp, value double")
     .write.parquet(f"{scratch}/gauge_updates.parquet"))
    found = [r["value"] for r in O.sample_series(spark, scratch, as_of=as_of).orderBy("ts").collect()]
    ticks = [as_of - dt.timedelta(seconds=15 * i) for i in range(60, -1, -1)]
    assert found == [max((t, v) for *_, t, v in ups if t <= tick)[1] for tick in ticks]
