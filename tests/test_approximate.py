"""Approximate answers stay within their stated error on real tables."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tamperscope.functions.columns import utc_day
from tamperscope.plans import archive_reports as AR
from tamperscope.plans import observability as OB
from tamperscope.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def assert_rank_error(groups, answers):
    """Each answer is one of the group's values with 1-based rank r, |r - q n| <= 0.01 n + 1."""
    for key, values in groups.items():
        values = sorted(values)
        n = len(values)
        for col, q in QUANTILES.items():
            got = answers[key][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (key, col, got)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (key, col)


def test_price_quantiles_rank_error(spark, sf001):
    tx = read_table(spark, sf001, "tx_archive")
    hour = F.timestamp_micros(F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(3600 * 10**6)))
    groups = defaultdict(list)
    for r in tx.select(hour.alias("w"), "price").collect():
        if r["price"] is not None and not math.isnan(r["price"]):
            groups[r["w"]].append(r["price"])
    answers = {r["window_start"]: r for r in AR.approx_price_quantiles(spark, sf001).collect()}
    assert_rank_error(groups, answers)


def test_latency_quantiles_rank_error(spark, odd):
    obs = read_table(spark, odd, "latency_obs").filter(F.col("seconds").isNotNull())
    groups = defaultdict(list)
    for r in obs.select("metric", utc_day("observed_at").alias("day"), "seconds").collect():
        groups[(r["metric"], r["day"])].append(r["seconds"])
    answers = {(r["metric"], r["day"]): r for r in OB.latency_quantiles(spark, odd).collect()}
    assert set(answers) == set(groups)
    assert_rank_error(groups, answers)
