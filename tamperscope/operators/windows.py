"""Window keys and one-pass window statistics.

A "window" is any grouping key: an event-time tumbling window on tables, a
micro-batch id on streams, or (user, day) for per-user checks. Every
operator here takes the key columns as a parameter, so tables and streams
share one implementation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamperscope.functions.columns import MICROS_PER_SECOND, floor_to, nan_to_null

#: The two measured fields of a transaction.
FIELDS = ("price", "quantity")

HOUR = 3600


def tumble(df: DataFrame, width_seconds: int = 90, ts: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned tumbling
    window of ``width_seconds`` that holds ``ts`` ([start, end))."""
    start = floor_to(ts, width_seconds)
    return df.withColumns({
        "window_start": start,
        "window_end": F.timestamp_micros(
            F.unix_micros(start) + F.lit(width_seconds * MICROS_PER_SECOND)),
    })


def clean_measures(df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """NaN becomes NULL in every measured field, so it never enters a statistic."""
    return df.withColumns({f: nan_to_null(F.col(f)) for f in fields
                           if dict(df.dtypes)[f] in ("double", "float")})


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def window_stats(df: DataFrame, key: str | Sequence[str] = "window_start",
                 fields: Sequence[str] = FIELDS, extra: Sequence[Column] = ()) -> DataFrame:
    """One pass of moments per window.

    n counts every row, NULL fields included. mean_F and sd_F (sample
    deviation) are over non-NULL values and are 0 when undefined; max_F is the
    largest non-NULL value or NULL. ``extra`` aggregates are computed in the
    same pass. The aggregate is partial on the map side, so a window holding a
    large share of the rows costs no more than others.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    for f in fields:
        x = F.col(f).cast("double")
        aggs += [
            F.coalesce(F.avg(x), F.lit(0.0)).alias(f"mean_{f}"),
            F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"sd_{f}"),
            F.max(f).alias(f"max_{f}"),
        ]
    return df.groupBy(*_keys(key)).agg(*aggs, *extra)


def data_volume(df: DataFrame, key: str | Sequence[str] = "window_start") -> DataFrame:
    """Rows per window; only windows with rows exist."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias("n"))
