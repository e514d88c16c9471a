"""Last-value series: what a per-key gauge showed at each tick of a grid.

Instead of joining every row with every tick, each row is assigned to the
first tick at which it is visible (rows before the grid go to the first
tick). Per (key, tick) only the last row survives, which is a partial
aggregate; the handful of surviving rows per key are carried forward over
the ticks they cover. A key holding a large share of rows is reduced on the
map side, and no pairs are formed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamperscope.functions.columns import MICROS_PER_SECOND, next_tick


def last_value_on_grid(rows: DataFrame, keys: Sequence[str], ts: str, order: Column,
                       values: Sequence[str], first_tick: dt.datetime, last_tick: dt.datetime,
                       step_seconds: int) -> DataFrame:
    """For each key and tick, the ``values`` of the last row (by ``order``) with
    ``ts`` <= tick. Ticks run from ``first_tick`` to ``last_tick`` every
    ``step_seconds``; a key with no row at or before a tick has no row for it.
    Output: keys..., ts, values...
    """
    step = step_seconds * MICROS_PER_SECOND
    n_last = int((last_tick - first_tick).total_seconds() // step_seconds)
    visible = rows.filter(F.col(ts) <= F.lit(last_tick))
    offset = F.unix_micros(next_tick(ts, F.lit(first_tick), step_seconds)) - F.unix_micros(F.lit(first_tick))
    idx = F.greatest(F.lit(0), F.ceil(offset / F.lit(step)).cast("long"))
    last = F.max_by(F.struct(*values), order)
    per_tick = visible.groupBy(*keys, idx.alias("_i")).agg(last.alias("_v"))
    nxt = F.lead("_i").over(Window.partitionBy(*keys).orderBy("_i"))
    spans = per_tick.withColumn("_to", F.coalesce(nxt - 1, F.lit(n_last)))
    ticks = spans.withColumn("_t", F.explode(F.sequence("_i", "_to")))
    tick_ts = F.timestamp_micros(F.unix_micros(F.lit(first_tick)) + F.col("_t") * F.lit(step))
    return ticks.select(*keys, tick_ts.alias("ts"), *[F.col(f"_v.{v}").alias(v) for v in values])
