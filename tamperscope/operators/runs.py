"""Runs of adjacent time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamperscope.functions.columns import MICROS_PER_SECOND


def adjacent_runs(windows: DataFrame, width_seconds: int, run: str = "run_start",
                  start: str = "window_start") -> DataFrame:
    """Add the start of the run of adjacent windows that each window belongs to.

    ``windows`` has one row per window of ``width_seconds``; a window that is not in it
    ends a run. The ordered scan runs over this table, never over raw rows.
    """
    order = Window.orderBy(start)
    step = F.unix_micros(start) - F.unix_micros(F.lag(start).over(order))
    first = F.when(F.coalesce(step, F.lit(0)) != width_seconds * MICROS_PER_SECOND, F.col(start))
    return windows.withColumn("_first", first).withColumn(
        run, F.last("_first", ignorenulls=True).over(order)).drop("_first")
