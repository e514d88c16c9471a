"""Progress records of a streaming query as table rows.

Spark keeps the most recent progress reports of a query on the driver (a
bounded list). These helpers turn them into rows of the stream-progress
table and into duration observations, so the monitor's own health is
queried like any other table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

PROGRESS_COLUMNS = ("feed string, run_id string, batch_id bigint, trigger_at timestamp, "
                    "num_input_rows bigint, add_batch_ms bigint, trigger_ms bigint")


def _instant(text: str) -> dt.datetime:
    return dt.datetime.strptime(text.rstrip("Z")[:26], "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)


def progress_rows(spark: SparkSession, query: StreamingQuery, feed: str) -> DataFrame:
    """One row per retained progress report of ``query``."""
    rows = []
    for p in query.recentProgress:
        durations = p.durationMs or {}
        rows.append((feed, str(p.runId), int(p.batchId), _instant(p.timestamp),
                     int(p.numInputRows), durations.get("addBatch"), durations.get("triggerExecution")))
    return spark.createDataFrame(rows, PROGRESS_COLUMNS)


def batch_observations(progress: DataFrame) -> DataFrame:
    """One 'window' duration observation per non-empty micro-batch run."""
    return (progress.filter("num_input_rows > 0")
            .selectExpr("'window' AS metric", "trigger_at AS observed_at",
                        "add_batch_ms / 1000.0 AS seconds"))
