"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with a required checkpoint folder.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default drains
    everything available and stops, which is how the jobs run on a schedule
    and in tests. A long-running monitor passes ``{"processingTime": "90 seconds"}``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a drain-and-stop query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
