"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def trigger(writer: DataStreamWriter, live: bool, interval: str = "1 second") -> DataStreamWriter:
    """Live runs poll every ``interval``; replays process everything available and stop."""
    return writer.trigger(processingTime=interval) if live else writer.trigger(availableNow=True)


def finish(query: StreamingQuery) -> None:
    """Wait for a replay to end, however long it takes; a query that fails raises."""
    query.awaitTermination()
