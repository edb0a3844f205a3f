"""Starting, running and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or 'available-now' consumes what is there and stops; 'once' runs one
    batch; any other text is a processing-time interval such as '2 seconds'."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def micro_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Run a caller-supplied batch computation on each interval's arrivals.

    ``fn(batch_df, batch_id)`` sees a plain DataFrame; a replayed batch after a restart
    has the same id and rows, so writes keyed on the id stay idempotent.
    """
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for bounded (available-now) queries to end; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def drain(*queries: StreamingQuery) -> None:
    """Let queries on an interval process all that has arrived, then stop them."""
    for q in queries:
        try:
            q.processAllAvailable()
        finally:
            q.stop()


def parallel_flows(starters: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Start several independent source-to-sink flows in one application.

    Each flow has its own query and checkpoint and runs concurrently with the others
    (``spark.streams`` manages them); a failure in one does not stop the rest.
    """
    return {name: start() for name, start in starters.items()}
