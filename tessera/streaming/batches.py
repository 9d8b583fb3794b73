"""Starting a stream whose every micro-batch runs one batch plan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``batch_fn(batch, batch_id)`` on every micro-batch of ``stream``.

    Source progress is kept under ``checkpoint_location``. After a stop, the
    batch that was running is run again with the same input and id, so
    ``batch_fn`` must make its output depend only on those two.
    ``trigger`` is passed to ``DataStreamWriter.trigger``, for example
    ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint_location)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()
