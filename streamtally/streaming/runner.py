"""Running Structured Streaming jobs with checkpoints and idempotent batch sinks."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
          output_mode: str = "update", available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and a checkpoint.

    The checkpoint keeps the read position and the window state, so a restart
    resumes where the last committed batch ended.  ``on_batch`` must be
    idempotent per batch id (the store and text sinks overwrite their batch
    folder), which makes a replayed batch harmless.  ``available_now``
    processes what is there and stops; otherwise the job runs on
    ``processing_time`` triggers.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: on_batch(df, epoch)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing its error."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError("streaming query did not finish in time")
    if query.exception() is not None:
        raise query.exception()
