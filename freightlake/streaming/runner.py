"""Helpers for starting streaming queries that write to tables with ``foreachBatch``."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightlake.runtime.scratch import materialize, scratch_scope
from freightlake.runtime.session import default_settings
from freightlake.sources.tables import BatchId

BatchHandler = Callable[[DataFrame, BatchId], object]


def start_stream(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: Literal["append", "update"] = "append",
) -> StreamingQuery:
    """Pass each micro-batch of a stream to ``handler``, recording progress in ``checkpoint``.

    With a trigger interval such as ``every="30 seconds"``, the query runs until stopped. Otherwise
    it processes all available data and terminates. A failed batch is replayed with the same ID.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers are unique only within a checkpoint, which the query ID identifies.
        batch_id = BatchId(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_number
        )
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A streaming query keeps the session configuration it was started with.
    with default_settings(spark):
        return writer.start(checkpointLocation=checkpoint)


def start_stateful_stream(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: Literal["append", "update"] = "update",
) -> StreamingQuery:
    """Like :func:`start_stream`, for a query that uses Spark's state store."""

    def materialize_and_handle(batch_df: DataFrame, batch_id: BatchId) -> None:
        # State commits only once a batch is fully computed, so materialize even skipped batches.
        handler(materialize(batch_df), batch_id)

    return start_stream(stream, checkpoint, materialize_and_handle, every, output_mode)
