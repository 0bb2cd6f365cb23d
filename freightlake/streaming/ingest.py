"""Streaming ingestion from the topic into Bronze, with per-batch progress metrics."""

import logging
from time import monotonic

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    format_string,
    lit,
    sort_array,
    transform,
    try_divide,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)
from pyspark.sql.streaming import StreamingQuery

from freightlake.operators.skew import skew_join
from freightlake.plans.bronze import to_bronze
from freightlake.plans.lakehouse import Lakehouse
from freightlake.runtime.scratch import materialize
from freightlake.schema import extend
from freightlake.sources.folders import AppendFolder
from freightlake.sources.tables import BatchId
from freightlake.streaming.runner import start_stream

log = logging.getLogger(__name__)


def batch_log_table(lake: Lakehouse) -> AppendFolder:
    """Return the log of each ingested batch's duration and per-partition offset ranges."""
    schema = extend(
        batch_id=LongType(),
        ingestion_timestamp=TimestampType(),
        duration_seconds=DoubleType(),
        kafka_topic=StringType(),
        kafka_partition=IntegerType(),
        first_offset=LongType(),
        last_offset=LongType(),
        row_count=LongType(),
    )
    return lake.log("ingested_batches", schema)


def ingest(
    messages: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Append every streamed message to Bronze exactly once, including late and malformed ones."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        start_time = monotonic()
        written_df = lake.bronze.append(batch_df, batch_id)
        offset_ranges = written_df.groupBy(
            "ingestion_timestamp", "kafka_topic", "kafka_partition"
        ).agg(
            lit(batch_id.number).cast("long").alias("batch_id"),
            lit(monotonic() - start_time).alias("duration_seconds"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            count("*").alias("row_count"),
        )
        batch_log_df = batch_log_table(lake).append(offset_ranges, batch_id)
        if log.isEnabledFor(logging.INFO):
            offsets = batch_log_df.select(
                "kafka_partition", "first_offset", "last_offset"
            )
            for partition in sorted(offsets.collect()):
                log.info(
                    "batch %d, partition %d: offsets %d to %d",
                    batch_id.number,
                    *partition
                )

    return start_stream(
        to_bronze(messages), lake.checkpoint("bronze"), write_batch, every
    )


def batch_progress(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the size, throughput, offsets and backlog of each batch in :func:`batch_log_table`.

    ``messages`` is the current content of the topic. A batch's backlog counts the messages consumed
    by later batches plus those not yet consumed.
    """
    max_offsets = batches.groupBy(
        col("kafka_topic").alias("msg_topic"),
        col("kafka_partition").alias("msg_partition"),
    ).agg(F.max("last_offset").alias("reached"))
    joined_df = skew_join(
        messages, materialize(max_offsets), ["msg_topic", "msg_partition"], "left"
    )
    is_pending = col("reached").isNull() | (col("msg_offset") > col("reached"))
    pending_count = joined_df.agg(count_if(is_pending)).scalar()

    offset_ranges = sort_array(
        collect_list(array("kafka_partition", "first_offset", "last_offset"))
    )
    formatted_ranges = transform(
        offset_ranges, lambda r: format_string("%d:%d-%d", r[0], r[1], r[2])
    )
    # This window processes one row per batch, regardless of message volume.
    newest_first = Window.partitionBy("kafka_topic").orderBy(
        desc("ingestion_timestamp")
    )
    later_row_count = F.sum("row_count").over(newest_first) - col("row_count")
    return (
        batches.groupBy(
            "batch_id", "kafka_topic", "ingestion_timestamp", "duration_seconds"
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            try_divide(F.sum("row_count"), "duration_seconds").alias("rows_per_second"),
            array_join(formatted_ranges, " ").alias("offset_ranges"),
        )
        .withColumn("backlog_messages", later_row_count + pending_count)
    )
