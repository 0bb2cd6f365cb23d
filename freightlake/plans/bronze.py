"""Bronze layer: decoded, unvalidated messages with their Kafka lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode_outer,
    floor,
    octet_length,
)

from freightlake.functions.clock import utc_date
from freightlake.functions.payload import decode_payload, is_single_json_object
from freightlake.schema import LINEAGE, MESSAGE, MESSAGE_KEY

_OFFSETS_PER_BUCKET = 500_000


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode batch or streaming messages into lineage and payload columns.

    No message is dropped. ``is_readable`` indicates whether the value was a single JSON object.
    """
    renamed = messages.select(*MESSAGE.names).toDF(*LINEAGE.names)
    lineage = renamed.withColumns(
        {c: col(c).cast("string") for c in ("kafka_key", "raw_json")}
    )
    # The generator blocks predicate pushdown. Without it, each filter would re-parse the JSON.
    payload = explode_outer(array(decode_payload(col("raw_json")))).alias("payload")
    is_readable = is_single_json_object(col("raw_json")).alias("is_readable")
    return lineage.select("*", payload).select(*LINEAGE.names, "payload.*", is_readable)


def with_topic_position(decoded: DataFrame) -> DataFrame:
    """Add each decoded message's partition and offset, using the topic's column names."""
    return decoded.withColumns(
        {"msg_partition": col("kafka_partition"), "msg_offset": col("kafka_offset")}
    )


def to_bronze(messages: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Convert each message to a Bronze row. ``ingested_at`` defaults to the batch timestamp."""
    ingestion_ts = current_timestamp() if ingested_at is None else ingested_at
    return (
        decode_messages(messages)
        .drop("is_readable")
        .withColumn("ingestion_timestamp", ingestion_ts)
    )


def deduplicate_messages(bronze: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``message_date``.

    A single shuffle both co-locates duplicates and clusters rows for writing, so each output file
    holds complete offset buckets from one day.
    """
    bucket_columns = {
        "message_date": utc_date("kafka_timestamp"),
        "_stretch": floor(col("kafka_offset") / _OFFSETS_PER_BUCKET),
    }
    repartitioned = bronze.withColumns(bucket_columns).repartition(
        "kafka_partition", *bucket_columns
    )
    return repartitioned.dropDuplicates([*MESSAGE_KEY, *bucket_columns]).drop(
        "_stretch"
    )


def compact(bronze: DataFrame, path: str) -> DataFrame:
    """Write a deduplicated copy of Bronze to a new folder, partitioned by ``message_date``.

    Each partition gets a few large files, and the input is not modified. Returns the copy.
    """
    deduplicated = deduplicate_messages(bronze)
    deduplicated.write.partitionBy("message_date").parquet(path)
    return bronze.sparkSession.read.schema(deduplicated.schema).parquet(path)


def compaction_report(bronze: DataFrame, compacted: DataFrame) -> DataFrame:
    """Report daily row counts before and after :func:`compact`, and the payload bytes retained."""
    before = bronze.groupBy(utc_date("kafka_timestamp").alias("message_date")).agg(
        count("*").alias("rows_before")
    )
    after = compacted.groupBy("message_date").agg(
        count("*").alias("rows_after"),
        F.sum(octet_length("raw_json")).alias("payload_bytes"),
    )
    return before.join(after, "message_date", "left").fillna(0)
