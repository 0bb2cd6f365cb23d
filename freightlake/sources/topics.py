"""The shipment events topic, backed by Kafka or by a directory that emulates it."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.streaming import DataStreamReader

from freightlake.operators.ordered import OrderedGroups, sum_before
from freightlake.runtime.files import Folder
from freightlake.runtime.scratch import materialize
from freightlake.schema import MESSAGE
from freightlake.sources.datasets import stream_parquet
from freightlake.sources.folders import AppendFolder

DEFAULT_TOPIC = "shipment_events"

# Start new streams at the earliest offset and split a large backlog across micro-batches.
_STREAM_OPTIONS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500000000"}
# Require acknowledgement from all in-sync replicas and retry a failed send up to five times.
_DELIVERY_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5"}
_END_OFFSETS = "_end_offsets.json"


class Topic(Protocol):
    """A partitioned log of keyed messages."""

    def read(self) -> DataFrame:
        """Return the messages currently on the topic, with the ``schema.MESSAGE`` schema."""

    def stream(self) -> DataFrame:
        """Stream existing and new messages, with the same schema as :meth:`read`."""

    def send(self, messages: DataFrame) -> None:
        """Publish rows with binary ``key`` and ``value`` columns."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    ``options`` are passed to the connector, to supply credentials or override the defaults above.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(self.spark.readStream, **_STREAM_OPTIONS)

    def send(self, messages: DataFrame) -> None:
        options = self._options(topic=self.name, **_DELIVERY_OPTIONS)
        messages.select("key", "value").write.save(
            format="kafka", mode="append", **options
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, **defaults: str
    ) -> DataFrame:
        # Without minPartitions, each Kafka partition is read by a single task regardless of size.
        min_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
        options = self._options(
            subscribe=self.name, minPartitions=min_partitions, **defaults
        )
        records = reader.format("kafka").options(**options).load()
        return records.select(
            *(col(c.removeprefix("msg_")).alias(c) for c in MESSAGE.names)
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. As in Kafka, offsets are sequential within a partition."""

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = 6
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return AppendFolder(self.spark, self.path, MESSAGE).read()

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, MESSAGE, self.files_per_batch)

    def send(self, messages: DataFrame) -> None:
        folder = Folder(self.spark, self.path)
        last_send = folder.last_name("send-*")
        # Each send saves its end offsets so the next one does not have to scan the topic.
        saved_offsets = last_send and json.loads(
            folder.read_text(f"{last_send}/{_END_OFFSETS}")
        )
        end_offsets = dict(saved_offsets or _end_offsets(self.read()))
        staging_dir = folder.draft_name()
        self._enveloped(messages, end_offsets).write.parquet(folder.child(staging_dir))
        end_offsets.update(
            _end_offsets(
                self.spark.read.schema(MESSAGE).parquet(folder.child(staging_dir))
            )
        )
        folder.write_text(
            f"{staging_dir}/{_END_OFFSETS}", json.dumps(list(end_offsets.items()))
        )
        send_number = int(last_send.removeprefix("send-")) + 1 if last_send else 0
        folder.rename(staging_dir, f"send-{send_number:012}")

    def _enveloped(self, messages: DataFrame, end_offsets: dict[int, int]) -> DataFrame:
        partitioned_df = messages.select(
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            pmod(F.hash("key"), lit(self.partitions)).alias("msg_partition"),
            monotonically_increasing_id().alias("turn"),
        )
        ordered_groups = OrderedGroups.of(
            materialize(partitioned_df), ["msg_partition"], ["turn"]
        )
        start_offsets = lit(
            [end_offsets.get(partition, 0) for partition in range(self.partitions)]
        )
        metadata_columns = {
            "msg_topic": lit(self.name),
            "msg_offset": start_offsets[col("msg_partition")] + col("before"),
            "msg_timestamp": current_timestamp(),
        }
        numbered_df = ordered_groups.scan(before=sum_before(lit(1))).rows
        return numbered_df.withColumns(metadata_columns).select(*MESSAGE.names)


def _end_offsets(messages: DataFrame) -> list[Row]:
    """Return the next offset to assign for each partition."""
    return messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
