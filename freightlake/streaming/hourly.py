"""Live hourly KPIs per warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from freightlake.functions.clock import hour_start, parse_iso
from freightlake.functions.rules import is_delayed, is_delivery, is_valid
from freightlake.operators.keyed import drop_nulls
from freightlake.plans.lakehouse import Lakehouse
from freightlake.runtime.scratch import materialize
from freightlake.sources.folders import KeyedFolder
from freightlake.sources.tables import BatchId, Layout
from freightlake.streaming.runner import start_stateful_stream
from freightlake.streaming.sightings import deduplicate_stream

_GROUP_KEYS = ["warehouse", "hour_start"]


def hourly_kpi(lake: Lakehouse) -> KeyedFolder:
    """Return the table updated by :func:`maintain_hourly_kpi`."""
    return lake.side_table("hourly_kpi", Layout(tuple(_GROUP_KEYS)))


def maintain_hourly_kpi(
    bronze: DataFrame,
    lake: Lakehouse,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Count distinct events, shipments, deliveries and delays per warehouse and hour.

    Counts are exact. Each hour's IDs are tracked in the on-disk state store, and a batch adds only
    new IDs to the stored counts, so its cost does not grow with history. By default, late data can
    update any past hour. With a ``lateness`` such as ``"30 days"``, an hour only counts messages
    sent within that interval of its start, and its state is then evicted. The watermark uses the
    Kafka timestamp, so scanner clock skew cannot close an hour early.
    """
    event_id = col("event_id")
    measures = {
        "total_events": event_id,
        "total_shipments": col("shipment_id"),
        "delivered_events": when(is_delivery(), event_id),
        "delayed_events": when(is_delayed(), event_id),
    }
    measure_map = create_map(
        *(part for name, id_ in measures.items() for part in (lit(name), id_))
    )
    events = bronze.where(is_valid()).withColumn(
        "hour_start", hour_start(parse_iso("event_time"))
    )
    ids_df = events.select(
        *_GROUP_KEYS, "kafka_timestamp", explode(measure_map).alias("measure", "id")
    )
    ids_df = drop_nulls(ids_df, *_GROUP_KEYS, "id")
    if lateness:
        cutoff = col("hour_start") + lit(lateness).cast("interval")
        on_time_df = ids_df.where(col("kafka_timestamp") < cutoff)
        watermarked_df = on_time_df.withWatermark("kafka_timestamp", lateness)
        deduped_df = watermarked_df.dropDuplicatesWithinWatermark(
            [*_GROUP_KEYS, "measure", "id"]
        )
        output_mode = "append"
    else:
        deduped_df = deduplicate_stream(ids_df.drop("kafka_timestamp"))
        output_mode = "update"
    table = hourly_kpi(lake)

    def upsert_counts(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.progress() == str(batch_id):
            return
        counts = batch_df.groupBy(*_GROUP_KEYS).agg(
            *(count_if(col("measure") == name).alias(name) for name in measures)
        )
        if table.exists():
            counts = materialize(counts)
            combined_df = counts.unionByName(
                table.read().join(counts, _GROUP_KEYS, "left_semi")
            )
            counts = combined_df.groupBy(*_GROUP_KEYS).agg(
                *(F.sum(name).alias(name) for name in measures)
            )
        table.merge(counts, progress=str(batch_id))

    checkpoint = lake.checkpoint("hourly_kpi")
    return start_stateful_stream(
        deduped_df.select(*_GROUP_KEYS, "measure"),
        checkpoint,
        upsert_counts,
        every,
        output_mode,
    )
