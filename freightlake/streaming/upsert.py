"""Streaming upserts from Bronze into Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from freightlake.functions.rules import DEFAULT_LIMITS, RiskLimits, is_valid
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.silver import enrich_events, deduplicate_events
from freightlake.runtime.scratch import materialize
from freightlake.schema import SEND_ORDER
from freightlake.sources.tables import BatchId
from freightlake.streaming.runner import start_stream


def upsert_silver(
    bronze: DataFrame,
    lake: Lakehouse,
    every: str | None = None,
    limits: RiskLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Upsert each batch into Silver, keeping the latest valid version of every event.

    Unlike the batch merge, this ignores invalid versions and never overwrites a newer version with
    an older one. Both are needed for the result to be independent of batching, order and replays.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: BatchId) -> None:
        updates = deduplicate_events(batch_df)
        if lake.silver.exists():
            updates = _drop_stale_updates(
                updates, _filter_recent_stored_rows(lake.silver.read(), batch_df)
            )
        lake.silver.merge(enrich_events(updates, limits))

    return start_stream(
        bronze.where(is_valid()), lake.checkpoint("silver"), upsert_batch, every
    )


def _filter_recent_stored_rows(stored: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return stored versions sent at or after the batch's earliest row (few unless data is late)."""
    earliest = batch_df.agg(unix_micros(F.min("kafka_timestamp"))).first()[0]
    recent = stored.where(col("kafka_timestamp") >= timestamp_micros(lit(earliest)))
    return materialize(recent.select("event_id", struct(*SEND_ORDER).alias("_stored")))


def _drop_stale_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    is_latest = col("_stored").isNull() | (struct(*SEND_ORDER) >= col("_stored"))
    return (
        updates.join(stored, "event_id", "left")
        .where(is_latest)
        .select(*updates.columns)
    )
