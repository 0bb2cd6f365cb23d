"""Audits of Bronze-to-Silver deduplication, validation and merging."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, struct, when

from freightlake.functions.clock import utc_date
from freightlake.functions.labels import first_matching_label, concat_matching_labels
from freightlake.functions.rules import is_valid
from freightlake.operators.keyed import drop_nulls, union_all
from freightlake.operators.skew import skew_join
from freightlake.plans.silver import deduplicate_events
from freightlake.runtime.scratch import materialize
from freightlake.schema import MESSAGE_KEY, PAYLOAD, SEND_ORDER

_COMPARED_FIELDS = sorted(set(PAYLOAD.names) - {"event_id"})


def layer_reconciliation(bronze: DataFrame) -> DataFrame:
    """Count replayed, null-id, superseded, accepted and invalid rows per ingestion date.

    Each row is counted in the first matching category, so the five sum to ``bronze_rows``. The
    accepted rows are exactly those that an initial load of Silver would write.
    """
    day = utc_date("ingestion_timestamp").alias("ingestion_date")
    has_id = col("event_id").isNotNull().alias("has_id")
    messages = bronze.groupBy(day, has_id, *MESSAGE_KEY).agg(count("*").alias("copies"))
    latest = deduplicate_events(bronze.withColumn("is_valid", is_valid())).select(
        day, "is_valid"
    )
    # A message with an id is superseded unless it is its event's latest, so no join is needed.
    return (
        union_all([messages, latest])
        .groupBy("ingestion_date")
        .agg(
            F.sum("copies").alias("bronze_rows"),
            F.sum(col("copies") - 1).alias("replayed_rows"),
            count_if(~col("has_id")).alias("unidentified_rows"),
            (count_if("has_id") - count("is_valid")).alias("superseded_rows"),
            count_if("is_valid").alias("accepted_rows"),
            count_if(~col("is_valid")).alias("invalid_rows"),
        )
    )


def duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Find events sent more than once and the fields that differ between duplicates.

    Replays of the same message are not counted as duplicates. ``versions`` counts distinct
    payloads. ``loses_valid_copy`` flags an event that Silver drops because its latest version is
    invalid, even though an earlier one is valid.
    """
    events = drop_nulls(bronze, "event_id").select(*PAYLOAD.names, *SEND_ORDER)
    partition_differs, offset_differs = (
        F.min(column) != F.max(column) for column in MESSAGE_KEY
    )
    resent = (
        events.groupBy("event_id")
        .agg((partition_differs | offset_differs).alias("resent"))
        .where("resent")
    )
    messages = skew_join(
        events, materialize(resent), ["event_id"], "left_semi"
    ).distinct()
    versions = messages.groupBy(*PAYLOAD.names).agg(
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_sent_at"),
        F.max(struct(*SEND_ORDER)).alias("last_sent"),
    )
    # Wrap each field in a struct so that min and max do not ignore nulls.
    differing_fields = _fields_where(
        lambda name: F.min(struct(name)) != F.max(struct(name))
    )
    return versions.groupBy("event_id").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("versions"),
        differing_fields.alias("differing_fields"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent.kafka_timestamp").alias("last_sent_at"),
        (bool_or(is_valid()) & ~max_by(is_valid(), "last_sent")).alias(
            "loses_valid_copy"
        ),
    )


def merge_preview(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Preview the merge action and changed payload fields for each Bronze event.

    The action for a valid event is ``INSERT``, ``UPDATE`` or ``SAME``. For an invalid event it is
    ``SKIP``, or ``KEEP_STALE`` if Silver has an earlier version, which is retained.
    """
    existing = silver.select("event_id", struct(*_COMPARED_FIELDS).alias("stored"))
    changed = _fields_where(lambda name: ~col(name).eqNullSafe(col("stored")[name]))
    compared = (
        deduplicate_events(bronze)
        .join(existing, "event_id", "left")
        .withColumn("changed", changed)
    )
    is_new = col("stored").isNull()
    actions = {
        "INSERT": is_new & is_valid(),
        "SKIP": is_new,
        "KEEP_STALE": ~is_valid(),
        "UPDATE": col("changed") != "",
    }
    return compared.withColumn("action", first_matching_label(actions, "SAME")).select(
        "event_id",
        "action",
        when(col("action") == "UPDATE", col("changed")).alias("changed_fields"),
    )


def _fields_where(condition: Callable[[str], Column]) -> Column:
    return concat_matching_labels({name: condition(name) for name in _COMPARED_FIELDS})
