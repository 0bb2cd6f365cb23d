"""Checks for lost, replayed and late messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
)

from freightlake.functions.clock import (
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
    parse_iso,
    utc_date,
)
from freightlake.operators.keyed import drop_nulls
from freightlake.operators.ordered import OrderedGroups, max_before, previous_row
from freightlake.operators.quantiles import OCCURRENCES, quantile, rank_values
from freightlake.runtime.scratch import materialize
from freightlake.schema import MESSAGE_KEY, SEND_ORDER

_WORD_BITS = 64


def offset_ranges(bronze: DataFrame) -> DataFrame:
    """Return the offset range per batch and Kafka partition, flagging replayed batches.

    A batch is the set of rows with the same ingestion timestamp.
    """
    ranges = bronze.groupBy(
        "ingestion_timestamp", "kafka_topic", "kafka_partition"
    ).agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count("*").alias("row_count"),
        count_distinct("kafka_offset").alias("messages"),
    )
    return ranges.withColumn("is_replayed", col("row_count") > col("messages"))


def find_offset_gaps(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Find offset ranges missing from both Bronze and the topic, which indicate lost messages."""
    offsets = bronze.select(*MESSAGE_KEY).union(
        messages.select("msg_partition", "msg_offset")
    )
    ranges = OrderedGroups.of(
        materialize(_contiguous_offset_ranges(offsets)), ["kafka_partition"], ["first"]
    )
    gaps = ranges.scan(before=previous_row("last")).rows.select(
        "kafka_partition",
        (col("before.last") + 1).alias("gap_start"),
        (col("first") - 1).alias("gap_end"),
        (col("first") - col("before.last") - 1).alias("missing_messages"),
    )
    return gaps.where(col("missing_messages") > 0)


def arrival_lag(bronze: DataFrame) -> DataFrame:
    """Summarize the lag from event time to Bronze ingestion, per ingestion date.

    ``out_of_order`` counts messages sent after a later event of the same shipment. Together these
    metrics show data freshness and how long a consumer should wait for late-arriving events.
    """
    timestamps = bronze.select(
        *SEND_ORDER,
        "ingestion_timestamp",
        "shipment_id",
        parse_iso("event_time").alias("happened"),
    )
    messages = drop_nulls(materialize(timestamps.distinct()), "happened")
    event_time = col("happened")
    by_shipment = OrderedGroups.of(messages, ["shipment_id"], SEND_ORDER)
    lags = by_shipment.scan(latest_sent=max_before(event_time)).rows.select(
        utc_date("ingestion_timestamp").alias("ingestion_date"),
        (micros_between(event_time, "ingestion_timestamp") / MICROS_PER_SECOND).alias(
            "lag"
        ),
        (col("shipment_id").isNotNull() & (event_time < col("latest_sent"))).alias(
            "overtaken"
        ),
    )
    ranked = rank_values(
        lags, ["ingestion_date"], "lag", count_if("overtaken").alias("late")
    )
    return ranked.groupBy("ingestion_date").agg(
        F.sum(OCCURRENCES).alias("messages"),
        quantile("lag", 0.5).alias("median_lag_seconds"),
        quantile("lag", 0.95).alias("p95_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.sum("late").alias("out_of_order"),
    )


def find_clock_faults(
    silver: DataFrame,
    max_lead: timedelta = timedelta(minutes=5),
    max_age: timedelta = timedelta(days=365),
) -> DataFrame:
    """Find vehicles whose scanners have faulty clocks.

    An event timestamp is faulty if it is unparseable (``unreadable``), more than ``max_lead`` after
    its Kafka timestamp (``ahead``), or more than ``max_age`` before it (``was_reset``).
    """
    age = micros_between("event_timestamp", "kafka_timestamp")
    fault_counts = {
        "unreadable": count_if(age.isNull()),
        "ahead": count_if(age < -to_micros(max_lead)),
        "was_reset": count_if(age > to_micros(max_age)),
    }
    return (
        drop_nulls(silver, "vehicle_id")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("events"),
            *(count.alias(name) for name, count in fault_counts.items()),
            (sum(fault_counts.values()) / F.count("*")).alias("fault_rate"),
        )
        .where(col("fault_rate") > 0)
    )


def _contiguous_offset_ranges(offsets: DataFrame) -> DataFrame:
    """Return contiguous offset ranges as ``first`` and ``last``, split at multiples of 64.

    Offsets are packed into 64-bit bitmaps before the shuffle, which shrinks it up to 64-fold.
    """
    bit = pmod("kafka_offset", lit(_WORD_BITS))
    mask = call_function("shiftleft", lit(1).cast("long"), bit.cast("int"))
    bitmaps = offsets.groupBy(
        "kafka_partition", (col("kafka_offset") - bit).alias("base")
    ).agg(bit_or(mask).alias("bits"))

    def find_boundary_offsets(neighbour_bits: Column) -> Column:
        boundary_bits = col("bits").bitwiseAND(bitwise_not(neighbour_bits))
        positions = sequence(lit(0), lit(_WORD_BITS - 1))
        return transform(
            F.filter(positions, lambda pos: bit_get(boundary_bits, pos) == 1),
            lambda pos: col("base") + pos,
        )

    starts = find_boundary_offsets(shiftleft("bits", 1))
    ends = find_boundary_offsets(shiftrightunsigned("bits", 1))
    ranges = inline(arrays_zip(starts, ends)).alias("first", "last")
    return bitmaps.select("kafka_partition", ranges)
