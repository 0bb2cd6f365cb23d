"""Consistency checks within Silver and against the bookings and downstream marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    inline,
    lit,
    regexp_replace,
    struct,
    trim,
    zeroifnull,
)

from freightlake.analytics.events import latest_sent_at
from freightlake.functions.labels import first_matching_label
from freightlake.operators.keyed import drop_nulls, union_all
from freightlake.plans.dimensions import with_calendar
from freightlake.plans.marts import MARTS
from freightlake.schema import BOOKED_ATTRIBUTES


def find_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Find shipments whose events have conflicting values for a booked attribute.

    Nulls are ignored. ``usual_value`` is the most frequent value; ties go to the smallest string.
    """
    # Most events of a shipment share the same values, so pre-aggregate before unpivoting.
    variants = silver.groupBy("shipment_id", *BOOKED_ATTRIBUTES).agg(
        count("*").alias("events")
    )
    as_text = variants.withColumns(
        {name: col(name).cast("string") for name in BOOKED_ATTRIBUTES}
    )
    unpivoted = as_text.unpivot(["shipment_id", "events"], None, "attribute", "value")
    by_value = drop_nulls(unpivoted, "value").groupBy(
        "shipment_id", "attribute", "value"
    )
    return (
        by_value.agg(F.sum("events").alias("events"))
        .groupBy("shipment_id", "attribute")
        .agg(
            count("*").alias("distinct_values"),
            F.min(struct(-col("events"), "value"))["value"].alias("usual_value"),
            (F.sum("events") - F.max("events")).alias("deviating_events"),
        )
        .where(col("distinct_values") > 1)
    )


def mart_coverage(silver: DataFrame) -> DataFrame:
    """Count the events and shipments that each mart drops because of a null grouping key.

    This explains why totals differ between marts. A shipment is ``affected`` if any of its events
    is dropped, and ``hidden`` if all of them are.
    """
    shipment_counts = (
        with_calendar(silver)
        .groupBy("shipment_id")
        .agg(
            count("*").alias("events"), *(count(m.keys[0]).alias(m.name) for m in MARTS)
        )
    )

    def build_metrics(mart: str) -> Column:
        included, total = col(mart), col("events")
        return struct(
            lit(mart).alias("mart"),
            zeroifnull(F.sum(included)).alias("counted_events"),
            zeroifnull(F.sum(total - included)).alias("dropped_events"),
            count_if(included < total).alias("affected_shipments"),
            count_if(included == 0).alias("hidden_shipments"),
        )

    totals = shipment_counts.agg(
        array(*(build_metrics(m.name) for m in MARTS)).alias("marts")
    )
    return totals.select(inline("marts"))


def register_reconciliation(register: DataFrame, silver: DataFrame) -> DataFrame:
    """Find shipment ids with a booking but no events, events but no booking, or multiple bookings.

    Bookings created after Silver's latest message are excluded, as they cannot have events yet.
    """
    eligible = register.where(col("created_at") <= latest_sent_at(silver))
    bookings = eligible.select("shipment_id", "created_at").distinct()
    events = silver.select("shipment_id", "event_timestamp")
    stats = (
        union_all([bookings, events])
        .groupBy("shipment_id")
        .agg(
            count("created_at").alias("bookings"),
            count_if(col("created_at").isNull()).alias("events"),
            F.max("created_at").alias("last_booked_at"),
            F.max("event_timestamp").alias("last_event_at"),
        )
    )
    findings = {
        "NEVER_SEEN": col("events") == 0,
        "NOT_BOOKED": col("bookings") == 0,
        "REUSED_ID": col("bookings") > 1,
    }
    classified = stats.select(
        "shipment_id",
        first_matching_label(findings).alias("finding"),
        *stats.columns[1:]
    )
    return drop_nulls(classified, "finding")


def find_place_name_variants(silver: DataFrame) -> DataFrame:
    """Find place names that differ from their usual spelling in case, whitespace or Unicode form.

    All jobs compare strings exactly, so each variant becomes a separate row in the marts.
    """
    names = silver.unpivot([], ["warehouse", "destination"], "role", "spelling")
    spellings = (
        drop_nulls(names, "spelling")
        .groupBy(*names.columns)
        .agg(count("*").alias("events"))
    )
    normalized_name = trim(regexp_replace("spelling", r"[\s\p{Z}]+", " "))
    place_window = Window.partitionBy("role", collate(normalized_name, "UNICODE_CI"))
    frequency_window = place_window.orderBy(desc("events"), "spelling")
    compared = spellings.select(
        "*",
        first("spelling").over(frequency_window).alias("usual_spelling"),
        first("events").over(frequency_window).alias("usual_events"),
    )
    return compared.where(col("spelling") != col("usual_spelling"))
