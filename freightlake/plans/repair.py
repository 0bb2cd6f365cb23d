"""Rebuild a corrupted star schema from its own tables when Silver no longer holds its events."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when

from freightlake.operators.skew import skew_join
from freightlake.plans.dimensions import (
    DATE,
    DIMENSIONS,
    Dimension,
    hashed_key,
    with_calendar,
)
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.star import Star, fact_table
from freightlake.runtime.scratch import materialize
from freightlake.runtime.session import run_concurrently
from freightlake.sources.folders import KeyedFolder
from freightlake.sources.tables import Layout


def conflicting_events_table(lake: Lakehouse) -> KeyedFolder:
    """Return the table of original fact rows for events :func:`repair_star` found conflicts in."""
    return lake.side_table("disputed_events", Layout())


def repair_star(corrupted: Star, lake: Lakehouse) -> DataFrame:
    """Write a repaired copy of a star schema to another lakehouse.

    Dimensions are deduplicated and assigned new surrogate keys. Fact rows are deduplicated ignoring
    the date key, which is recomputed from the event timestamp. Events whose rows conflict in other
    columns are excluded and quarantined. Orphaned or ambiguous foreign keys are set to null.

    Returns each repaired ``event_id`` with its original row count (``stored_rows``) and its number
    of unresolved foreign keys (``lost_keys``).
    """
    dedup_columns = corrupted.fact.drop(DATE.key).columns
    versions = materialize(
        corrupted.fact.groupBy(*dedup_columns).agg(count("*").alias("stored_rows"))
    )
    conflicts = materialize(versions.groupBy("event_id").count().where("count > 1"))
    quarantined = skew_join(corrupted.fact, conflicts, ["event_id"], "left_semi")
    conflicting_events_table(lake).replace(quarantined.select(*corrupted.fact.columns))
    events = with_calendar(skew_join(versions, conflicts, ["event_id"], "left_anti"))

    def rebuild_dimension(dimension: Dimension) -> None:
        members = corrupted.members[dimension].select(*dimension.columns)
        if dimension == DATE:
            members = members.union(events.select(*DATE.columns))
            dimension = replace(DATE, make_key=_collision_safe_date_key)
        dimension.table(lake).replace(dimension.members(members))

    run_concurrently(lake.spark, rebuild_dimension, DIMENSIONS)
    events = events.withColumns({DATE.key: DATE.usual_key(), "lost_keys": lit(0)})
    for dimension in (dimension for dimension in DIMENSIONS if dimension != DATE):
        key_mapping = materialize(_build_key_mapping(dimension, corrupted, lake))
        is_unresolved = col(dimension.key).isNotNull() & col("_new").isNull()
        events = (
            skew_join(events, key_mapping, [dimension.key], "left", versions)
            .withColumn("lost_keys", col("lost_keys") + is_unresolved.cast("int"))
            .drop(dimension.key)
            .withColumnRenamed("_new", dimension.key)
        )
    events = materialize(
        events.select(*corrupted.fact.columns, "stored_rows", "lost_keys")
    )
    fact_table(lake).replace(events.select(*corrupted.fact.columns))
    return events.select("event_id", "stored_rows", "lost_keys")


def _build_key_mapping(
    dimension: Dimension, corrupted: Star, lake: Lakehouse
) -> DataFrame:
    """Map old surrogate keys to ``_new`` keys, or to null if a key matches several members."""
    rebuilt = dimension.table(lake).read().withColumnRenamed(dimension.key, "_new")
    matched = skew_join(
        corrupted.members[dimension].distinct(), rebuilt, dimension.columns
    )
    unambiguous_key = when(count("*") == 1, F.max("_new"))
    return matched.groupBy(dimension.key).agg(unambiguous_key.alias("_new"))


def _collision_safe_date_key(*columns: str) -> Column:
    """Build the date key, hashing inconsistent members so they do not take a valid hour's key."""
    event_date, year, month, day, hour = map(col, columns)
    fields_match_date = array(year, month, day) == array(
        F.year(event_date), F.month(event_date), F.day(event_date)
    )
    is_valid = fields_match_date & hour.between(0, 23)
    return when(is_valid, DATE.make_key(*columns)).otherwise(hashed_key(*columns))
