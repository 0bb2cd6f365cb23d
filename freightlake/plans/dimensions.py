"""The six dimensions and their surrogate keys.

A surrogate key is a hash of the member's columns. Keys are therefore stable across rebuilds, and
the fact table, which is the largest, can compute its foreign keys without a join. Hash collisions
are only expected with hundreds of millions of members. Colliding members get the next available
keys, and only those few require a lookup.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    raise_error,
    row_number,
    shiftleft,
    when,
    xxhash64,
)

from freightlake.functions.clock import utc_date, utc_hour
from freightlake.operators.keyed import drop_nulls, union_all
from freightlake.plans.lakehouse import Lakehouse
from freightlake.sources.tables import KeyedTable, Layout

# The low bits of a hashed key are reserved for resolving hash collisions.
_SPARE_BITS = 8


def hashed_key(*columns: str) -> Column:
    """Compute a member's hash-based surrogate key, before collision resolution."""
    return shiftleft(xxhash64(*columns), _SPARE_BITS)


@dataclass(frozen=True)
class Dimension:
    """A dimension, defined by its surrogate key and the event columns that describe a member."""

    name: str
    key: str
    columns: tuple[str, ...]
    make_key: Callable[..., Column] = hashed_key

    def table(self, lake: Lakehouse) -> KeyedTable:
        """Return the dimension's Gold table."""
        return lake.gold(self.name, Layout(keys=(self.key,)))

    def usual_key(self) -> Column:
        """Return the key before collision resolution, or null if the row has no member."""
        return when(col(self.columns[0]).isNotNull(), self.make_key(*self.columns))

    def members(
        self, events: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Return the distinct members in ``events`` but not in ``existing``, with unused keys."""
        candidates = drop_nulls(events.select(*self.columns), self.columns[0])
        candidates = candidates.withColumn("_stored_key", lit(None).cast("long"))
        if existing is not None:
            candidates = candidates.union(existing.select(*self.columns, self.key))
        collision_window = Window.partitionBy(self.usual_key()).orderBy(
            asc_nulls_last("_stored_key"), *self.columns
        )
        key_offset = row_number().over(collision_window) - 1
        overflow_error = raise_error(
            f"too many members of {self.name} have the same hash"
        )
        key = when(
            key_offset < 2**_SPARE_BITS, self.usual_key() + key_offset
        ).otherwise(overflow_error)
        return (
            candidates.groupBy(*self.columns)
            .agg(F.max("_stored_key").alias("_stored_key"))
            .withColumn(self.key, key)
            .where(col("_stored_key").isNull())
            .drop("_stored_key")
        )

    def displaced(self, members: DataFrame) -> DataFrame:
        """Return the members that were assigned a different key because of a collision."""
        return members.where(col(self.key) != self.usual_key())


def _date_key(_event_date: str, year: str, month: str, day: str, hour: str) -> Column:
    """Build a numeric ``yyyyMMddHH`` date key, such as 2025010923."""
    return ((col(year).cast("long") * 100 + col(month)) * 100 + col(day)) * 100 + col(
        hour
    )


# The dimensions' published names, key columns and member columns.
DRIVER = Dimension("dim_driver", "driver_sk", ("driver_id",))
VEHICLE = Dimension("dim_vehicle", "vehicle_sk", ("vehicle_id",))
WAREHOUSE = Dimension("dim_warehouse", "warehouse_sk", ("warehouse",))
DESTINATION = Dimension("dim_destination", "destination_sk", ("destination",))
STATUS = Dimension("dim_status", "status_sk", ("status", "delivery_progress"))
DATE = Dimension(
    "dim_date", "date_sk", ("event_date", "year", "month", "day", "hour"), _date_key
)

ENTITIES = (DRIVER, VEHICLE, WAREHOUSE, DESTINATION)
DIMENSIONS = (*ENTITIES, STATUS, DATE)


def with_calendar(events: DataFrame) -> DataFrame:
    """Add the date dimension columns, which are all null if ``event_timestamp`` is null."""
    event_date = utc_date("event_timestamp")
    return events.withColumns(
        {
            "event_date": event_date,
            "year": F.year(event_date),
            "month": F.month(event_date),
            "day": F.day(event_date),
            "hour": utc_hour("event_timestamp"),
        }
    )


def union_entity_dimensions(members: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union the four entity dimensions into rows of ``dimension``, ``member`` and ``member_sk``."""
    entity_dfs = (members[d].select(lit(d.name), *d.columns, d.key) for d in ENTITIES)
    return union_all(df.toDF("dimension", "member", "member_sk") for df in entity_dfs)
