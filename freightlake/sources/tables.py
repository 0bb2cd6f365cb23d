"""Table interfaces used by jobs, and their catalog-backed implementation.

:mod:`freightlake.sources.folders` implements the same interfaces on plain Parquet.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from freightlake.functions.clock import utc_date
from freightlake.runtime.scratch import materialize

_PROGRESS_PROPERTY = "freightlake.progress"


class BatchId(NamedTuple):
    """Identifies a batch by writer and number. A batch retried after a failure keeps its ID."""

    writer: str
    number: int

    @classmethod
    def unique(cls) -> "BatchId":
        """Return a unique ID for a one-off write."""
        return cls(uuid4().hex, 0)

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:010d}"


@dataclass(frozen=True)
class Layout:
    """A table's key columns and the timestamp column that partitions it by day.

    If the timestamp is part of the key, a merge only needs to scan the days in its input.
    """

    keys: tuple[str, ...] = ()
    day_of: str | None = None


class AppendTable(Protocol):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def read_recent(self, start_date: str) -> DataFrame:
        """Return rows on or after a date like ``2025-01-09``. Pruning older rows is best effort."""

    def stream(self) -> DataFrame:
        """Stream all existing rows, followed by later appends."""

    def append(self, df: DataFrame, batch_id: BatchId) -> DataFrame:
        """Append a batch idempotently and return a cheap scan of its rows."""


class KeyedTable(Protocol):
    """A table with one row per key. A failed write leaves the previous data readable."""

    @property
    def location(self) -> str:
        """The path or name at which other tools can read the current rows."""

    def exists(self) -> bool:
        """Return whether the table has ever been written."""

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return all rows, or only those for the given days, formatted like ``2025-01-09``."""

    def replace(
        self, df: DataFrame, progress: str | None = None, by_day: bool = False
    ) -> None:
        """Overwrite the table with ``df`` and set its progress marker to ``progress``.

        Set ``by_day`` to skip rebalancing when ``df`` is read directly from a table with the same
        day partitioning. It affects the number of files, never the data.
        """

    def merge(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        progress: str | None = None,
    ) -> int:
        """Upsert ``df`` by key, creating the table if it does not exist.

        ``df`` must be unique by key. Existing rows whose key is in ``remove`` but not in ``df``
        are deleted. ``progress`` is the writer's progress marker, stored with the table.
        Returns the row count of ``df``.
        """

    def progress(self) -> str | None:
        """Return the latest progress marker recorded by a write."""


@dataclass(frozen=True)
class CatalogTable:
    """A Spark catalog table whose format supports transactions and ``MERGE INTO``.

    Appends are idempotent only on Delta Lake. With other formats Bronze may contain a batch twice;
    Silver's deduplication removes the duplicates.
    """

    spark: SparkSession
    name: str
    format: str
    layout: Layout = Layout()

    @property
    def location(self) -> str:
        return self.name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        if days is None:
            return df
        return df.where(utc_date(self.layout.day_of).cast("string").isin(list(days)))

    def read_recent(self, start_date: str) -> DataFrame:
        # Transactional formats use file statistics to skip old data.
        return self.read()

    def stream(self) -> DataFrame:
        return self.spark.readStream.table(self.name)

    def append(self, df: DataFrame, batch_id: BatchId) -> DataFrame:
        df = materialize(df)
        # Delta Lake skips a write whose (txnAppId, txnVersion) pair is already committed.
        writer = df.write.options(txnAppId=batch_id.writer, txnVersion=batch_id.number)
        writer.saveAsTable(self.name, format=self.format, mode="append")
        return df

    def replace(
        self, df: DataFrame, progress: str | None = None, by_day: bool = False
    ) -> None:
        df.write.saveAsTable(self.name, format=self.format, mode="overwrite")
        self._note(progress or "")

    def merge(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        progress: str | None = None,
    ) -> int:
        df = materialize(df)
        if self.exists():
            self._merge_into(df, remove)
        else:
            self.replace(df)
        if progress is not None:
            self._note(progress)
        return df.count()

    def progress(self) -> str | None:
        if not self.exists():
            return None
        properties = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.name}
        )
        return dict(properties.collect()).get(_PROGRESS_PROPERTY) or None

    def _note(self, progress: str) -> None:
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{_PROGRESS_PROPERTY}' = :note)",
            args={"name": self.name, "note": progress},
        )

    def _merge_into(self, df: DataFrame, remove: DataFrame | None) -> None:
        keys = list(self.layout.keys)
        changes = df.withColumn("_gone", lit(False))
        if remove is not None:
            deletes = remove.select(*keys).distinct().join(df, keys, "left_anti")
            changes = changes.unionByName(
                deletes.withColumn("_gone", lit(True)), allowMissingColumns=True
            )
        # Prefix source columns to avoid qualifying target columns, which some table names prevent.
        values = {column: col(f"_new_{column}") for column in df.columns}
        changes = changes.withColumnsRenamed(
            {column: f"_new_{column}" for column in values}
        )
        merge_condition = reduce(and_, (col(key) == values[key] for key in keys))
        statement = (
            changes.mergeInto(self.name, merge_condition)
            .whenMatched(col("_gone"))
            .delete()
        )
        statement = statement.whenMatched().update(values)
        statement.whenNotMatched(~col("_gone")).insert(values).merge()
