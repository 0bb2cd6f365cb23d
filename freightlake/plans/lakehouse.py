"""Table and checkpoint locations for a deployment."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from freightlake.schema import BRONZE
from freightlake.sources.folders import AppendFolder, KeyedFolder
from freightlake.sources.tables import AppendTable, CatalogTable, KeyedTable, Layout

EVENT_LAYOUT = Layout(keys=("event_id",), day_of="event_timestamp")


@dataclass(frozen=True)
class Lakehouse:
    """Access to the Bronze, Silver and Gold tables, streaming outputs and checkpoints.

    By default, tables are Parquet folders under ``root``; ``bronze_path`` overrides Bronze's path.
    With a ``table_format`` such as ``delta``, the three layers use that format instead: as catalog
    tables if ``namespace`` is set, and otherwise as path-based tables at the same locations.
    """

    spark: SparkSession
    root: str
    bronze_path: str | None = None
    table_format: str | None = None
    namespace: str | None = None

    def __post_init__(self) -> None:
        if self.namespace and not self.table_format:
            raise ValueError("tables in a namespace need a table format")

    @property
    def bronze(self) -> AppendTable:
        """The append-only Bronze table, with every message as received."""
        path = self.bronze_path or f"{self.root}/bronze/shipments"
        if self.table_format:
            return self._catalog_table("bronze_shipments", path, Layout())
        return AppendFolder(self.spark, path, BRONZE, day_of="ingestion_timestamp")

    @property
    def silver(self) -> KeyedTable:
        """The Silver table, with one validated and classified row per event."""
        return self._layer_table("silver", "shipments", EVENT_LAYOUT)

    def gold(self, name: str, layout: Layout) -> KeyedTable:
        """Return a Gold table: a dimension, fact or mart."""
        return self._layer_table("gold", name, layout)

    def side_table(self, name: str, layout: Layout) -> KeyedFolder:
        """Return an auxiliary keyed table, such as a stream's live output or the quarantine."""
        return KeyedFolder(self.spark, f"{self.root}/tables/{name}", layout)

    def log(self, name: str, schema: StructType) -> AppendFolder:
        """Return an auxiliary append-only table, such as alerts or dead letters."""
        return AppendFolder(self.spark, f"{self.root}/logs/{name}", schema)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _layer_table(self, layer: str, name: str, layout: Layout) -> KeyedTable:
        path = f"{self.root}/{layer}/{name}"
        if self.table_format:
            return self._catalog_table(f"{layer}_{name}", path, layout)
        return KeyedFolder(self.spark, path, layout)

    def _catalog_table(self, name: str, path: str, layout: Layout) -> CatalogTable:
        identifier = (
            f"{self.namespace}.{name}"
            if self.namespace
            else f"{self.table_format}.`{path}`"
        )
        return CatalogTable(self.spark, identifier, self.table_format, layout)
