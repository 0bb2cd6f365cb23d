"""The analytics stores that Gold tables are published to.

Options may contain credentials, so they are excluded from ``repr`` to keep them out of logs.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightlake.runtime.files import Folder


class Target(Protocol):
    """A store of named tables outside the lakehouse."""

    def write(self, name: str, rows: DataFrame) -> None:
        """Overwrite the named table."""

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Read the named table back."""


@dataclass(frozen=True)
class FolderTarget:
    """A target with one subdirectory per table, in any Spark file format.

    Writes are staged and swapped in when complete, so readers see the previous version during a
    long write and after a failed one. Previous versions are archived under ``_replaced``.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, name: str, rows: DataFrame) -> None:
        folder = Folder(rows.sparkSession, self.path)
        staging_dir = folder.draft_name()
        rows.write.format(self.format).options(**self.options).save(
            folder.child(staging_dir)
        )
        if folder.exists(name):
            folder.set_aside(name)
        folder.rename(staging_dir, name)

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        return reader.schema(schema).load(f"{self.path}/{name}")


@dataclass(frozen=True)
class DatabaseTarget:
    """A database accessed through JDBC or any connector that takes a ``dbtable`` option.

    Every task opens its own connection. With JDBC, the ``numPartitions`` option limits how many.
    """

    format: str = "jdbc"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, name: str, rows: DataFrame) -> None:
        rows.write.save(
            format=self.format, mode="overwrite", dbtable=name, **self.options
        )

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        return spark.read.load(format=self.format, dbtable=name, **self.options).toDF(
            *schema.names
        )
