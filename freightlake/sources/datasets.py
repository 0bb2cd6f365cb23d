"""The input datasets, each a Parquet file or folder inside a data directory."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightlake import schema

# Report inputs: a data directory, or DataFrames keyed by dataset name, such as lakehouse tables.
Inputs = str | Mapping[str, DataFrame]

# Cap the micro-batch size so that a failure while processing a large backlog loses little progress.
_BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class Dataset:
    """A named input with an explicit schema, which avoids schema inference on read."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, inputs: Inputs) -> DataFrame:
        """Read the full dataset."""
        if not isinstance(inputs, Mapping):
            return spark.read.schema(self.schema).parquet(self.path(inputs))
        if self.name not in inputs:
            raise LookupError(
                f"{self.name} is not among the inputs: {', '.join(inputs)}"
            )
        return inputs[self.name]

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a stream, including any files added later."""
        return stream_parquet(spark, self.path(data_dir), self.schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or all Parquet files under a folder recursively, oldest first."""
    reader = spark.readStream.schema(read_schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    # The file source accepts only folders and globs, so turn the last path segment into a glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


MESSAGES = Dataset("shipment_messages", schema.MESSAGE)
BRONZE = Dataset("bronze_shipments", schema.BRONZE)
SILVER = Dataset("silver_shipments", schema.SILVER)
REGISTER = Dataset("shipment_register", schema.REGISTER)
SCANS = Dataset("shipment_scans", schema.SCAN)
STAR = {
    name: Dataset(f"gold_{name}", table_schema)
    for name, table_schema in schema.STAR.items()
}

ALL = (MESSAGES, BRONZE, SILVER, REGISTER, SCANS, *STAR.values())
