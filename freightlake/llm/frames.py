"""DataFrame helpers shared by the corpus operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from freightlake.operators.skew import estimated_bytes
from freightlake.runtime.scratch import materialize
from freightlake.runtime.session import settings

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame too small to give each core a split. Tiny and large ones are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_SPLIT_BYTES / 2 < estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(parallelism)
    return df


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"
